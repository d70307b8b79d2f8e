"""playlens: analytics for music-listening data on Apache Spark.

From a track catalogue and per-listener play counts, playlens ingests and
cleans the data, profiles audio features and listener behaviour, finds genre
and artist trends across release decades, builds charts, and trains and
evaluates a matrix-factorisation recommender. Operators are plain
``DataFrame -> DataFrame`` functions (``playlens.operators``); the jobs that
read inputs and write result layers live in ``playlens.plans``.
"""

__version__ = "0.1.0"
