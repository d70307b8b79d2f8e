"""The track explorer's table: statistics stored so that a filter reads few files.

Tracks are dealt to folders by genre and stand in the order of genre and year in
their files. A question about one genre opens the files of one folder, and skips
the blocks of other years there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import reports
from playlens.sources.versions import VersionedTable

#: Folders; more than one genre can share one, so that odd genres don't make a folder each.
GENRE_SLOTS = 32


def _slot(genre: Column) -> Column:
    return F.pmod(F.xxhash64(genre), F.lit(GENRE_SLOTS)).cast("int")


class TrackExplorer:
    """Track statistics under ``path``, for questions by genre, years and plays."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def refresh(self, ms: DataFrame) -> None:
        """Replace the stored statistics; readers see the old ones until all new ones are there."""
        order = ["genre_slot", "genre", "year", "track_id"]
        # Ranges, so that a genre with a third of all tracks is written by several tasks.
        self._table.replace(ms.withColumn("genre_slot", _slot(F.col("genre")))
                            .repartitionByRange(*order).sortWithinPartitions(*order), ["genre_slot"])

    def tracks(self, genre: str | None = None, years: tuple[int, int] | None = None, min_plays: int = 0) -> DataFrame:
        """Matching tracks in the explorer's order, as ``reports.explore_tracks`` finds them."""
        stored = self._table.read()
        if genre is not None:
            stored = stored.where(F.col("genre_slot") == _slot(F.lit(genre.strip().lower())))
        return reports.explore_tracks(stored.drop("genre_slot"), genre, years, min_plays)
