"""Aggregates over "listener rows": every clean track joined to its listeners.

Several reports aggregate the left join of the catalogue ``m`` with the play
totals ``l``: one row per (track, listener) and one zero row per unplayed
track. Materialising that join multiplies the largest table and, with several
distinct counts, Spark would expand it again. Instead ``l`` is reduced per
track first (plays, listeners, max, sum of squares), so every figure except
the distinct-listener count comes from a catalogue-sized table:

* a track stands for ``w = greatest(listeners, 1)`` listener rows;
* sum of counts = sum of plays; mean count = sum of plays / sum of w;
* a feature mean = sum(feature * w) / sum(w over tracks where it is not NULL).

Distinct listeners per group come from a separate two-phase distinct over
``l`` joined to the track's group key: (key, user) pairs are de-duplicated
map-side before the shuffle, then counted per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import decade_label
from playlens.operators.cleaning import track_play_profile
from playlens.operators.id_index import index_ids
from playlens.session import shuffle_width

WEIGHT = "_w"
#: Tracks whose groups every task can hold, at about 100 bytes each.
SMALL_CATALOGUE = 1 << 20


def tracks_with_plays(m: DataFrame, l: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """``m`` with per-track plays, listeners, max count, squared-count sum and row weight.

    ``profile`` is ``track_play_profile(l)`` when a pipeline has already
    written it; otherwise it is computed from ``l``.
    """
    profile = track_play_profile(l) if profile is None else profile
    joined = m.join(profile, "track_id", "left")
    return (joined
            .withColumn("plays", F.coalesce("plays", F.lit(0)).cast("bigint"))
            .withColumn("listeners", F.coalesce("listeners", F.lit(0)).cast("bigint"))
            .withColumn("max_count", F.coalesce("max_count", F.lit(0)).cast("bigint"))
            .withColumn("sum_sq", F.coalesce("sum_sq", F.lit(0)).cast("decimal(38,0)"))
            .withColumn(WEIGHT, F.greatest(F.col("listeners"), F.lit(1)).cast("bigint")))


def weighted_mean(feature: str) -> Column:
    """Mean of ``feature`` over listener rows, ignoring NULL features."""
    w = F.col(WEIGHT)
    f = F.col(feature)
    return (F.sum(f * w) / F.sum(F.when(f.isNotNull(), w)))


def mean_count() -> Column:
    """Mean play count over listener rows (unplayed tracks count one zero row)."""
    return F.sum("plays") / F.sum(WEIGHT)


def listener_row_count() -> Column:
    return F.sum(WEIGHT)


def population_stddev_of_counts() -> Column:
    """Population deviation of counts over listener rows, from exact integer sums."""
    n = F.sum(WEIGHT).cast("decimal(38,0)")
    s1 = F.sum("plays").cast("decimal(38,0)")
    s2 = F.sum("sum_sq").cast("decimal(38,0)")
    numerator = (n * s2 - s1 * s1).cast("double")
    return F.sqrt(numerator / (n.cast("double") * n.cast("double")))


def distinct_listeners(m_keys: DataFrame, l: DataFrame, keys: Sequence[str],
                       name: str = "unique_listeners") -> DataFrame:
    """Distinct listeners per group key.

    ``m_keys`` maps each catalogue ``track_id`` to its key columns. The join to
    ``l`` is an inner equi-join on ``track_id``: Spark broadcasts the catalogue
    side when its measured size is under the broadcast threshold, and AQE
    splits the hit track's partition otherwise.
    """
    pairs = (l.select("track_id", "user_id")
             .join(m_keys.select("track_id", *keys), "track_id")
             .select(*keys, "user_id").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))
    return pairs


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str],
           fill: dict | None = None) -> DataFrame:
    """Left join on nullable keys (NULL matches NULL), filling missing figures."""
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
    if fill:
        out = out.fillna(fill)
    return out


def _groups() -> Column:
    """The groups of a clean track, one for each grouping that the reports need; NULL where it is in none."""
    year, genre = F.col("year"), F.when(F.col("genre") != "unknown", F.col("genre"))
    dated = F.when(year > 0, decade_label(year))
    nothing = F.lit(None).cast("string")

    def group(grouping: str, genre: Column = nothing, artist: Column = nothing, decade: Column = nothing) -> Column:
        return F.struct(F.lit(grouping).alias("grouping"), genre.alias("genre"), artist.alias("artist"),
                        decade.alias("decade"))

    return F.array(F.when(genre.isNotNull(), group("genre", genre)),
                   group("artist", artist=F.col("artist")),
                   F.when(genre.isNotNull(), group("decade_genre", genre, decade=decade_label(year))),
                   F.when(dated.isNotNull(), group("decade_artist", artist=F.col("artist"), decade=dated)))


def listener_counts(m: DataFrame, l: DataFrame) -> DataFrame:
    """Distinct listeners for every genre, artist, decade and genre, and dated decade and artist.

    Groups get numbers, and each track the list of its groups' numbers. The
    lists of all tracks that a listener has played come together once, for all
    groupings, so only one short list for each pair of listener and track is
    shuffled. Output: ``grouping, genre, artist, decade, unique_listeners``.
    """
    groups = m.select("track_id", F.explode(_groups()).alias("group")).where(F.col("group").isNotNull())
    numbers = index_ids(groups, "group", "number")
    of_track = groups.join(numbers, "group").groupBy("track_id").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")).checkpoint()
    if of_track.count() <= SMALL_CATALOGUE:
        of_track = F.broadcast(of_track)
    # Shuffled first: hardly a listener's lists meet before, and sorting them there would fill the disk.
    listeners = (l.select("track_id", "user_id").join(of_track, "track_id").select("user_id", "numbers")
                 .repartition(shuffle_width(l.sparkSession), "user_id")
                 .groupBy("user_id").agg(F.collect_set("numbers").alias("numbers")))
    counts = (listeners.select(F.explode(F.array_distinct(F.flatten("numbers"))).alias("number"))
              .groupBy("number").agg(F.count(F.lit(1)).alias("unique_listeners")))
    return counts.join(numbers, "number").select("group.*", "unique_listeners")


_GROUPING_OUTPUT_KEYS = {"genre": ["genre"], "artist": ["artist"],
                         "decade_genre": ["decade", "genre"],
                         "decade_artist": ["decade", "artist"]}


def listeners_for(counts: DataFrame, grouping: str) -> DataFrame:
    """The rows of ``listener_counts`` for one grouping, keyed as the report expects."""
    return (counts.where(F.col("grouping") == grouping)
            .select(*_GROUPING_OUTPUT_KEYS[grouping], "unique_listeners"))
