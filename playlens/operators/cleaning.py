"""Cleaning: one row per track, per-listener play totals, per-track statistics.

The listening table is by far the largest input. It is reduced once to one row
per (listener, track); everything per track is then a second, map-side-combined
aggregation, so a hit track that holds a large share of all rows never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.schemas import TRACK_COLUMN_NAMES
from playlens.session import shuffle_width


def dedupe_tracks(music_raw: DataFrame) -> DataFrame:
    """Keep one row per ``track_id``, the first by the other 20 columns ascending, NULLs last.

    Written as ``min`` over a struct of (is-NULL flag, value) pairs: the
    aggregate is combined map-side, so a track id repeated many times is
    reduced before the shuffle and the choice does not depend on input order.
    """
    others = [c for c in TRACK_COLUMN_NAMES if c != "track_id"]
    fields = []
    for c in others:
        fields.append(F.col(c).isNull().alias(f"{c}__null"))
        fields.append(F.col(c).alias(c))
    best = (music_raw
            .groupBy("track_id")
            .agg(F.min(F.struct(*fields)).alias("_best")))
    return best.select("track_id", *[F.col("_best")[c].alias(c) for c in others])


def normalise_tracks(tracks: DataFrame) -> DataFrame:
    """Trim titles, trim and lower-case artist and genre, fill genre and year sentinels."""
    genre = F.lower(F.trim(F.col("genre")))
    replacements = {
        "title": F.trim(F.col("title")),
        "artist": F.lower(F.trim(F.col("artist"))),
        "genre": F.when(F.col("genre").isNull() | (F.trim(F.col("genre")) == ""),
                        F.lit("unknown")).otherwise(genre),
        "year": F.coalesce(F.col("year"), F.lit(0)),
    }
    return tracks.select(*[replacements.get(c, F.col(c)).alias(c)
                           for c in TRACK_COLUMN_NAMES])


def clean_music(music_raw: DataFrame) -> DataFrame:
    """The clean catalogue ``m``: one normalised row per track id."""
    return normalise_tracks(dedupe_tracks(music_raw))


def clean_listening(listening_raw: DataFrame) -> DataFrame:
    """The clean play totals ``l``: positive counts summed per (user_id, track_id).

    All rows of a listener are in one partition, so what is aggregated by
    listener afterwards is reduced before it is shuffled again. Partitions are
    many enough for a task to hold the totals of its listeners in memory.
    Rows of a listener stand together, so files and later shuffles store the
    long ids once.
    """
    return (listening_raw
            .where(F.col("playcount") > 0)
            .repartition(shuffle_width(listening_raw.sparkSession), "user_id")
            .groupBy("user_id", "track_id")
            .agg(F.sum("playcount").cast("bigint").alias("total_playcount"))
            .sortWithinPartitions("user_id"))


def track_play_profile(l: DataFrame) -> DataFrame:
    """Per track of ``l``: plays, listeners, largest listener count, sum of squared counts.

    ``l`` has one row per (listener, track), so its row count per track is the
    number of distinct listeners; no distinct aggregate is needed.
    """
    c = F.col("total_playcount")
    return (l.groupBy("track_id")
            .agg(F.sum(c).alias("plays"),
                 F.count(F.lit(1)).alias("listeners"),
                 F.max(c).alias("max_count"),
                 F.sum(c.cast("decimal(38,0)") * c).alias("sum_sq")))


def music_with_stats(m: DataFrame, l: DataFrame,
                     profile: DataFrame | None = None) -> DataFrame:
    """``ms``: every clean track with total plays, listeners, plays per listener and score.

    The score is plays times listeners, exact for any two BIGINT factors that a
    38-digit product holds.

    Listening is aggregated per track before the join, so the join sees one
    row per track on each side; tracks without plays get zeros.
    """
    stats = (track_play_profile(l) if profile is None else profile).select(
        "track_id", F.col("plays").alias("total_plays"),
        F.col("listeners").alias("unique_listeners"))
    joined = m.join(stats, "track_id", "left")
    plays = F.coalesce(F.col("total_plays"), F.lit(0)).cast("bigint")
    listeners = F.coalesce(F.col("unique_listeners"), F.lit(0)).cast("bigint")
    return joined.select(
        *TRACK_COLUMN_NAMES,
        plays.alias("total_plays"),
        listeners.alias("unique_listeners"),
        F.when(listeners > 0, plays / listeners).otherwise(F.lit(0.0))
         .alias("avg_plays_per_user"),
        (plays.cast("decimal(19,0)") * listeners.cast("decimal(19,0)")).cast("decimal(38,0)")
        .alias("popularity_score"))
