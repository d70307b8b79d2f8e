"""Approximate per-track figures that avoid the largest shuffle.

Exact distinct listeners need the (listener, track) de-duplication, which
shuffles every valid staging row by that pair. A HyperLogLog sketch per
track is combined map-side instead. A sketch starts small and grows with what it
has seen, so a task ships a few bytes for a track with few listeners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_unique_listeners(m: DataFrame, valid_rows: DataFrame, lg_k: int = 13) -> DataFrame:
    """Every clean track with exact total plays and estimated distinct listeners.

    ``valid_rows`` are staging rows that pass the cleaning rules (positive
    counts). Sketches have up to ``2 ** lg_k`` registers: small counts are
    effectively exact and large ones within about 1%.
    """
    per_track = valid_rows.groupBy("track_id").agg(
        F.sum("playcount").cast("bigint").alias("total_plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("approx_listeners"))
    return (m.select("track_id").join(per_track, "track_id", "left")
            .select("track_id",
                    F.coalesce("total_plays", F.lit(0)).cast("bigint").alias("total_plays"),
                    F.coalesce("approx_listeners", F.lit(0)).cast("bigint")
                    .alias("approx_listeners")))


def heavy_hitter_tracks(valid_rows: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Tracks holding at least ``threshold`` of all valid plays, with their plays.

    Per-track sums are one map-side-combined aggregation whose state is one
    row per track, so the estimate here is exact; the share's denominator is
    a table of one row.
    """
    per_track = valid_rows.groupBy("track_id").agg(
        F.sum("playcount").cast("bigint").alias("est_plays"))
    total = per_track.agg(F.sum("est_plays").alias("_total"))
    return (per_track.join(F.broadcast(total))
            .where(F.col("est_plays") >= F.col("_total") * threshold)
            .select("track_id", "est_plays"))
