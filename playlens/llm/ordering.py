"""Global order of a large table without gathering it: ranges, and a place within each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored


def in_order(df: DataFrame, *order: str | Column, name: str) -> DataFrame:
    """Write ``df`` in ascending order and add ``part`` and ``place``.

    ``part`` numbers the ranges of the order and ``place`` the rows of a range,
    both from 0. The written table fixes them for all later reads.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), name)
