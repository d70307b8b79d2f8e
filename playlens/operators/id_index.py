"""Dense integer numbers for the values of a column, ranked without gathering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import checkpoint_dir

# Row position inside a partition takes the low 33 bits of monotonically_increasing_id.
_POSITION_BITS = 33


def index_ids(l: DataFrame, column: str = "user_id", index_name: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Dense 0-based index of ``column``: most rows first, ties by id (code point).

    The ids with their row counts are range-partitioned on (count desc, id)
    and sorted within partitions, so partition order is global order. Each
    row's index is its partition's offset (the sizes of all earlier
    partitions, a table with one row per partition) plus its position. The
    ranked table is checkpointed so both passes see the same partitioning.
    """
    name = index_name or column.replace("_id", "_idx")
    spark = l.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("_n").desc(), F.col(column).asc()]
    ranked = (l.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .select(column,
                      F.spark_partition_id().alias("_part"),
                      (F.monotonically_increasing_id()
                       .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("_pos"))
              .checkpoint())
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per partition: a small, bounded side.
    return (ranked.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_pos")).cast("int").alias(name), column))
