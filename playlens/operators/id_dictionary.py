"""Dense numbers for ids that never change as data arrives.

``index_ids`` numbers ids by how often they occur, so each rebuild gives other
numbers and a model saved before can't be read with them. Here new ids get the next
numbers, and known ones keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.session import join_path
from playlens.sources.tables import discarded_after, write_table
from playlens.streaming.parts import GrowingTable

# Row position inside a partition takes the low 33 bits of monotonically_increasing_id.
_POSITION = (1 << 33) - 1


def number_rows(rows: DataFrame, keys: list[str], order: list[str], folder: str) -> DataFrame:
    """Add ``number``, from 0 in ascending ``order`` among the rows with the same ``keys``.

    The rows are dealt out by ranges, so no key's rows meet in one task; the ranges are fixed by
    the table written to ``folder``.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
              .select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION)).alias("_place")))
    write_table(placed, folder)
    placed = spark.read.schema(placed.schema).parquet(folder)
    # A row for each range and key: their own numbers start where those before them end.
    ranges = placed.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_part", *keys, (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_ahead"))
    return placed.join(ranges, ["_part", *keys]).withColumn("number", F.col("_ahead") + F.col("_place")).drop(
        "_part", "_place", "_ahead")


class IdDictionaries:
    """Numbers of ids by ``kind``, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = GrowingTable(spark, join_path(root, "id_dictionaries"), "kind string, idx int, id string, first_file string",
                                  "kind string, ids bigint", lambda rows: rows)

    def entries(self) -> DataFrame:
        """All ids with their ``kind``, ``idx`` and the file that had them first."""
        return self.table.rows()

    def add(self, ids: DataFrame) -> None:
        """Number the ids that are new.

        ``ids`` has ``kind``, ``id``, ``file`` and ``landed``, when the file began to land; rows may
        repeat. Ids of earlier files come first, those of one file in ascending order.
        """
        first = F.min(F.struct("landed", "file")).alias("first")
        new = (ids.groupBy("kind", "id").agg(first).join(self.entries(), ["kind", "id"], "left_anti")
               .select("kind", "first", "id"))
        known = self.table.log().groupBy("kind").agg(F.sum("ids").alias("known"))
        with discarded_after(self.spark, join_path(self.root, "scratch")) as folder:
            numbered = number_rows(new, ["kind"], ["first", "id"], join_path(folder, "new-ids")).join(known, "kind", "left")
            counts = numbered.groupBy("kind").agg(F.count(F.lit(1)).alias("ids"))
            if not counts.isEmpty():
                idx = (F.coalesce("known", F.lit(0)) + F.col("number")).cast("int")
                self.table.add(numbered.select("kind", idx.alias("idx"), "id", F.col("first.file").alias("first_file")), counts)
