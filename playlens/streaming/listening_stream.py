"""Keep the clean listening totals current from a stream of delivery rows.

The listening staging rows are read as a file stream. Each micro-batch is
validated with the same rules as the batch cleaning: rejected rows go to a
quarantine table and the sums of valid counts become a part of the totals.
Structured Streaming's checkpoint records which input files each batch read, and
a batch that is run again changes nothing, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.operators.ingest import quarantine_listening_rows
from playlens.schemas import LISTENING_HISTORY_SCHEMA
from playlens.session import checkpoint_dir, join_path
from playlens.sources.versions import read_or_empty
from playlens.streaming.parts import PartedTotals

#: Files that one micro-batch reads at most, so a long backlog is taken in steps.
FILES_PER_BATCH = 256

_REJECTED = ("track_id string, user_id string, playcount string, src_file string, loaded_at timestamp, "
             "reason string")


class ListeningStreamTables:
    """The tables the stream maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.parts = PartedTotals(spark, join_path(root, "listening_clean"))
        self.quarantine = join_path(root, "quarantine")
        self.checkpoint = join_path(root, "_checkpoint")

    def rejected(self) -> DataFrame:
        """All rejected rows with the first reason that applies."""
        return read_or_empty(self.spark, self.quarantine, _REJECTED).drop("batch_id")


def apply_batch(tables: ListeningStreamTables, batch: DataFrame, batch_id: int) -> None:
    """Validate one micro-batch and add it; writing batch N again gives the same tables."""
    rejected = quarantine_listening_rows(batch).withColumn("batch_id", F.lit(batch_id))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(tables.quarantine))
    tables.parts.put(batch.withColumn("part", F.lit(f"batch-{batch_id}")))


def start_listening_stream(spark: SparkSession, source_dir: str, root: str,
                           files_per_batch: int = FILES_PER_BATCH,
                           interval: str | None = None,
                           names: str = "listening_history*.parquet") -> StreamingQuery:
    """Start the stream over the Parquet deliveries in ``source_dir``.

    ``names`` matches single files and folders of part files alike. With
    ``interval`` (for example ``"1 minute"``) the query keeps running and
    picks up new files on that schedule; without it, it consumes the files
    available now and stops. ``root`` holds the tables and the checkpoint.
    """
    checkpoint_dir(spark)
    tables = ListeningStreamTables(spark, root)
    writer = (spark.readStream.schema(LISTENING_HISTORY_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(join_path(source_dir, names)).writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(tables, df, batch_id))
              .option("checkpointLocation", tables.checkpoint))
    writer = (writer.trigger(processingTime=interval) if interval
              else writer.trigger(availableNow=True))
    return writer.start()


def run_listening_stream(spark: SparkSession, source_dir: str, root: str,
                         files_per_batch: int = FILES_PER_BATCH) -> ListeningStreamTables:
    """Consume every listening file available under ``source_dir`` and stop.

    ``root`` holds the tables and the stream checkpoint; run it again to pick
    up new files from where the last run stopped.
    """
    start_listening_stream(spark, source_dir, root, files_per_batch).awaitTermination()
    return ListeningStreamTables(spark, root)
