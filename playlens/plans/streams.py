"""Entry points for the streaming and incremental maintenance of the clean totals.

Each call starts in a new folder and takes in the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.cleaning import music_with_stats
from playlens.operators.id_dictionary import IdDictionaries
from playlens.operators.ingest import valid_listening_rows
from playlens.plans.layers import Layers, default_root, persist
from playlens.session import join_path
from playlens.streaming.incremental import TrackStatistics, merge_deliveries
from playlens.streaming.listening_stream import run_listening_stream


def stream_listening_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean per-listener, per-track totals after consuming the listening stream."""
    return run_listening_stream(spark, data_dir, default_root(spark)).parts.totals()


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-track plays and exact distinct listeners after consuming the listening stream."""
    return run_listening_stream(spark, data_dir, default_root(spark)).parts.track_totals()


def stream_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the listening stream has rejected, with the reason, after consuming it all."""
    return run_listening_stream(spark, data_dir, default_root(spark)).rejected()


def incremental_listening_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean totals built by merging the listening deliveries."""
    return merge_deliveries(spark, Layers(spark, data_dir).listening_history(), default_root(spark))


def refresh_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the track statistics up to date with new deliveries; returns what each one changed.

    With the ``root`` of an earlier call, only deliveries that have come since are applied.
    ``music_with_stats`` and ``delivery_log`` are written there.
    """
    root = root or default_root(spark)
    layers = Layers(spark, data_dir)
    statistics = TrackStatistics(spark, root)
    statistics.apply(layers.listening_history(), layers.m())
    persist(spark, music_with_stats(layers.m(), None, statistics.profile()),
            join_path(root, "cleaned", "music_with_stats"))
    return persist(spark, statistics.log(), join_path(root, "cleaned", "delivery_log"), order=["delivery"])


def grow_id_dictionaries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Number the listeners and tracks of new deliveries; returns both dictionaries.

    With the ``root`` of an earlier call, known ids keep their numbers and new ones get higher ones.
    """
    history = Layers(spark, data_dir).listening_history()
    landed = history.groupBy("src_file").agg(F.min("loaded_at").alias("landed"))
    rows = valid_listening_rows(history).join(landed, "src_file")
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
                                for kind, column in (("user", "user_id"), ("track", "track_id"))]))
    dictionaries = IdDictionaries(spark, root or default_root(spark))
    dictionaries.add(rows.select(kinds.alias("entry"), F.col("src_file").alias("file"), "landed")
                     .select("entry.*", "file", "landed"))
    return dictionaries.entries()
