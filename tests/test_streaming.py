"""Streaming and incremental maintenance equal the batch cleaning, across restarts."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duckdb_result
from playlens.operators import cleaning, ingest
from playlens.operators.cleaning_sql import DELIVERY_CHANGES
from playlens.plans import streams
from playlens.plans.layers import Layers
from playlens.schemas import LISTENING_HISTORY_SCHEMA
from playlens.streaming.incremental import TrackStatistics, _by_listener, merge_deliveries
from playlens.streaming.listening_stream import ListeningStreamTables, apply_batch, run_listening_stream
from playlens.streaming.parts import PartedTotals


def _fresh(base: str) -> str:
    path = os.path.join(base, uuid.uuid4().hex)
    os.makedirs(path)
    return path


@pytest.fixture(scope="module")
def history(spark):
    return Layers(spark, data_dir("odd")).listening_history()


@pytest.fixture(scope="module")
def files(history):
    return sorted(r.src_file for r in history.select("src_file").distinct().collect())


@pytest.fixture(scope="module")
def expected(history):
    return _rows(cleaning.clean_listening(ingest.ingest_listening(history)))


def _deliver(rows, source: str, name: str, scratch: str) -> None:
    """Land one delivery as a single Parquet file named ``name`` in ``source``."""
    staging = os.path.join(_fresh(scratch), "part")
    rows.coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(source, name))


def _rows(df):
    return sorted(map(tuple, df.select("user_id", "track_id", "total_playcount").collect()), key=str)


def test_stream_restart_neither_loses_nor_double_counts(spark, history, files, expected, scratch_dir):
    source, root = _fresh(scratch_dir), _fresh(scratch_dir)
    half = len(files) // 2
    for part in (files[:half], files[half:]):
        for name in part:
            _deliver(history.where(F.col("src_file") == name), source,
                     f"listening_history_{files.index(name):03d}.parquet", scratch_dir)
        tables = run_listening_stream(spark, source, root, files_per_batch=2)
    assert _rows(tables.parts.totals()) == expected
    rejected = ingest.quarantine_listening_rows(history)
    assert tables.rejected().exceptAll(rejected).isEmpty() and tables.rejected().count() == rejected.count()


def test_replaying_a_batch_gives_the_same_tables(spark, history, files, scratch_dir):
    tables = ListeningStreamTables(spark, _fresh(scratch_dir))
    apply_batch(tables, history.where(F.col("src_file") == files[0]), 0)
    apply_batch(tables, history.where(F.col("src_file") == files[1]), 1)
    once, rejected = _rows(tables.parts.totals()), tables.rejected().count()
    apply_batch(tables, history.where(F.col("src_file") == files[1]), 1)
    assert _rows(tables.parts.totals()) == once and tables.rejected().count() == rejected


def test_streams_read_a_folder_of_part_files(spark, history, expected, scratch_dir):
    source = _fresh(scratch_dir)
    history.repartition(5).write.parquet(os.path.join(source, "listening_history.parquet"))
    assert _rows(streams.stream_listening_ingest(spark, source)) == expected
    per_track = {r.track_id: (r.total_plays, r.unique_listeners) for r in streams.stream_track_totals(spark, source).collect()}
    assert sum(plays for plays, _ in per_track.values()) == sum(r[2] for r in expected)
    assert sum(listeners for _, listeners in per_track.values()) == len(expected)


def _delivery(spark, name, plays, landed):
    return spark.createDataFrame([("T", "u", str(plays), name, None)], LISTENING_HISTORY_SCHEMA).withColumn(
        "loaded_at", F.timestamp_seconds(F.lit(landed)))


@pytest.mark.parametrize("both", [True, False])
def test_a_later_delivery_is_never_lost(spark, scratch_dir, both):
    # Two made-up deliveries of one listener; the second sorts before the first.
    root = _fresh(scratch_dir)
    first, second = _delivery(spark, "b.csv", 5, 200), _delivery(spark, "a.csv", 7, 100)
    assert _rows(merge_deliveries(spark, first, root)) == [("u", "T", 5)]
    later = first.union(second) if both else second
    assert _rows(merge_deliveries(spark, later, root)) == [("u", "T", 12)]
    assert _rows(merge_deliveries(spark, later, root)) == [("u", "T", 12)]


def test_incremental_merge_survives_an_interrupted_delivery(spark, history, files, expected, scratch_dir):
    root = _fresh(scratch_dir)
    # A stop after a delivery was written but not logged.
    one = history.where(F.col("src_file") == files[0]).withColumn("part", F.col("src_file"))
    PartedTotals(spark, os.path.join(root, "listening_clean")).put(one)
    assert _rows(merge_deliveries(spark, history, root)) == expected
    assert _rows(merge_deliveries(spark, history, root)) == expected


def test_parts_stay_few_and_a_stopped_merge_loses_nothing(spark, scratch_dir, monkeypatch):
    totals = PartedTotals(spark, os.path.join(_fresh(scratch_dir), "totals"))

    def deliver(i):
        rows = spark.createDataFrame([(f"T{k}", f"u{i}", "2", "f", None) for k in range(3)], LISTENING_HISTORY_SCHEMA)
        totals.put(rows.withColumn("part", F.lit(f"d{i}")))

    for i in range(9):
        deliver(i)
    assert len(totals.parts()) <= 4 and totals.totals().count() == 27
    with monkeypatch.context() as stopped:
        stopped.setattr(totals, "combine", lambda rows: rows.where(F.raise_error(F.lit("stopped")).isNull()))
        with pytest.raises(Exception, match="stopped"):
            for i in range(9, 13):
                deliver(i)
    for i in range(13):
        deliver(i)
    assert totals.totals().count() == 39 and totals.log().count() == 13
    assert totals.totals().agg(F.sum("total_playcount")).first()[0] == 78


def _statistics(spark, m, root):
    found = TrackStatistics(spark, root)
    return _stats_rows(cleaning.music_with_stats(m, None, found.profile()))


def _stats_rows(ms):
    return sorted(map(tuple, ms.select("track_id", "total_plays", "unique_listeners", "popularity_score").collect()))


def test_statistics_equal_a_rebuild_after_each_delivery(spark, history, files, scratch_dir):
    root, m = _fresh(scratch_dir), Layers(spark, data_dir("odd")).m().cache()
    landed = {r.src_file: r.at for r in history.groupBy("src_file").agg(F.min("loaded_at").alias("at")).collect()}
    order = sorted(files, key=lambda name: (landed[name], name))
    steps = [order[:1], order[:2], order]
    earlier = []
    for step in steps:
        so_far = history.where(F.col("src_file").isin(step))
        TrackStatistics(spark, root).apply(so_far, m)
        rebuilt = cleaning.music_with_stats(m, cleaning.clean_listening(ingest.ingest_listening(so_far)))
        assert _statistics(spark, m, root) == _stats_rows(rebuilt)
        log = sorted(map(tuple, TrackStatistics(spark, root).log().collect()))
        assert [row[1] for row in log] == step and log[:len(earlier)] == earlier
        earlier = log
    once = _fresh(scratch_dir)
    TrackStatistics(spark, once).apply(history, m)
    assert sorted(map(tuple, TrackStatistics(spark, once).log().collect())) == earlier


def test_statistics_survive_a_stop_between_their_tables(spark, history, files, scratch_dir, monkeypatch):
    root, m = _fresh(scratch_dir), Layers(spark, data_dir("odd")).m().cache()
    stopped = TrackStatistics(spark, root)
    monkeypatch.setattr(stopped.totals, "add", lambda rows, log: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        stopped.apply(history.where(F.col("src_file").isin(files[:3])), m)
    TrackStatistics(spark, root).apply(history, m)
    assert _statistics(spark, m, root) == _stats_rows(
        cleaning.music_with_stats(m, cleaning.clean_listening(ingest.ingest_listening(history))))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_statistics_match_the_reference_sql(spark, scale):
    assert_same_rows(streams.refresh_stats(spark, data_dir(scale)).toPandas(),
                     duckdb_result(data_dir(scale), DELIVERY_CHANGES), ordered=True)


def test_plays_are_shuffled_once_for_a_refresh(spark):
    """Totals and first deliveries of a pair come from the same shuffle."""
    rows = spark.createDataFrame([("u", "t", 2, 1), ("u", "t", 3, 1), ("u", "t", 4, 2), ("v", "t", 5, 2), ("v", "s", 6, 3)],
                                 "user_id string, track_id string, playcount int, delivery int")
    found = _by_listener(rows)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("u", "t", 1, 5, 1, 9), ("u", "t", 2, 4, 1, 9), ("v", "s", 3, 6, 3, 6), ("v", "t", 2, 5, 2, 5)]
    fresh = _by_listener(rows)
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
