"""Results stay readable beside each other, written text reads back, and no value is lost silently."""

from __future__ import annotations

import csv
import glob
import json
import os
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import data_dir
from playlens.functions.parsing import decimal_number
from playlens.operators import cleaning, ingest, reports
from playlens.operators.recommender import encode_ratings
from playlens.plans import analysis, jobs, recommender
from playlens.plans.layers import kept_layers
from playlens.schemas import LISTENING_HISTORY_SCHEMA
from playlens.session import ROOT_CONF, output_root


def _lines(path):
    return [line.rstrip("\n") for part in glob.glob(os.path.join(path, "part-*")) for line in open(part, encoding="utf-8")]


def test_two_results_can_be_held_at_once(spark):
    folder = data_dir("sf0.001")
    first, second = analysis.emerging_genres(spark, folder), analysis.declining_genres(spark, folder)
    other = analysis.emerging_genres(spark, data_dir("odd"))
    for result in (first, second, other):
        result.collect()


def test_folder_beside_the_checkpoints_if_nothing_else_is_set():
    unset = SimpleNamespace(get=lambda name, default=None: default)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "hdfs://a/b/", getConf=lambda: unset)
    assert output_root(SimpleNamespace(conf=unset, sparkContext=context)) == "hdfs://a/b-playlens"
    own = SimpleNamespace(get=lambda name, default=None: "s3a://c" if name == ROOT_CONF else default)
    assert output_root(SimpleNamespace(conf=own, sparkContext=context)) == "s3a://c"


def test_only_decimal_text_is_a_number(spark):
    texts = ["0.5", " -1e-3 ", ".5", "2.", "NaN", "Infinity", "0.5d", "0.5f", "0x1p3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [0.5, -0.001, 0.5, 2.0] + [None] * 7


def test_a_delivery_may_have_an_impossible_date(spark):
    rows = spark.createDataFrame([("T", "u", "1", "listening/dt=2024-02-30/a.csv", None)], LISTENING_HISTORY_SCHEMA)
    row = ingest.delivery_audit(rows).first()
    assert (row.file_date, row["rows"], row.late_rows) == (None, 1, 0)


def test_the_greatest_hit_ranks_first(spark):
    # Made-up tracks; the first one's score is beyond BIGINT.
    columns = {c: F.lit(None).cast("string") for c in cleaning.TRACK_COLUMN_NAMES if c != "track_id"}
    m = spark.createDataFrame([("hit",), ("b",), ("none",)], "track_id string").withColumns(columns)
    profile = spark.createDataFrame([("hit", 5 * 10 ** 10, 10 ** 9), ("b", 10, 2)], "track_id string, plays bigint, listeners bigint")
    ms = cleaning.music_with_stats(m, None, profile)
    assert [r.track_id for r in reports.top_by_popularity(ms).select("track_id").collect()] == ["hit", "b", "none"]
    assert reports.overview_kpis(ms).first().avg_popularity == pytest.approx((5e19 + 20) / 3)
    assert sorted(r[0] for r in ms.select("popularity_score").collect()) == [0, 20, 5 * 10 ** 19]


def test_a_mean_score_keeps_all_its_places(spark):
    ms = spark.createDataFrame([(1,), (0,), (0,)], "score int").selectExpr(
        "cast(score as decimal(38,0)) as popularity_score", "1 as total_plays", "1 as unique_listeners")
    assert reports.overview_kpis(ms).first().avg_popularity == 1 / 3


def test_a_rating_beyond_int_fails(spark):
    l = spark.createDataFrame([("u", "t", 1 << 31)], "user_id string, track_id string, total_playcount bigint")
    users, tracks = l.selectExpr("user_id", "0 as user_idx"), l.selectExpr("track_id", "0 as track_idx")
    with pytest.raises(PySparkException, match="beyond INT"):
        encode_ratings(l, users, tracks).collect()


def test_rating_reports_are_written(spark):
    folder = data_dir("sf0.001")
    left, split = recommender.filter_min_support(spark, folder), recommender.train_test_split(spark, folder)
    run = recommender._run_for(spark, folder)
    report = lambda name: spark.read.parquet(os.path.join(run.root, "reports", "recommender", name))
    assert report("support_filter").first()["rows"] == left.count()
    assert sum(r["rows"] for r in report("split_sizes").collect()) == split.count()


def test_later_uses_of_the_play_totals_read_a_written_table(spark):
    layers = kept_layers(spark, data_dir("sf0.001"))
    for df in (layers.l(), layers.ms(), layers.profile(), layers.listeners()):
        assert df.inputFiles() and not any("listening_history" in f for f in df.inputFiles())


def test_a_new_run_never_goes_on_with_older_tables(spark, scratch_dir, monkeypatch):
    ran, root = [], os.path.join(scratch_dir, uuid.uuid4().hex)

    def job(name, stops=False):
        def run(*args, **kwargs):
            if stops:
                raise RuntimeError("stopped")
            ran.append(name)
        return run

    def pipeline(folder, stops=False, resume=True):
        ran.clear()
        monkeypatch.setattr(jobs, "JOBS", {"one": job("one"), "two": job("two", stops)})
        monkeypatch.setattr(jobs, "JOB_TABLES", {"one": [], "two": []})
        monkeypatch.setattr(jobs, "TSV_EXTRACTS", [])
        monkeypatch.setattr(jobs.profiling, "table_counts", lambda tables: None)
        try:
            jobs.run_all_jobs(spark, folder, root=root, resume=resume)
        except RuntimeError:
            ran.append("stopped")
        return list(ran)

    assert pipeline(data_dir("sf0.001")) == ["one", "two"]
    assert pipeline(data_dir("sf0.001")) == []
    assert pipeline(data_dir("sf0.001"), stops=True, resume=False) == ["one", "stopped"]
    assert pipeline(data_dir("sf0.001")) == ["two"]
    assert pipeline(data_dir("odd")) == ["one", "two"]
