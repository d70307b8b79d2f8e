"""Listener-row aggregates against a brute-force join, labels, rounding and plan shape."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from playlens.functions import exact_mean_rounded
from playlens.plans import analysis, charts, dashboard, jobs
from playlens.plans.layers import Layers
from playlens.schemas import TRACK_COLUMNS

TRACK_SCHEMA = ", ".join(f"{c} {t}" for c, t in TRACK_COLUMNS)


def _tracks(spark, rows):
    """Clean-catalogue rows from (track_id, artist, genre, year, energy, tempo)."""
    full = []
    for tid, artist, genre, year, energy, tempo in rows:
        values = {c: None for c, _ in TRACK_COLUMNS}
        values.update(track_id=tid, title=tid, artist=artist, genre=genre, year=year,
                      energy=energy, tempo=tempo, duration_ms=200000)
        full.append(tuple(values[c] for c, _ in TRACK_COLUMNS))
    return spark.createDataFrame(full, TRACK_SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    m = _tracks(spark, [
        ("T1", "a", "rock", 1990, 0.5, 100.0), ("T2", "a", "rock", 1991, None, 120.0),
        ("T3", None, "rock", 2005, 0.25, None), ("T4", None, "pop", 2011, 1.0, 90.0),
        ("T5", "b", "pop", 0, 0.75, 80.0), ("T6", "", "rock", 1995, 0.125, 70.0)])
    l = spark.createDataFrame(
        [("u1", "T1", 5), ("u2", "T1", 1), ("u3", "T1", 400), ("u1", "T3", 2),
         ("u2", "T4", 7), ("u4", "T9", 3)],
        "user_id string, track_id string, total_playcount bigint")
    return m, l


def _brute_force(m, l, keys):
    """Direct listener rows: every track joined to each listener, a zero row if unplayed."""
    joined = m.join(l, "track_id", "left").withColumn(
        "c", F.coalesce("total_playcount", F.lit(0)))
    return joined.groupBy(*keys).agg(
        F.count_distinct("track_id").alias("num_songs"),
        F.sum("c").alias("total_plays"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.avg("c").alias("mean_c"), F.avg("energy").alias("avg_energy"),
        F.avg("tempo").alias("avg_tempo"), F.max("c").alias("max_c"),
        F.stddev_pop("c").alias("std_c"))


def test_exact_mean_rounding_half_up(spark):
    # (sum in units of 10**-scale, count, scale, places, expected)
    cases = [(201, 2, 2, 2, 1.01), (200, 2, 2, 2, 1.0), (1, 3, 2, 2, 0.0), (2, 3, 2, 2, 0.01),
             (1005, 1, 3, 2, 1.01), (-201, 2, 2, 2, -1.01)]
    for total, count, scale, places, want in cases:
        df = spark.createDataFrame([(total, count)], "s long, n long")
        got = df.select(exact_mean_rounded(F.col("s"), F.col("n"), scale, places)
                        .alias("v")).first().v
        assert got == want, (total, count, got)


def _plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PLAN_QUERIES = [analysis.genre_popularity, analysis.artist_trends_by_decade,
                analysis.artist_consistency, charts.top_tracks_by_genre, charts.top_artists,
                jobs.user_genres_job, dashboard.genre_shares]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=lambda q: q.__name__)
def test_plans_run_without_python_workers(spark, query):
    plan = _plan_text(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, analysis.genre_trends_by_decade(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, analysis.genre_trends_by_decade(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_one_pass_listener_counts_equal_separate_distinct_counts(spark):
    from playlens.functions import decade_label
    from playlens.operators.track_plays import (
        distinct_listeners, listener_counts, listeners_for,
    )

    layers = Layers(spark, data_dir("odd"))
    m, l = layers.m(), layers.l()
    counts = listener_counts(m, l)
    known = m.where("genre != 'unknown'").withColumn("decade", decade_label(F.col("year")))
    dated = m.where("year > 0").withColumn("decade", decade_label(F.col("year")))
    separate = {"genre": distinct_listeners(known, l, ["genre"]),
                "artist": distinct_listeners(m, l, ["artist"]),
                "decade_genre": distinct_listeners(known, l, ["decade", "genre"]),
                "decade_artist": distinct_listeners(dated, l, ["decade", "artist"])}
    for grouping, want in separate.items():
        got = listeners_for(counts, grouping)
        assert sorted(map(str, got.collect())) == sorted(
            map(str, want.select(*got.columns).collect()))


def test_listener_counts_shuffle_no_row_for_each_grouping(spark):
    from playlens.operators.track_plays import listener_counts

    layers = Layers(spark, data_dir("sf0.001"))
    plan = listener_counts(layers.m(), layers.l())._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "collect_set" in plan


def test_listeners_groups_are_shuffled_before_they_are_collected(spark):
    """Collecting before the shuffle combines next to nothing and sorts all plays on the way."""
    from playlens.operators.track_plays import listener_counts

    m = spark.createDataFrame([("t1", "rock", "a", 1990), ("t2", "pop", "b", 0)],
                              "track_id string, genre string, artist string, year int")
    counts = listener_counts(m, spark.createDataFrame([("u1", "t1"), ("u2", "t1"), ("u1", "t2")], "user_id string, track_id string"))
    assert {r.unique_listeners for r in counts.where("artist = 'a'").collect()} == {2}
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    collects, shuffle = plan.rindex("partial_collect_set(numbers"), plan.index("REPARTITION_BY_NUM")
    assert collects < shuffle
