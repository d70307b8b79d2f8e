"""Hand-computed cases for the rules where a name or comment could mislead."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir
from playlens.plans import analysis


def test_ranks_have_no_gaps(spark):
    trends_rows = analysis.genre_trends_by_decade(spark, data_dir("sf0.01"))
    per_decade = (trends_rows.groupBy("decade")
                  .agg(F.count(F.lit(1)).alias("n"), F.max("popularity_rank").alias("top"),
                       F.count_distinct("popularity_rank").alias("distinct")))
    for r in per_decade.collect():
        assert r.n == r.top == r.distinct


def test_explore_tracks_filters(spark):
    from playlens.operators import reports

    ms = spark.createDataFrame(
        [("T1", "rock", 1990, 50), ("T2", "rock", 0, 50), ("T3", "pop", 2000, 5),
         ("T4", "pop", 2005, 500), ("T5", "rock", 2010, 9)],
        "track_id string, genre string, year int, total_plays bigint")
    assert [r.track_id for r in reports.explore_tracks(ms, " ROCK ").collect()] == ["T1"]
    assert [r.track_id for r in reports.explore_tracks(ms, None, (2000, 2010), 0).collect()] == [
        "T4", "T5", "T3"]


def test_table_summary_without_numeric_columns(spark):
    from playlens.operators import reports

    got = reports.table_summary(spark.createDataFrame([("a",), ("b",)], "k string")).first()
    assert (got.column_names, got.row_count, got.first_numeric_mean) == (["k"], 2, None)


def test_feature_change_without_or_with_zero_base(spark):
    from playlens.operators import reports

    schema = ("decade string, count bigint, avg_dance double, avg_energy double, "
              "avg_valence double, avg_tempo double")
    no_base = spark.createDataFrame([("1990s", 1, 0.5, 0.5, 0.5, 100.0),
                                     ("Unknown", 1, 0.9, 0.9, 0.9, 100.0)], schema)
    rows = {r.feature: r for r in reports.feature_change(no_base).collect()}
    assert rows["energy"].latest_decade == "1990s" and rows["energy"].pct_change is None
    zero = spark.createDataFrame([("1950s", 1, 0.0, 0.25, 0.5, 100.0),
                                  ("2010s+", 1, 0.5, 0.5, 0.5, 100.0)], schema)
    rows = {r.feature: r for r in reports.feature_change(zero).collect()}
    assert rows["danceability"].pct_change is None and rows["energy"].pct_change == 100.0
