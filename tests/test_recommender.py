"""Recommender: dictionaries, support filter, split, metrics and factorisation laws."""

from __future__ import annotations

import math
import random
import time

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from compare import data_dir
from playlens.operators import recommender as rec
from playlens.plans.layers import Layers


def test_index_ids_match_string_indexer_and_are_dense(spark):
    l = Layers(spark, data_dir("sf0.01")).l()
    ours = {r.user_id: r.user_idx for r in rec.index_ids(l, "user_id", "user_idx").collect()}
    model = StringIndexer(inputCol="user_id", outputCol="i",
                          stringOrderType="frequencyDesc").fit(l)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs
    assert sorted(ours.values()) == list(range(len(ours)))


def test_index_ids_tie_break_by_id_across_partitions(spark):
    rows = [(u, "t") for u in ["b", "a", "c", "a", "d", "d", "e"]]
    l = spark.createDataFrame(rows, "user_id string, track_id string")
    got = {r.user_id: r.user_idx for r in rec.index_ids(l, "user_id", "user_idx",
                                                         partitions=3).collect()}
    assert got == {"a": 0, "d": 1, "b": 2, "c": 3, "e": 4}


def test_support_filter_counts_before_filtering(spark):
    # user 1 has 5 rows but two are on item 9, which has too few rows.
    rows = [(1, i, 1) for i in range(4)] + [(1, 9, 1)] + [(u, i, 1) for u in range(2, 7)
                                                        for i in range(4)]
    ratings = spark.createDataFrame(rows, "user int, item int, rating int")
    kept = rec.filter_min_support(ratings, 5, 5)
    assert kept.where("item = 9").count() == 0
    assert kept.where("user = 1").count() == 4  # fewer than 5 left: one pass only


def test_split_is_disjoint_repeatable_and_near_the_share(spark):
    ratings = spark.range(20000).select((F.col("id") % 997).cast("int").alias("user"),
                                        (F.col("id") / 997).cast("int").alias("item"),
                                        F.lit(1).alias("rating"))
    a = rec.train_test_split(ratings)
    b = rec.train_test_split(ratings.repartition(5))
    key = ["user", "item", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.01


def test_evaluation_example(spark):
    preds = spark.createDataFrame([(1, 1, 1, 2.0), (1, 2, 5, 2.0)],
                                  "user int, item int, rating int, prediction float")
    got = {r.metric: r.value for r in rec.evaluate_predictions(preds).collect()}
    assert math.isclose(got["RMSE"], math.sqrt(5)) and math.isclose(got["MAE"], 2.0)


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings from non-negative rank-2 factors, made up for the test."""
    rnd = random.Random(7)
    users = {u: (rnd.uniform(0, 2), rnd.uniform(0, 2)) for u in range(60)}
    items = {i: (rnd.uniform(0, 2), rnd.uniform(0, 2)) for i in range(40)}
    rows = [(u, i, int(round(1 + 2 * sum(a * b for a, b in zip(users[u], items[i])))))
            for u in users for i in items if rnd.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user int, item int, rating int")
    model = rec.train_als(ratings, rank=4, max_iter=10, reg=0.01)
    return ratings, model


def test_factors_non_negative_and_fit_beats_mean(planted):
    ratings, model = planted
    for row in rec.model_factors(model).collect():
        assert len(row.features) == 4 and min(row.features) >= 0
    preds = rec.predict_ratings(model, ratings)
    rmse = {r.metric: r.value for r in rec.evaluate_predictions(preds).collect()}["RMSE"]
    mean = ratings.agg(F.avg("rating")).first()[0]
    base = ratings.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert rmse < base
    assert 0 <= {r.metric: r.value for r in rec.evaluate_predictions(preds).collect()}["MAE"] <= rmse


def test_recommendations_are_top_dot_products(planted):
    _, model = planted
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    recs = {r.user: r.recommendations for r in rec.recommend_for_users(model, 5).collect()}
    for user, lst in list(recs.items())[:10]:
        scores = sorted((sum(a * b for a, b in zip(users[user], f)) for f in items.values()),
                        reverse=True)[:5]
        assert [round(x.rating, 3) for x in lst] == [round(s, 3) for s in scores]
    flat = rec.explode_recommendations(rec.recommend_for_users(model, 5))
    assert flat.count() == 5 * len(users)
    assert flat.select("user", "item").distinct().count() == flat.count()
    dist = rec.score_distribution(flat).first()
    assert dist.min_score <= dist.mean_score <= dist.max_score and dist.min_score >= 0


def test_there_are_fewer_item_blocks_than_user_blocks(spark, planted):
    # Each sweep sends a user's factors to every block that has an item of theirs.
    ratings, _ = planted
    model = rec.train_als(ratings, rank=2, max_iter=1, blocks=12)
    assert model.userFactors.rdd.getNumPartitions() == 12
    assert model.itemFactors.rdd.getNumPartitions() == 3


def test_held_play_totals_are_not_shuffled_again_by_listener(spark):
    layers = Layers(spark, data_dir("sf0.001"), hold=True)
    l, written = layers.l(), Layers(spark, data_dir("sf0.001")).l()
    per_listener = l.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    plan = per_listener._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert sorted(map(tuple, l.collect())) == sorted(map(tuple, written.collect()))
    layers.release()
    assert not l.is_cached and per_listener.count() == written.select("user_id").distinct().count()


def test_rankings_are_searched_once_for_each_method(spark, planted):
    ratings, model = planted
    split = rec.train_test_split(ratings)
    searched = spark.sparkContext.accumulator(0)
    found, original = [], rec.recommend_unplayed

    def counted(*args):
        lists = original(*args)

        def watched(batches):
            for batch in batches:
                searched.add(batch.num_rows)
                yield batch

        found.append(lists.count())
        return lists.mapInArrow(watched, lists.schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rec, "recommend_unplayed", counted)
        rows = rec.evaluate_rankings(model, split.where("split = 'train'"), split.where("split = 'test'")).collect()
    assert [r.method for r in rows] == ["model", "popular"] and rows[0].users == rows[1].users > 0
    assert searched.value == sum(found)


def test_tuning_keeps_at_most_one_model_cached(spark, planted):
    ratings, _ = planted
    cached = lambda: {i for i, rdd in dict(spark.sparkContext._jsc.getPersistentRDDs()).items()
                      if rdd.name() in ("userFactors", "itemFactors")}
    before = cached()
    scores = rec.tune_als(ratings, ranks=(2,), regs=(0.1,))
    assert len(scores) == 1 and scores[0][2] > 0
    until = time.monotonic() + 20
    while len(cached() - before) > 2 and time.monotonic() < until:
        time.sleep(0.2)  # Spark cleans up in the background
    assert len(cached() - before) <= 2  # the last fit's users and items, of three fits
