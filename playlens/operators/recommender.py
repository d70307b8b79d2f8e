"""Matrix-factorisation recommender over the clean play totals.

Ids become dense integers with a distributed ranking (no label list on the
driver), ratings are the raw play totals, the support filter and the
train/test split are keyed only on row content, and the model is Spark ML's
alternating least squares with non-negative factors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import split_bucket
from playlens.operators.id_index import index_ids
from playlens.operators.product_search import top_products
from playlens.session import checkpoint_dir, release_unused


def interaction_stats(l: DataFrame) -> DataFrame:
    """One row: rows, true distinct users and tracks, and count mean, sample deviation, range."""
    c = F.col("total_playcount")
    return l.agg(F.count(F.lit(1)).alias("total_interactions"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 F.count_distinct("track_id").alias("distinct_tracks"),
                 F.avg(c).alias("avg_playcount"),
                 F.stddev_samp(c).alias("stddev_playcount"),
                 F.min(c).cast("bigint").alias("min_playcount"),
                 F.max(c).cast("bigint").alias("max_playcount"))


def user_interaction_profile(l: DataFrame) -> DataFrame:
    """count/mean/stddev/min/max of per-listener track counts and mean play counts."""
    per_user = l.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("num_songs"),
        F.avg("total_playcount").alias("avg_plays"))
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min,
             "max": F.max}
    one = per_user.agg(*[fn(col).cast("double").alias(f"{name}_{col}")
                         for name, fn in stats.items() for col in ("num_songs", "avg_plays")])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("statistic"),
                 F.col(f"{name}_num_songs").alias("num_songs"),
                 F.col(f"{name}_avg_plays").alias("avg_plays"))
        for name in stats]))
    return one.select(rows.alias("r")).select("r.*")


def encode_ratings(l: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Integer (user, item, rating) triples; the rating is the raw play total."""
    return (l.join(users, "user_id").join(tracks, "track_id")
            .select(F.col("user_idx").alias("user"), F.col("track_idx").alias("item"),
                    F.when(F.col("total_playcount") < 1 << 31, F.col("total_playcount").try_cast("int"))
                    .otherwise(F.raise_error(F.concat(F.lit("play total beyond INT: "), "total_playcount"))
                               .cast("int")).alias("rating")))


def filter_min_support(ratings: DataFrame, min_user: int = 5, min_item: int = 5) -> DataFrame:
    """Keep rows whose user and item each have enough rows, counted before filtering.

    Counts are keyed aggregates (combined map-side), then two semi-joins;
    one pass only, so a kept user may end with fewer rows.
    """
    users = (ratings.groupBy("user").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= min_user).select("user"))
    items = (ratings.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= min_item).select("item"))
    return (ratings.join(users, "user", "left_semi")
            .join(items, "item", "left_semi")
            .select("user", "item", "rating"))


def support_summary(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items of a rating table."""
    return ratings.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("user").alias("users"),
                       F.count_distinct("item").alias("items"))


def train_test_split(ratings: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Label each row 'train' or 'test' from a seeded hash of (user, item)."""
    bucket = split_bucket(F.col("user"), F.col("item"), seed=seed, buckets=10000)
    is_train = bucket < int(round(train * 10000))
    return ratings.withColumn(
        "split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Sizes and shares of the two parts."""
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("split", "rows", (F.col("rows") / total).alias("share"))


def train_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1,
              seed: int = 42, blocks: int | None = None) -> ALSModel:
    """Fit explicit-feedback ALS with non-negative factors; cold-start rows are dropped.

    ``blocks`` (of users) defaults to the cluster's parallelism, at least 10, so
    block size stays bounded as ratings grow. Every sweep sends a user's factors
    to each block that has an item of theirs, so there are only a quarter as many
    item blocks: most factors move, and that many executors hold them, less often.
    Spark ML checkpoints the item factors at every third sweep, the last of ten included,
    and then removes the shuffle files of the sweeps before.
    """
    checkpoint_dir(train.sparkSession)
    n_blocks = blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating",
              implicitPrefs=False, nonnegative=True, coldStartStrategy="drop",
              numUserBlocks=n_blocks, numItemBlocks=max(2, n_blocks // 4), checkpointInterval=3)
    return als.fit(train.select("user", "item", "rating"))


def model_factors(model: ALSModel) -> DataFrame:
    """Factor rows: kind 'user' or 'item', id and features."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def predict_ratings(model: ALSModel, test: DataFrame) -> DataFrame:
    """Held-out rows with a prediction; rows with an unseen user or item are dropped."""
    return model.transform(test.select("user", "item", "rating")).select(
        "user", "item", "rating", "prediction")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Two rows, RMSE and MAE, from one aggregate."""
    e = F.col("prediction").cast("double") - F.col("rating").cast("double")
    one = predictions.agg(F.sqrt(F.avg(e * e)).alias("RMSE"), F.avg(F.abs(e)).alias("MAE"))
    return one.unpivot([], ["RMSE", "MAE"], "metric", "value")


def _lists(found: DataFrame, key: str, other: str) -> DataFrame:
    """One row for each ``key`` with its matches as a list, best first."""
    ranked = F.sort_array(F.collect_list(F.struct("position", "other", "score")))
    return found.groupBy(F.col("id").alias(key)).agg(F.transform(ranked, lambda x: F.struct(
        x["other"].alias(other), x["score"].alias("rating"))).alias("recommendations"))


def recommend_for_users(model: ALSModel, k: int = 10) -> DataFrame:
    """Top ``k`` items by score for every trained user (played items not excluded)."""
    return _lists(top_products(model.userFactors, model.itemFactors, k), "user", "item")


def recommend_for_items(model: ALSModel, k: int = 10) -> DataFrame:
    """Top ``k`` users by score for every trained item."""
    return _lists(top_products(model.itemFactors, model.userFactors, k), "item", "user")


def recommend_for_subset(model: ALSModel, users: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` items for the users in ``users`` (a ``user`` column)."""
    chosen = model.userFactors.join(users.select(F.col("user").alias("id")).distinct(), "id")
    return _lists(top_products(chosen, model.itemFactors, k), "user", "item")


def explode_recommendations(recs: DataFrame, key: str = "user", other: str = "item") -> DataFrame:
    """One row per list element: key, other, score."""
    return (recs.select(key, F.explode("recommendations").alias("r"))
            .select(key, F.col(f"r.{other}").alias(other), F.col("r.rating").alias("score")))


def score_distribution(flat: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of recommendation scores."""
    s = F.col("score").cast("double")
    return flat.agg(F.count(F.lit(1)).alias("count"), F.avg(s).alias("mean_score"),
                    F.stddev_samp(s).alias("stddev_score"), F.min(s).alias("min_score"),
                    F.max(s).alias("max_score"))


def mapping_rows(users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Both id dictionaries as (kind, idx, id) rows."""
    return (users.select(F.lit("user").alias("kind"), F.col("user_idx").alias("idx"),
                         F.col("user_id").alias("id"))
            .unionByName(tracks.select(F.lit("track").alias("kind"),
                                       F.col("track_idx").alias("idx"),
                                       F.col("track_id").alias("id"))))


def save_recommender(model: ALSModel, users: DataFrame, tracks: DataFrame, root: str) -> None:
    """Persist both id dictionaries and the model under ``root``, replacing earlier copies.

    ``user_mapping/`` and ``track_mapping/`` decode the model's integer ids;
    ``ALSModel.load(root + '/model')`` restores the factors.
    """
    users.write.mode("overwrite").parquet(f"{root.rstrip('/')}/user_mapping")
    tracks.write.mode("overwrite").parquet(f"{root.rstrip('/')}/track_mapping")
    model.write().overwrite().save(f"{root.rstrip('/')}/model")


def first_users(factors_users: DataFrame, ids: Sequence[int]) -> DataFrame:
    """The given user indices that have factors, as a ``user`` column."""
    return (factors_users.where(F.col("id").isin(list(ids)))
            .select(F.col("id").alias("user")))


def recommend_unplayed(user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame,
                       k: int = 10) -> DataFrame:
    """Each user's ``k`` best items that aren't in ``ratings`` for them: user, item, score, position."""
    played = ratings.groupBy(F.col("user").alias("id")).agg(F.collect_set("item").alias("seen"))
    return top_products(user_factors.join(played, "id", "left"), item_factors, k).select(
        F.col("id").alias("user"), F.col("other").alias("item"), "score", "position")


def evaluate_rankings(model: ALSModel, train: DataFrame, test: DataFrame, k: int = 10) -> DataFrame:
    """Two rows, ``model`` and ``popular``: how well lists of ``k`` items find the held-out ones.

    Items that a user has in ``train`` are left out of the list. A user counts if the model knows the
    user and at least one of the user's held-out items. ``popular`` lists the items with most rows
    in ``train``.
    """
    users, items = model.userFactors, model.itemFactors
    relevant = (test.select("user", "item").join(users.select(F.col("id").alias("user")), "user")
                .join(items.select(F.col("id").alias("item")), "item"))
    judged = relevant.groupBy("user").agg(F.count(F.lit(1)).alias("relevant"))
    queries = users.join(judged.select(F.col("user").alias("id")), "id")
    # Ranks as scores: the most frequent item has the highest.
    ranks = index_ids(train, "item", "place").select(
        F.col("item").alias("id"), F.array(-F.col("place").cast("float")).alias("features"))
    anyone = queries.withColumn("features", F.array(F.lit(1.0).cast("float")))
    lists = {"model": recommend_unplayed(queries, items, train, k), "popular": recommend_unplayed(anyone, ranks, train, k)}
    known, rows = items.count(), []
    for method, chosen in lists.items():
        chosen.persist(StorageLevel.DISK_ONLY)  # the search is long, and both figures need it
        covered = chosen.select("item").distinct().count()
        hits = (chosen.join(relevant.withColumn("hit", F.lit(1)), ["user", "item"], "left").groupBy("user")
                .agg(F.count("hit").alias("hits")))
        found = judged.join(hits, "user", "left").na.fill(0, ["hits"]).agg(
            F.count(F.lit(1)).alias("users"), F.avg(F.col("hits") / k).alias("precision"),
            F.avg(F.col("hits") / F.col("relevant")).alias("recall"),
            F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate")).first()
        chosen.unpersist()
        rows.append((method, *found, covered / max(known, 1) if found.users else None))
    return train.sparkSession.createDataFrame(
        rows, "method string, users long, precision double, recall double, hit_rate double, coverage double")


def _fold_error(train: DataFrame, held_out: DataFrame, rank: int, reg: float) -> float | None:
    """RMSE on ``held_out`` of a model that is dropped afterwards."""
    found = evaluate_predictions(predict_ratings(train_als(train, rank=rank, reg=reg), held_out))
    return found.where("metric = 'RMSE'").first()["value"]


def tune_als(train: DataFrame, ranks: Sequence[int] = (10, 20), regs: Sequence[float] = (0.01, 0.1),
             folds: int = 3, seed: int = 42) -> list[tuple[int, float, float]]:
    """Mean RMSE over ``folds`` for each (rank, regularisation), best first.

    A row's fold depends on its user, item and the seed alone.
    """
    fold = split_bucket(F.col("user"), F.col("item"), seed=seed + 1, buckets=folds)
    rows = train.withColumn("_fold", fold).persist()
    scores = []
    for rank in ranks:
        for reg in regs:
            errors = []
            for k in range(folds):
                errors.append(_fold_error(rows.where(F.col("_fold") != k), rows.where(F.col("_fold") == k), rank, reg))
                release_unused(train.sparkSession)
            errors = [e for e in errors if e is not None]
            scores.append((rank, reg, sum(errors) / len(errors) if errors else 0.0))
    rows.unpersist()
    return sorted(scores, key=lambda x: (x[2], x[0], x[1]))
