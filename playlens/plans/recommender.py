"""Entry points for the recommender: dictionaries, ratings, model, evaluation, lists.

``RecommenderRun`` holds one pass of the pipeline over an input folder: the
two id dictionaries and the supported, split ratings are written once (which
cuts lineage before the iterative fit), the model is fitted once, when needed, and saved,
and every entry point reads from that run. Within one Spark application a
second entry point over the same input reuses the run instead of refitting.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import recommender as rec
from playlens.operators.fold_in import fold_in
from playlens.plans.layers import Layers, default_root, kept_layers, persist
from playlens.session import checkpoint_dir, join_path
from playlens.sources.tables import read_table

# The latest run of each (application, input folder).
_RUNS: dict[tuple[str, str], "RecommenderRun"] = {}


class RecommenderRun:
    """One fitted pipeline over an input folder, written under ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str,
                 layers: Layers | None = None):
        self.spark = spark
        self.root = root
        self.data_dir = data_dir
        checkpoint_dir(spark)
        self.layers = layers or Layers(spark, data_dir, root=root, keep=True, hold=True)
        l = self.layers.l()
        self.users = persist(spark, rec.index_ids(l, "user_id", "user_idx"),
                             self.path("user_mapping"))
        self.tracks = persist(spark, rec.index_ids(l, "track_id", "track_idx"),
                              self.path("track_mapping"))
        ratings = persist(spark, rec.encode_ratings(l, self.users, self.tracks), self.path("ratings"))
        if layers is None:
            self.layers.release()
        self.supported = persist(spark, rec.filter_min_support(ratings), self.path("ratings_supported"))
        persist(spark, rec.support_summary(self.supported),
                join_path(root, "reports", "recommender", "support_filter"), single_file=True)
        self.split = persist(spark, rec.train_test_split(self.supported), self.path("ratings_split"))
        persist(spark, rec.split_summary(self.split),
                join_path(root, "reports", "recommender", "split_sizes"), single_file=True)
        self.train = self.split.where(F.col("split") == "train")
        self.test = self.split.where(F.col("split") == "test")
        self._model: ALSModel | None = None
        _RUNS[(spark.sparkContext.applicationId, data_dir)] = self

    @property
    def model(self) -> ALSModel:
        """The fitted model; fitted and saved when first asked for."""
        if self._model is None:
            self._model = rec.train_als(self.train)
            self._model.write().overwrite().save(self.model_path)
        return self._model

    def path(self, name: str) -> str:
        return join_path(self.root, "recommender", name)

    @property
    def model_path(self) -> str:
        return join_path(self.root, "models", "als")

    def reload_model(self) -> ALSModel:
        assert self.model
        return ALSModel.load(self.model_path)


def _run_for(spark: SparkSession, data_dir: str) -> RecommenderRun:
    return (_RUNS.get((spark.sparkContext.applicationId, data_dir))
            or RecommenderRun(spark, data_dir, default_root(spark)))


def _out(spark: SparkSession, folder: str, name: str) -> str:
    return join_path(default_root(spark), folder, name)


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the clean play totals."""
    return rec.interaction_stats(Layers(spark, data_dir).l())


def user_interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count/mean/stddev/min/max of per-listener track counts and mean plays."""
    return rec.user_interaction_profile(Layers(spark, data_dir).l())


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense listener index, most active listener first."""
    checkpoint_dir(spark)
    return rec.index_ids(Layers(spark, data_dir).l(), "user_id", "user_idx")


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer (user, item, rating) triples of the clean play totals."""
    checkpoint_dir(spark)
    l = kept_layers(spark, data_dir).l()
    return rec.encode_ratings(l, rec.index_ids(l, "user_id", "user_idx"),
                              rec.index_ids(l, "track_id", "track_idx"))


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose user and item each have at least five ratings.

    What is left is also reported, under reports/recommender/support_filter.
    """
    return _run_for(spark, data_dir).supported


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported ratings labelled 'train' or 'test' from a seeded hash.

    Sizes and shares are also reported, under reports/recommender/split_sizes.
    """
    return _run_for(spark, data_dir).split


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor rows of the fitted non-negative ALS model."""
    return rec.model_factors(_run_for(spark, data_dir).model)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings with the model's prediction."""
    run = _run_for(spark, data_dir)
    return rec.predict_ratings(run.model, run.test)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the held-out predictions, written under metrics/."""
    run = _run_for(spark, data_dir)
    metrics = rec.evaluate_predictions(rec.predict_ratings(run.model, run.test))
    return persist(spark, metrics, _out(spark, "metrics", "als_evaluation"),
                   single_file=True)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-scoring tracks for every trained listener."""
    run = _run_for(spark, data_dir)
    return persist(spark, rec.recommend_for_users(run.model, 10),
                   _out(spark, "recommendations", "user_recommendations"))


def recommend_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-scoring listeners for every trained track."""
    run = _run_for(spark, data_dir)
    return persist(spark, rec.recommend_for_items(run.model, 10),
                   _out(spark, "recommendations", "item_recommendations"))


def recommend_for_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-scoring tracks for listeners 0 to 4."""
    run = _run_for(spark, data_dir)
    chosen = rec.first_users(run.model.userFactors, range(5))
    return rec.recommend_for_subset(run.model, chosen, 5)


def explode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listener and recommended track."""
    flat = rec.explode_recommendations(recommend_for_users(spark, data_dir))
    return persist(spark, flat, _out(spark, "recommendations", "flat_recommendations"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and range of all recommendation scores."""
    return rec.score_distribution(explode_recommendations(spark, data_dir))


def save_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mappings read back from storage; the model is saved and reloadable."""
    run = _run_for(spark, data_dir)
    users = read_table(spark, run.path("user_mapping"))
    tracks = read_table(spark, run.path("track_mapping"))
    run.reload_model()
    return rec.mapping_rows(users, tracks)


def _named(run: RecommenderRun, best: DataFrame, name: str) -> DataFrame:
    """Write recommendations with original ids, titles and artists."""
    named = (best.join(run.users, best["user"] == run.users["user_idx"])
             .join(run.tracks, best["item"] == run.tracks["track_idx"])
             .join(run.layers.m().select("track_id", "title", "artist"), "track_id", "left")
             .select("user_id", "position", "track_id", "title", "artist", "score"))
    return persist(run.spark, named, _out(run.spark, "recommendations", name))


def listener_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained listener's ten best tracks not yet played, with ids, title and artist."""
    run = _run_for(spark, data_dir)
    best = rec.recommend_unplayed(run.model.userFactors, run.model.itemFactors,
                                  read_table(spark, run.path("ratings")), 10)
    return _named(run, best, "listener_recommendations")


def new_listener_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best unplayed tracks for each listener that the saved model doesn't know, without a new fit."""
    run = _run_for(spark, data_dir)
    model, ratings = run.reload_model(), read_table(spark, run.path("ratings"))
    new = ratings.join(model.userFactors.select(F.col("id").alias("user")), "user", "left_anti")
    factors = persist(spark, fold_in(new, model.itemFactors, reg=0.1), _out(spark, "recommender", "new_user_factors"))
    return _named(run, rec.recommend_unplayed(factors, model.itemFactors, new, 10), "new_listener_recommendations")


def ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model's lists find held-out plays, beside those of the most popular tracks."""
    run = _run_for(spark, data_dir)
    return persist(spark, rec.evaluate_rankings(run.model, run.train, run.test),
                   _out(spark, "metrics", "ranking_evaluation"), single_file=True)


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of four settings; the best model is saved and measured on the test rows."""
    run, root = _run_for(spark, data_dir), default_root(spark)
    scores = rec.tune_als(run.train)
    rank, reg, _ = scores[0]
    model = rec.train_als(run.train, rank=rank, reg=reg)
    model.write().overwrite().save(join_path(root, "models", "als_best"))
    persist(spark, rec.evaluate_predictions(rec.predict_ratings(model, run.test)),
            join_path(root, "metrics", "als_best_evaluation"), single_file=True)
    table = spark.createDataFrame([(*x, x is scores[0]) for x in scores],
                                  "rank int, reg_param double, rmse double, best boolean")
    return persist(spark, table, join_path(root, "metrics", "als_settings"), order=["rank", "reg_param"],
                   single_file=True)
