"""The ten jobs and the pipeline that runs them under one output root.

Layout under the root: ``raw-parquet/`` (typed inputs), ``cleaned/`` (clean
layers and track statistics), ``analysis/``, ``trends/``, ``charts/``,
``mapreduce/`` (rollup extracts as TSV and their results), ``recommender/``,
``recommendations/``, ``metrics/``, ``models/`` and ``reports/`` (small
top-k tables each job reports). Every table is replaced in full when
rewritten, so a rerun is idempotent. ``run_all_jobs`` notes its run, the state
of the inputs, and each finished job and layer of that run; after a stop it
skips what the run has finished and rewrites everything else, giving the same
tables as an uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import (
    charts, exploration, ingest, profiling, recommender as rec, reports, rollups, trends,
)
from playlens.plans.layers import Layers, default_root, persist
from playlens.plans.recommender import RecommenderRun
from playlens.session import join_path
from playlens.sources.tables import input_identity, is_marked, mark, read_table
from playlens.sources.text import read_tsv, write_tsv

# Tables each job writes, as (folder, name), in the order the job writes them.
JOB_TABLES: dict[str, list[tuple[str, str]]] = {
    "ingest_job": [("raw-parquet", "music_raw"), ("raw-parquet", "listening_raw")],
    "clean_job": [("cleaned", "music_clean"), ("cleaned", "listening_clean"),
                  ("cleaned", "track_play_profile"), ("cleaned", "listener_counts"),
                  ("cleaned", "music_with_stats")],
    "exploration_job": [("analysis", n) for n in (
        "audio_features_stats", "decade_evolution", "genre_popularity", "artist_popularity",
        "user_behavior", "user_segments", "most_played_songs", "popularity_tiers")],
    "trends_job": [("trends", n) for n in (
        "genre_trends_by_decade", "genre_evolution", "artist_trends_by_decade",
        "artist_consistency", "musical_diversity", "genre_momentum")],
    "recommender_job": [("recommender", "user_mapping"), ("recommender", "track_mapping"),
                        ("metrics", "als_evaluation"),
                        ("recommendations", "user_recommendations"),
                        ("recommendations", "item_recommendations"),
                        ("recommendations", "flat_recommendations")],
    "charts_job": [("charts", "top_100_global"), ("charts", "top_50_by_genre"),
                   ("charts", "top_50_artists")],
    "artist_plays_job": [("mapreduce", "artist_plays")],
    "user_genres_job": [("mapreduce", "user_genres")],
    "decade_stats_job": [("mapreduce", "decade_stats")],
    "user_activity_job": [("mapreduce", "user_activity")],
}

# Tables whose contents come from the learned model.
MODEL_TABLES = {"als_evaluation", "user_recommendations", "item_recommendations",
                "flat_recommendations"}
# Per-track and per-group aggregates written only to speed up later jobs.
HELPER_TABLES = {"track_play_profile", "listener_counts"}
# Headerless tab-separated extracts the rollup jobs write beside their results.
TSV_EXTRACTS = ["artist_plays_input", "user_genres_input", "decade_stats_input",
                "user_activity_input"]


def _table(root: str, folder: str, name: str) -> str:
    return join_path(root, folder, name)


def _report(spark: SparkSession, root: str, job: str, name: str, df: DataFrame) -> None:
    """Write a small top-k report table of a job."""
    persist(spark, df, join_path(root, "reports", job, name), single_file=True)


def _layers(spark: SparkSession, data_dir: str, root: str | None,
            layers: Layers | None) -> tuple[str, Layers]:
    root = root or default_root(spark)
    return root, layers or Layers(spark, data_dir, root=root, keep=True)


@contextmanager
def _held_layers(spark: SparkSession, data_dir: str, root: str | None,
                 layers: Layers | None) -> Iterator[tuple[str, Layers]]:
    """As ``_layers``, for a job whose result doesn't need the play totals once it is returned."""
    root = root or default_root(spark)
    own = layers or Layers(spark, data_dir, root=root, keep=True, hold=True)
    try:
        yield root, own
    finally:
        if layers is None:
            own.release()


def ingest_job(spark: SparkSession, data_dir: str, root: str | None = None,
               layers: Layers | None = None) -> DataFrame:
    """Job 1: land typed raw tables; report raw top genres, artists and decades."""
    root, layers = _layers(spark, data_dir, root, layers)
    music_raw = layers.music_raw(write=True)
    listening_raw = layers.listening_raw(write=True)
    _report(spark, root, "ingest", "top_genres",
            profiling.top_genres_by_songs(music_raw, k=10, drop_blank=True))
    _report(spark, root, "ingest", "top_artists",
            profiling.top_artists_by_songs(music_raw, k=10, drop_blank=True))
    _report(spark, root, "ingest", "decades", profiling.decade_distribution(music_raw))
    return ingest.ingest_summary(music_raw, listening_raw)


def clean_job(spark: SparkSession, data_dir: str, root: str | None = None,
              layers: Layers | None = None) -> DataFrame:
    """Job 2: clean catalogue, clean play totals and track statistics, with a row audit."""
    root, layers = _layers(spark, data_dir, root, layers)
    m, l = layers.m(write=True), layers.l(write=True)
    layers.profile(write=True)
    layers.listeners(write=True)
    ms = layers.ms(write=True)
    _report(spark, root, "clean", "top_genres", profiling.top_genres_by_songs(m, k=10))
    _report(spark, root, "clean", "top_artists", profiling.top_artists_by_songs(m, k=10))
    _report(spark, root, "clean", "decades", profiling.decade_distribution(m))
    return profiling.cleaning_audit(layers.music_raw(), m, layers.listening_raw(), l, ms)


def exploration_job(spark: SparkSession, data_dir: str, root: str | None = None,
                    layers: Layers | None = None) -> DataFrame:
    """Job 3: write the exploratory tables and return the dataset summary."""
    root, layers = _layers(spark, data_dir, root, layers)
    m, l, ms = layers.m(), layers.l(), layers.ms()
    p, u = layers.profile(), layers.listeners()
    out = {name: _table(root, folder, name) for folder, name in JOB_TABLES["exploration_job"]}
    persist(spark, exploration.audio_features_stats(m), out["audio_features_stats"],
            single_file=True)
    persist(spark, exploration.decade_evolution(m), out["decade_evolution"], single_file=True)
    persist(spark, exploration.genre_popularity(m, l, profile=p, listeners=u),
            out["genre_popularity"])
    persist(spark, exploration.artist_popularity(m, l, profile=p, listeners=u),
            out["artist_popularity"])
    behavior = persist(spark, exploration.user_behavior(l), out["user_behavior"])
    persist(spark, exploration.user_segments(behavior), out["user_segments"], single_file=True)
    persist(spark, exploration.most_played_songs(ms), out["most_played_songs"], single_file=True)
    persist(spark, exploration.popularity_tiers(ms), out["popularity_tiers"], single_file=True)
    return exploration.dataset_summary(m, l)


TREND_METRICS = {
    "genre_trends_by_decade": "Genre trends by decade",
    "genre_evolution": "Genre evolution records",
    "artist_trends_by_decade": "Artist trends by decade",
    "artist_consistency": "Artist consistency profiles",
    "musical_diversity": "Musical diversity records",
    "genre_momentum": "Genre momentum analysis",
}


def trends_job(spark: SparkSession, data_dir: str, root: str | None = None,
               layers: Layers | None = None) -> DataFrame:
    """Job 4: write the six trend tables; return their row counts."""
    root, layers = _layers(spark, data_dir, root, layers)
    m, l, p, u = layers.m(), layers.l(), layers.profile(), layers.listeners()
    out = {name: _table(root, folder, name) for folder, name in JOB_TABLES["trends_job"]}
    built = {
        "genre_trends_by_decade": trends.genre_trends_by_decade(m, l, profile=p, listeners=u),
        "genre_evolution": trends.genre_evolution(m, l, profile=p),
        "artist_trends_by_decade": trends.artist_trends_by_decade(m, l, profile=p, listeners=u),
        "artist_consistency": trends.artist_consistency(m, l, profile=p),
        "musical_diversity": trends.musical_diversity(m),
    }
    written = {name: persist(spark, df, out[name], single_file=name == "musical_diversity")
               for name, df in built.items()}
    written["genre_momentum"] = persist(spark, trends.genre_momentum(written["genre_evolution"]),
                                        out["genre_momentum"])
    _report(spark, root, "trends", "top_genres_per_decade",
            trends.top_genres_per_decade(written["genre_trends_by_decade"]))
    _report(spark, root, "trends", "top_artists_per_decade",
            trends.top_artists_per_decade(written["artist_trends_by_decade"]))
    _report(spark, root, "trends", "artist_types",
            trends.artist_type_distribution(written["artist_consistency"]))
    _report(spark, root, "trends", "one_hit_wonders",
            trends.one_hit_wonders(written["artist_consistency"]))
    _report(spark, root, "trends", "emerging_genres",
            trends.emerging_genres(written["genre_momentum"]))
    _report(spark, root, "trends", "declining_genres",
            trends.declining_genres(written["genre_momentum"]))
    counts = profiling.table_counts({TREND_METRICS[k]: v for k, v in written.items()})
    return counts.select(F.col("table_name").alias("metric"), F.col("records").alias("value"))


def recommender_job(spark: SparkSession, data_dir: str, root: str | None = None,
                    layers: Layers | None = None) -> DataFrame:
    """Job 5: fit and evaluate the recommender; write lists, mappings and metrics."""
    with _held_layers(spark, data_dir, root, layers) as (root, layers):
        l = layers.l()
        _report(spark, root, "recommender", "interaction_stats", rec.interaction_stats(l))
        _report(spark, root, "recommender", "user_interaction_profile",
                rec.user_interaction_profile(l))
        run = RecommenderRun(spark, data_dir, root, layers=layers)
        metrics = persist(spark, rec.evaluate_predictions(rec.predict_ratings(run.model, run.test)),
                          _table(root, "metrics", "als_evaluation"), single_file=True)
        users = persist(spark, rec.recommend_for_users(run.model, 10),
                        _table(root, "recommendations", "user_recommendations"))
        persist(spark, rec.recommend_for_items(run.model, 10),
                _table(root, "recommendations", "item_recommendations"))
        persist(spark, rec.explode_recommendations(users),
                _table(root, "recommendations", "flat_recommendations"))
        chosen = rec.first_users(run.model.userFactors, range(5))
        _report(spark, root, "recommender", "subset_recommendations",
                rec.explode_recommendations(rec.recommend_for_subset(run.model, chosen, 5)))
        return metrics


def charts_job(spark: SparkSession, data_dir: str, root: str | None = None,
               layers: Layers | None = None) -> DataFrame:
    """Job 6: global, per-genre and artist charts; returns the global chart."""
    with _held_layers(spark, data_dir, root, layers) as (root, layers):
        m, l, p, u = layers.m(), layers.l(), layers.profile(), layers.listeners()
        top = persist(spark, charts.top_tracks(m, l, k=100, profile=p),
                      _table(root, "charts", "top_100_global"),
                      order=[F.col("total_plays").desc(), F.col("track_id").asc()], single_file=True)
        by_genre = persist(spark, charts.top_tracks_by_genre(m, l, k=50, profile=p),
                           _table(root, "charts", "top_50_by_genre"))
        persist(spark, charts.top_artists(m, l, k=50, profile=p, listeners=u),
                _table(root, "charts", "top_50_artists"), single_file=True)
        _report(spark, root, "charts", "preview", reports.preview(top, n=10))
        _report(spark, root, "charts", "genre_preview", reports.genre_chart_preview(by_genre))
        return top


def _rollup(spark: SparkSession, root: str, name: str, rows: DataFrame,
            result: Callable[[DataFrame], DataFrame], order=None, single_file=False) -> DataFrame:
    write_tsv(rows, _table(root, "mapreduce", f"{name}_input"))
    return persist(spark, result(rows), _table(root, "mapreduce", name), order=order,
                   single_file=single_file)


def artist_plays_job(spark: SparkSession, data_dir: str, root: str | None = None,
                     layers: Layers | None = None) -> DataFrame:
    """Job 7: total plays per normalised artist over played catalogue tracks."""
    root, layers = _layers(spark, data_dir, root, layers)
    return _rollup(spark, root, "artist_plays",
                   rollups.artist_plays_input(layers.m(), layers.l()), rollups.artist_plays)


def user_genres_job(spark: SparkSession, data_dir: str, root: str | None = None,
                    layers: Layers | None = None) -> DataFrame:
    """Job 8: each listener's three most played known genres."""
    root, layers = _layers(spark, data_dir, root, layers)
    return _rollup(spark, root, "user_genres",
                   rollups.user_genres_input(layers.m(), layers.l()), rollups.user_top_genres)


def decade_stats_job(spark: SparkSession, data_dir: str, root: str | None = None,
                     layers: Layers | None = None) -> DataFrame:
    """Job 9: per-decade counts and audio means over complete rows."""
    root, layers = _layers(spark, data_dir, root, layers)
    return _rollup(spark, root, "decade_stats", rollups.decade_stats_input(layers.m()),
                   rollups.decade_stats, order=["decade"], single_file=True)


def user_activity_job(spark: SparkSession, data_dir: str, root: str | None = None,
                      layers: Layers | None = None) -> DataFrame:
    """Job 10: per-listener tracks, plays and activity type."""
    root, layers = _layers(spark, data_dir, root, layers)
    return _rollup(spark, root, "user_activity", rollups.user_activity_input(layers.l()),
                   rollups.user_activity)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest_job": ingest_job,
    "clean_job": clean_job,
    "exploration_job": exploration_job,
    "trends_job": trends_job,
    "recommender_job": recommender_job,
    "charts_job": charts_job,
    "artist_plays_job": artist_plays_job,
    "user_genres_job": user_genres_job,
    "decade_stats_job": decade_stats_job,
    "user_activity_job": user_activity_job,
}


def _run_markers(spark: SparkSession, data_dir: str, root: str, resume: bool) -> str:
    """Folder for the markers of this run: the latest run's if it is to go on, else a new one.

    A run goes on only over inputs in the state in which it began.
    """
    runs = join_path(root, "_runs")
    identity = input_identity(spark, data_dir, ("music_info", "listening_history"))
    try:
        latest = spark.read.schema("number long, run string, inputs string").json(runs).orderBy(
            F.col("number").desc(), "run").first()
    except AnalysisException:
        latest = None
    if resume and latest and latest.inputs == identity:
        return join_path(root, "_jobs", latest.run)
    run = uuid.uuid4().hex
    spark.createDataFrame([(latest.number + 1 if latest else 1, run, identity)],
                          "number long, run string, inputs string").coalesce(1).write.mode("append").json(runs)
    return join_path(root, "_jobs", run)


def run_all_jobs(spark: SparkSession, data_dir: str, root: str | None = None,
                 resume: bool = True) -> DataFrame:
    """Run the ten jobs in order under ``root``; return the row count of each written table.

    With ``resume`` the latest run under ``root`` goes on where it stopped:
    its finished jobs are skipped and its finished layers reused. A run over
    inputs that have changed since, or without ``resume``, starts afresh.
    """
    root = root or join_path(default_root(spark), "pipeline")
    markers = _run_markers(spark, data_dir, root, resume)
    layers = Layers(spark, data_dir, root=root, markers=join_path(markers, "layers"), keep=True, hold=True)
    try:
        for name, job in JOBS.items():
            if is_marked(spark, join_path(markers, name)):
                continue
            # A job writes its tables as it runs; its returned result is not pulled
            # to the driver (two jobs return one row per listener).
            job(spark, data_dir, root=root, layers=layers)
            mark(spark, join_path(markers, name))
    finally:
        layers.release()
    tables = {name: read_table(spark, _table(root, folder, name))
              for job in JOBS for folder, name in JOB_TABLES[job]
              if name not in MODEL_TABLES and name not in HELPER_TABLES}
    tables.update({name: read_tsv(spark, _table(root, "mapreduce", name))
                   for name in TSV_EXTRACTS})
    return profiling.table_counts(tables)


def pipeline_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole pipeline afresh under the session's output root and count its tables."""
    return run_all_jobs(spark, data_dir, resume=False)
