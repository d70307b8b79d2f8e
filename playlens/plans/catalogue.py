"""Single-query entry points for ingestion, cleaning and catalogue profiles.

Each function takes a session and the folder holding the staging inputs,
builds its result from them in one plan, writes it where the job writes it
(under the session's output root) and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import cleaning, genres, ingest, profiling, reports, similar_sound
from playlens.plans.layers import Layers, default_root, persist
from playlens.session import join_path
from playlens.sources.tables import discarded_after


def _out(spark: SparkSession, folder: str, name: str) -> str:
    return join_path(default_root(spark), folder, name)


def ingest_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows, written as music_raw."""
    df = ingest.ingest_music(Layers(spark, data_dir).music_info())
    return persist(spark, df, _out(spark, "raw-parquet", "music_raw"))


def ingest_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listening rows, written as listening_raw."""
    df = ingest.ingest_listening(Layers(spark, data_dir).listening_history())
    return persist(spark, df, _out(spark, "raw-parquet", "listening_raw"))


def dedupe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed catalogue row per track id."""
    return cleaning.dedupe_tracks(Layers(spark, data_dir).music_raw())


def clean_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue, written as music_clean."""
    df = Layers(spark, data_dir).m()
    return persist(spark, df, _out(spark, "cleaned", "music_clean"))


def clean_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean play totals per listener and track, written as listening_clean."""
    df = Layers(spark, data_dir).l()
    return persist(spark, df, _out(spark, "cleaned", "listening_clean"))


def music_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalogue with per-track statistics, written as music_with_stats."""
    df = Layers(spark, data_dir).ms()
    return persist(spark, df, _out(spark, "cleaned", "music_with_stats"))


def quarantine_listening_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging listening rows the cleaning discards, with the reason, written to quarantine."""
    df = ingest.quarantine_listening_rows(Layers(spark, data_dir).listening_history())
    return persist(spark, df, _out(spark, "quarantine", "listening_rejected"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, rejected rows, late rows and landing-time range."""
    df = ingest.delivery_audit(Layers(spark, data_dir).listening_history())
    return persist(spark, df, _out(spark, "audit", "delivery_audit"), order=["src_file"])


def fill_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted genre for every track without one; the model and its accuracy are written too."""
    root = default_root(spark)
    m = Layers(spark, data_dir, root=root, keep=True).m()
    learned, held_out = genres.split_known(m)
    model = genres.train_genre_model(learned)
    if model is None:
        return spark.createDataFrame([], "track_id string, predicted_genre string, confidence double")
    model.write().overwrite().save(join_path(root, "models", "genres"))
    persist(spark, genres.genre_accuracy(genres.predict_genres(model, held_out), learned),
            join_path(root, "metrics", "genre_accuracy"), single_file=True)
    found = genres.predict_genres(model, m.where(F.col("genre") == genres.UNKNOWN)).drop("genre")
    return persist(spark, found, join_path(root, "cleaned", "predicted_genres"))


def similar_sounding_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks that sound most like each catalogue track, played or not."""
    root = default_root(spark)
    with discarded_after(spark, root) as folder:
        found = similar_sound.similar_sounding_tracks(Layers(spark, data_dir).m(), folder)
        return persist(spark, found, join_path(root, "recommendations", "similar_sounding_tracks"))


def top_genres_by_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 genres of the clean catalogue by tracks."""
    return profiling.top_genres_by_songs(Layers(spark, data_dir).m(), k=10)


def top_artists_by_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 artists of the clean catalogue by tracks (missing artists kept)."""
    return profiling.top_artists_by_songs(Layers(spark, data_dir).m(), k=10)


def decade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalogue tracks per decade label."""
    return profiling.decade_distribution(Layers(spark, data_dir).m())


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clean catalogue rows in track-id order."""
    return reports.preview(Layers(spark, data_dir).m(), n=5,
                           columns=["track_id", "title", "artist", "genre", "year"],
                           order_by=["track_id"])
