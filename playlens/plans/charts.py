"""Single-query entry points for the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import charts
from playlens.operators.ingest import valid_listening_rows
from playlens.plans.layers import Layers, default_root, kept_layers, persist
from playlens.session import join_path


def _out(spark: SparkSession, name: str) -> str:
    return join_path(default_root(spark), "charts", name)


def top_tracks(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Global top-``k`` track chart, written as top_100_global."""
    layers = Layers(spark, data_dir)
    df = charts.top_tracks(layers.m(), layers.l(), k=k)
    return persist(spark, df, _out(spark, "top_100_global"),
                   order=[F.col("total_plays").desc(), F.col("track_id").asc()],
                   single_file=True)


def top_tracks_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 tracks per known genre, written as top_50_by_genre."""
    layers = Layers(spark, data_dir)
    df = charts.top_tracks_by_genre(layers.m(), layers.l(), k=50)
    return persist(spark, df, _out(spark, "top_50_by_genre"),
                   order=["genre", "genre_rank"])


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 artists over played tracks, written as top_50_artists."""
    layers = kept_layers(spark, data_dir)
    df = charts.top_artists(layers.m(), layers.l(), k=50)
    return persist(spark, df, _out(spark, "top_50_artists"),
                   order=[F.col("total_plays").desc(), F.col("artist").asc_nulls_last()],
                   single_file=True)


def sampled_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 tracks on a repeatable 1% sample of play totals."""
    layers = Layers(spark, data_dir)
    return charts.sampled_top_tracks(layers.m(), layers.l(), fraction=0.01, k=20)


def monthly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 tracks of every delivery month, written as monthly_top_100."""
    layers = Layers(spark, data_dir)
    df = charts.monthly_charts(layers.m(), valid_listening_rows(layers.listening_history()))
    return persist(spark, df, _out(spark, "monthly_top_100"), order=["month", "month_rank"])
