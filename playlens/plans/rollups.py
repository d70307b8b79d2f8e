"""Entry points for the dashboard figures built on the per-key rollup jobs.

The four rollup jobs themselves (artist plays, listeners' top genres, decade
statistics, listener activity) live in ``playlens.plans.jobs``; each writes
its narrow input extract as headerless tab-separated text and its result as
Parquet under ``mapreduce/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import reports
from playlens.plans.jobs import artist_plays_job, decade_stats_job, user_activity_job


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener counts and shares per activity type."""
    return reports.activity_shares(user_activity_job(spark, data_dir))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered top 20 artists by plays."""
    return reports.artist_leaderboard(artist_plays_job(spark, data_dir), k=20)


def feature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of mean energy and danceability from the 1950s to the latest decade."""
    return reports.feature_change(decade_stats_job(spark, data_dir), base="1950s")
