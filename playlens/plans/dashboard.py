"""Entry points for the dashboard figures over the track statistics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import approx, charts, reports
from playlens.operators.explorer import TrackExplorer
from playlens.operators.ingest import valid_listening_rows
from playlens.plans.layers import Layers, default_root, persist
from playlens.session import join_path
from playlens.sources.text import export_csv


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks, total plays, summed per-track listeners and mean popularity score."""
    return reports.overview_kpis(Layers(spark, data_dir).ms())


def top_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks with the highest popularity score."""
    return reports.top_by_popularity(Layers(spark, data_dir).ms(), k=10)


def numeric_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per numeric decade for tracks with a known year."""
    return reports.numeric_decade_counts(Layers(spark, data_dir).m())


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre and the earliest and latest known year, for the explorer filters."""
    return reports.filter_domains(Layers(spark, data_dir).m())


def explore_tracks(spark: SparkSession, data_dir: str, genre: str | None = "rock",
                   years: tuple[int, int] | None = None, min_plays: int = 10) -> DataFrame:
    """Explorer matches, exported whole as CSV with a header and returned in explorer order.

    The returned popularity score is a BIGINT; the exported one has no such limit.
    """
    root = default_root(spark)
    explorer = TrackExplorer(spark, join_path(root, "explorer"))
    explorer.refresh(Layers(spark, data_dir).ms())
    df = explorer.tracks(genre, years, min_plays)
    export_csv(df, join_path(root, "exports", "explore_tracks_csv"))
    return df.withColumn("popularity_score", F.col("popularity_score").cast("bigint"))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, rows and first numeric mean of the track statistics table."""
    return reports.table_summary(Layers(spark, data_dir).ms())


def genre_shares(spark: SparkSession, data_dir: str, by: str = "tracks") -> DataFrame:
    """Each known genre's percentage of all known-genre tracks (or plays)."""
    return reports.genre_shares(Layers(spark, data_dir).ms(), by=by)


def genre_play_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known genre's share of all known-genre plays."""
    return reports.genre_shares(Layers(spark, data_dir).ms(), by="plays")


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per catalogue track, from the raw staging rows."""
    layers = Layers(spark, data_dir)
    return approx.approx_unique_listeners(layers.m(),
                                          valid_listening_rows(layers.listening_history()))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with at least one percent of all valid plays."""
    history = Layers(spark, data_dir).listening_history()
    return approx.heavy_hitter_tracks(valid_listening_rows(history), threshold=0.01)


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every data set of the dashboard; returns the first page of its track explorer.

    ``matches`` counts all tracks that pass the explorer's standard filters: any
    genre, a known year and any number of plays. All of them are exported as CSV.
    """
    root = default_root(spark)
    layers = Layers(spark, data_dir, root=root, keep=True)
    m, ms = layers.m(), layers.ms()
    sets = {
        "overview_kpis": reports.overview_kpis(ms),
        "top_by_popularity": reports.top_by_popularity(ms),
        "genre_bars": reports.genre_bars(ms),
        "numeric_decade_counts": reports.numeric_decade_counts(m),
        "filter_domains": reports.filter_domains(m),
        "genre_chart_preview": reports.genre_chart_preview(
            charts.top_tracks_by_genre(m, layers.l(), profile=layers.profile())),
    }
    for name, df in sets.items():
        persist(spark, df, join_path(root, "dashboard", name), single_file=True)
    matching = reports.explore_tracks(ms, genre=None, min_plays=0)
    export_csv(matching, join_path(root, "exports", "explorer_csv"))
    return persist(spark, reports.explorer_page(matching), join_path(root, "dashboard", "explorer_page"),
                   order=["position"], single_file=True)
