"""Single-query entry points for exploration and trend tables.

Tables whose job writes them are written under ``<root>/analysis`` or
``<root>/trends`` and returned as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import exploration, similar_artists as audiences, trends
from playlens.operators.recommender import index_ids
from playlens.plans.layers import Layers, default_root, kept_layers, persist
from playlens.session import join_path, shuffle_width


def _analysis(spark: SparkSession, name: str) -> str:
    return join_path(default_root(spark), "analysis", name)


def _trends(spark: SparkSession, name: str) -> str:
    return join_path(default_root(spark), "trends", name)


# Exploration ------------------------------------------------------------------

def audio_features_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global audio profile of plausible-length tracks, written under analysis/."""
    df = exploration.audio_features_stats(Layers(spark, data_dir).m())
    return persist(spark, df, _analysis(spark, "audio_features_stats"), single_file=True)


def decade_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, tempo, loudness and mood means per release decade, written under analysis/."""
    df = exploration.decade_evolution(Layers(spark, data_dir).m())
    return persist(spark, df, _analysis(spark, "decade_evolution"), order=["decade"],
                   single_file=True)


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known genre with at least ten tracks: size, plays, listeners, weighted means."""
    layers = kept_layers(spark, data_dir)
    df = exploration.genre_popularity(layers.m(), layers.l())
    return persist(spark, df, _analysis(spark, "genre_popularity"))


def top_genres_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most played genres of the genre popularity table."""
    return exploration.top_genres_by_plays(genre_popularity(spark, data_dir))


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist with at least three tracks: plays, listeners, genre and active years."""
    layers = kept_layers(spark, data_dir)
    df = exploration.artist_popularity(layers.m(), layers.l())
    return persist(spark, df, _analysis(spark, "artist_popularity"))


def top_artists_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most played artists with their active years as text."""
    return exploration.top_artists_active_years(artist_popularity(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist the ten with the highest share of common listeners."""
    layers = kept_layers(spark, data_dir)
    known = layers.m().where(F.col("artist") != "").select("track_id", "artist")
    artists = index_ids(known, "artist", "artist_id")
    # All artists of a listener are brought together at once, for the distinct pairs and for the lists made of them.
    listeners = (layers.l().join(known.join(artists, "artist"), "track_id").select("user_id", "artist_id")
                 .repartition(shuffle_width(spark), "user_id").distinct())
    return audiences.similar_artists(listeners, artists, k=10)


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: distinct tracks, total plays, mean and largest per-track count."""
    df = exploration.user_behavior(Layers(spark, data_dir).l())
    return persist(spark, df, _analysis(spark, "user_behavior"))


def user_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four headline listener figures from the per-listener table."""
    return exploration.user_behavior_summary(user_behavior(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners per track-count segment with mean plays, written under analysis/."""
    df = exploration.user_segments(user_behavior(spark, data_dir))
    return persist(spark, df, _analysis(spark, "user_segments"), order=["user_segment"],
                   single_file=True)


def most_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most played catalogue tracks with rounded features."""
    df = exploration.most_played_songs(Layers(spark, data_dir).ms())
    # The track id is not an output column; the written order is the chart order.
    return persist(spark, df, _analysis(spark, "most_played_songs"), single_file=True)


def popularity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio means for four play-count tiers of catalogue tracks."""
    df = exploration.popularity_tiers(Layers(spark, data_dir).ms())
    return persist(spark, df, _analysis(spark, "popularity_tiers"), single_file=True)


# Trends -----------------------------------------------------------------------

def genre_trends_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade and known genre with five or more tracks, ranked by plays."""
    layers = kept_layers(spark, data_dir)
    df = trends.genre_trends_by_decade(layers.m(), layers.l())
    return persist(spark, df, _trends(spark, "genre_trends_by_decade"),
                   order=["decade", "popularity_rank"])


def top_genres_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked genres of every decade."""
    return trends.top_genres_per_decade(genre_trends_by_decade(spark, data_dir))


def genre_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known genre and year from 1950 with three or more tracks."""
    layers = Layers(spark, data_dir)
    df = trends.genre_evolution(layers.m(), layers.l())
    return persist(spark, df, _trends(spark, "genre_evolution"))


def selected_genre_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly evolution of five named genres between 1990 and 2015."""
    return trends.selected_genre_evolution(genre_evolution(spark, data_dir))


def artist_trends_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade and artist with three or more dated tracks, ranked by plays."""
    layers = kept_layers(spark, data_dir)
    df = trends.artist_trends_by_decade(layers.m(), layers.l())
    return persist(spark, df, _trends(spark, "artist_trends_by_decade"),
                   order=["decade", "popularity_rank"])


def top_artists_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen best-ranked artists of every decade."""
    return trends.top_artists_per_decade(artist_trends_by_decade(spark, data_dir))


def artist_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every played artist classified by the spread of its listener counts."""
    layers = Layers(spark, data_dir)
    df = trends.artist_consistency(layers.m(), layers.l())
    return persist(spark, df, _trends(spark, "artist_consistency"))


def artist_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists per consistency type with mean plays and track counts."""
    return trends.artist_type_distribution(artist_consistency(spark, data_dir))


def one_hit_wonders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty one-hit wonders with the largest single listener count."""
    return trends.one_hit_wonders(artist_consistency(spark, data_dir))


def musical_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, the entropy of tracks over genre-year cells."""
    df = trends.musical_diversity(Layers(spark, data_dir).m())
    return persist(spark, df, _trends(spark, "musical_diversity"), order=["decade"],
                   single_file=True)


def genre_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: plays by decade from 1990, growth into the 2010s and a label."""
    df = trends.genre_momentum(genre_evolution(spark, data_dir))
    return persist(spark, df, _trends(spark, "genre_momentum"))


def emerging_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen fastest-growing Emerging genres."""
    return trends.emerging_genres(genre_momentum(spark, data_dir))


def declining_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen fastest-shrinking Declining genres."""
    return trends.declining_genres(genre_momentum(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five headline counts of the clean catalogue and play totals."""
    layers = Layers(spark, data_dir)
    return exploration.dataset_summary(layers.m(), layers.l())

