"""Dashboard and report figures, computed as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions import DATED_DECADES, round_half_up


def overview_kpis(ms: DataFrame) -> DataFrame:
    """Tracks, total plays, summed per-track listeners and mean popularity score.

    The mean divides the exact sum, as a decimal's own mean keeps four places only.
    """
    return ms.agg(F.count(F.lit(1)).alias("total_tracks"),
                  F.sum("total_plays").cast("bigint").alias("total_plays"),
                  F.sum("unique_listeners").cast("bigint").alias("total_listeners"),
                  (F.sum("popularity_score").cast("double") / F.count(F.lit(1))).alias("avg_popularity"))


def top_by_popularity(ms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks with the highest popularity score, ties by track id."""
    return (ms.orderBy(F.col("popularity_score").desc(), F.col("track_id").asc())
            .limit(k)
            .select("track_id", "title", "artist", "total_plays", "unique_listeners",
                    "popularity_score"))


def genre_chart_preview(chart: DataFrame, best: int = 5, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the genre chart, by genre and rank, with rank ``best`` or better."""
    return chart.where(F.col("genre_rank") <= best).orderBy("genre", "genre_rank").limit(k)


def numeric_decade_counts(m: DataFrame) -> DataFrame:
    """Tracks per numeric decade (1994 gives 1990) for tracks with a positive year."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (m.where(F.col("year") > 0)
            .groupBy(decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("num_songs"))
            .orderBy("decade"))


def filter_domains(m: DataFrame, default_years: tuple[int, int] = (1900, 2025)) -> DataFrame:
    """Sorted distinct genres and the least and greatest positive year."""
    year = F.col("year")
    # collect_set is combined map-side, so only distinct genres are shuffled.
    one = m.agg(F.sort_array(F.collect_set("genre")).alias("genres"),
                F.min(F.when(year > 0, year)).alias("_lo"),
                F.max(F.when(year > 0, year)).alias("_hi"))
    return one.select(
        "genres",
        F.coalesce("_lo", F.lit(default_years[0])).cast("int").alias("min_year"),
        F.coalesce("_hi", F.lit(default_years[1])).cast("int").alias("max_year"))


def explore_tracks(ms: DataFrame, genre: str | None = "rock",
                   years: tuple[int, int] | None = None, min_plays: int = 10) -> DataFrame:
    """Tracks matching a genre, an inclusive year range and a minimum play count.

    With no year range the explorer's default spans the least to the greatest
    positive year, which is exactly the tracks with a positive year.
    """
    cond = F.col("total_plays") >= min_plays
    if genre is not None:
        cond = cond & (F.col("genre") == genre.strip().lower())
    if years is None:
        cond = cond & (F.col("year") > 0)
    else:
        cond = cond & F.col("year").between(years[0], years[1])
    return ms.where(cond).orderBy(F.col("total_plays").desc(), F.col("track_id").asc())


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def table_summary(df: DataFrame) -> DataFrame:
    """Column names, row count and the mean of the first numeric column."""
    first = next((f.name for f in df.schema.fields
                  if isinstance(f.dataType, _NUMERIC)), None)
    mean = (F.avg(F.col(first)).cast("double") if first
            else F.lit(None).cast("double"))
    names = F.array(*[F.lit(f.name) for f in df.schema.fields]).cast("array<string>")
    return df.agg(names.alias("column_names"),
                  F.count(F.lit(1)).alias("row_count"),
                  mean.alias("first_numeric_mean"))


def activity_shares(user_activity_rows: DataFrame) -> DataFrame:
    """Listeners per activity type and their share of all listeners (1 place).

    The share's denominator is a window sum over the handful of type rows.
    """
    counts = user_activity_rows.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("num_users"))
    total = F.sum("num_users").over(Window.partitionBy())
    return (counts.select("user_type", "num_users",
                          round_half_up(F.col("num_users") * 100.0 / total, 1)
                          .alias("pct_users"))
            .orderBy(F.col("num_users").desc(), F.col("user_type").asc()))


def artist_leaderboard(artist_plays_rows: DataFrame, k: int = 20) -> DataFrame:
    """Numbered top ``k`` artists by plays (the numbering runs over the ``k`` kept rows)."""
    top = (artist_plays_rows
           .orderBy(F.col("total_plays").desc(), F.col("artist").asc())
           .limit(k))
    rank = F.row_number().over(
        Window.orderBy(F.col("total_plays").desc(), F.col("artist").asc()))
    return top.select(rank.alias("rank"), "artist", "total_plays").orderBy("rank")


def feature_change(decade_stats_rows: DataFrame, base: str = "1950s") -> DataFrame:
    """Percentage change of mean energy and danceability from ``base`` to the latest decade."""
    order = F.array_position(F.array(*[F.lit(d) for d in DATED_DECADES]), F.col("decade"))
    dated = decade_stats_rows.where(order > 0).withColumn("_order", order)
    one = dated.agg(
        F.max_by("decade", "_order").alias("latest_decade"),
        F.max(F.when(F.col("decade") == base, F.col("avg_energy"))).alias("base_energy"),
        F.max(F.when(F.col("decade") == base, F.col("avg_dance"))).alias("base_dance"),
        F.max_by("avg_energy", "_order").alias("latest_energy"),
        F.max_by("avg_dance", "_order").alias("latest_dance"))
    rows = F.explode(F.array(
        F.struct(F.lit("energy").alias("feature"), F.col("base_energy").alias("b"),
                 F.col("latest_energy").alias("v")),
        F.struct(F.lit("danceability").alias("feature"), F.col("base_dance").alias("b"),
                 F.col("latest_dance").alias("v"))))
    flat = one.select("latest_decade", rows.alias("r"))
    b, v = F.col("r.b"), F.col("r.v")
    pct = F.when(b.isNotNull() & (b != 0), (v - b) * 100.0 / b)
    return flat.select(F.col("r.feature").alias("feature"),
                       F.lit(base).alias("base_decade"),
                       "latest_decade",
                       b.alias("base_value"), v.alias("latest_value"),
                       pct.alias("pct_change"))


def genre_shares(ms: DataFrame, by: str = "tracks") -> DataFrame:
    """Each known genre's percentage of all known-genre tracks (or of their plays)."""
    if by not in ("tracks", "plays"):
        raise ValueError("by must be 'tracks' or 'plays'")
    amount = F.count(F.lit(1)) if by == "tracks" else F.sum("total_plays")
    per_genre = (ms.where(F.col("genre") != "unknown")
                 .groupBy("genre").agg(amount.cast("bigint").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy())
    share = F.when(total != 0, F.col("amount") * 100.0 / total)
    return (per_genre.select("genre", "amount", share.alias("share_pct"))
            .orderBy(F.col("share_pct").desc(), F.col("genre").asc()))


def preview(df: DataFrame, n: int = 5, columns: Sequence[str] | None = None,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows of chosen columns; give ``order_by`` for a repeatable result."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out = out.limit(n)
    return out.select(*columns) if columns else out


def genre_bars(ms: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` genres with most tracks, 'unknown' included."""
    return (ms.groupBy("genre").agg(F.count(F.lit(1)).alias("num_songs"))
            .orderBy(F.col("num_songs").desc(), "genre").limit(k))


def explorer_page(matching: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played of all matching tracks, numbered, with the number of matches."""
    columns = ["title", "artist", "genre", "year", "total_plays", "unique_listeners"]
    page = matching.orderBy(F.col("total_plays").desc(), "track_id").limit(size)
    position = F.row_number().over(Window.orderBy(F.col("total_plays").desc(), "track_id"))
    total = matching.agg(F.count(F.lit(1)).alias("matches"))
    return page.select(position.alias("position"), *columns).join(F.broadcast(total))
