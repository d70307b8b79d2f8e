"""Keep totals and track statistics current as listening deliveries arrive.

A delivery is the staging rows with one ``src_file``. Each counts exactly once: a log
tells which ones have been applied, and becomes valid together with what they added. The
functions may be given the new deliveries alone or the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.operators.ingest import valid_listening_rows
from playlens.session import join_path, shuffle_width
from playlens.sources.tables import discarded_after, write_table
from playlens.streaming.parts import GrowingTable, PartedTotals


def merge_deliveries(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Add every delivery in ``rows`` that ``root`` doesn't have yet; return all play totals.

    All new deliveries are summed in one pass.
    """
    totals = PartedTotals(spark, join_path(root, "listening_clean"))
    totals.put(rows.withColumn("part", F.coalesce("src_file", F.lit(""))))
    return totals.totals()


def _sum_changes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("track_id").agg(F.sum("plays").cast("bigint").alias("plays"),
                                        F.sum("listeners").cast("bigint").alias("listeners"))


def _by_listener(rows: DataFrame) -> DataFrame:
    """Plays of each listener, track and delivery, with the pair's first delivery and its plays in all of them.

    The plays are shuffled once, by listener; everything about a pair is found in that place.
    """
    pair = Window.partitionBy("user_id", "track_id")
    return (rows.repartition(shuffle_width(rows.sparkSession), "user_id").groupBy("user_id", "track_id", "delivery")
            .agg(F.sum("playcount").cast("bigint").alias("plays"))
            .select("*", F.min("delivery").over(pair).alias("first"),
                    F.sum("plays").over(pair).cast("bigint").alias("total_playcount")))


class TrackStatistics:
    """Plays and listeners of every track, brought up to date by what deliveries change.

    A delivery reads its own rows and the known pairs of listener and track, which tell who
    is new to a track. What it adds to each track becomes a part of the statistics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.totals = PartedTotals(spark, join_path(root, "listening_clean"))
        self.changes = GrowingTable(
            spark, join_path(root, "track_changes"), "track_id string, plays bigint, listeners bigint",
            "part string, delivery int, tracks_changed bigint, plays_added bigint, listeners_added bigint", _sum_changes)

    def apply(self, rows: DataFrame, tracks: DataFrame) -> None:
        """Apply the deliveries in ``rows`` that are new, in the order in which they began to land.

        The log counts only tracks in ``tracks``; the statistics keep all, in case the
        catalogue gets them later.
        """
        rows = rows.withColumn("part", F.coalesce("src_file", F.lit("")))
        applied = self.changes.log().select("part")
        if not applied.join(self.totals.log(), "part", "left_anti").isEmpty():
            self.totals.put(rows.join(applied, "part", "left_semi"))  # a stopped run had logged these only
        new = rows.join(applied, "part", "left_anti")
        last = self.changes.log().agg(F.max("delivery")).first()[0] or 0
        # One row for each new file.
        order = F.row_number().over(Window.orderBy("landed", "part"))
        names = new.groupBy("part").agg(F.min("loaded_at").alias("landed")).select(
            "part", (F.lit(last) + order).cast("int").alias("delivery"))
        scratch = join_path(self.root, "scratch")
        with discarded_after(self.spark, scratch) as folder:
            deliveries = self._kept(names, join_path(folder, "deliveries"))
            if deliveries.isEmpty():
                return
            plays = self._kept(_by_listener(valid_listening_rows(new, "part").join(F.broadcast(deliveries), "part")),
                               join_path(folder, "plays"))
            changes = self._kept(self._changed(plays), join_path(folder, "changes"))
            counted = changes.join(tracks.select("track_id"), "track_id", "left_semi").groupBy("delivery").agg(
                F.count_if(F.col("plays") > 0).alias("tracks_changed"), F.sum("plays").alias("plays_added"),
                F.sum("listeners").alias("listeners_added"))
            log = deliveries.join(counted, "delivery", "left").na.fill(0).select(
                "part", "delivery", "tracks_changed", "plays_added", "listeners_added")
            self.changes.add(_sum_changes(changes), log)
            self.totals.add(plays.where("delivery = first").select("user_id", "track_id", "total_playcount"),
                            deliveries.select("part"))

    def _changed(self, plays: DataFrame) -> DataFrame:
        """Plays and new listeners that each delivery adds to each track."""
        new = F.col("delivery") == F.col("first")
        if self.totals.parts():
            known = self.totals.totals().select("user_id", "track_id", F.lit(True).alias("known"))
            plays, new = plays.join(known, ["user_id", "track_id"], "left"), new & F.col("known").isNull()
        return plays.groupBy("delivery", "track_id").agg(F.sum("plays").cast("bigint").alias("plays"),
                                                         F.count_if(new).alias("listeners"))

    def _kept(self, df: DataFrame, path: str) -> DataFrame:
        write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def profile(self) -> DataFrame:
        """``track_id``, ``plays`` and ``listeners`` of every track that was ever played."""
        return self.changes.rows()

    def log(self) -> DataFrame:
        """What each delivery has changed: its number, file, tracks, plays and new listeners."""
        return self.changes.log().select("delivery", F.col("part").alias("src_file"), "tracks_changed", "plays_added",
                                         "listeners_added")
