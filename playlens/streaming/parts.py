"""Tables that grow by deliveries, in few parts.

Each delivery or stream batch adds one part. Parts of similar size are merged, so
their number grows with the logarithm of the deliveries and every row is written a
logarithmic number of times. A version lists the parts that make up the table; it is
written last, in one file, so a stop at any moment leaves the table as it was before
or after a change. Parts are never altered. Those that no version needs any more can be
deleted once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.ingest import valid_listening_rows
from playlens.session import join_path
from playlens.sources.versions import read_or_empty


class GrowingTable:
    """Rows and a log of what they came from, under ``path``.

    ``combine`` reduces the rows of several parts to those of one, such as sums by key; it
    must give the same rows in whatever order parts are combined. ``rows`` and ``log`` are the
    schemas of both. There may be any number of readers, but one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, rows: str, log: str,
                 combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path, combine
        self._schemas = {"rows": rows, "log": log}

    def parts(self) -> list[tuple[str, int]]:
        """Names and sizes of the current version's parts, the largest first."""
        versions = read_or_empty(self.spark, join_path(self.path, "versions"), "version long, part string, size long")
        newest = versions.groupBy("version").agg(F.collect_list(F.struct("part", "size")).alias("parts")).orderBy(
            F.desc("version")).first()
        return sorted(((p["part"], p["size"]) for p in newest["parts"]), key=lambda p: -p[1]) if newest else []

    def _switch(self, parts: Sequence[tuple[str, int]]) -> None:
        """Make ``parts`` the current version."""
        last = read_or_empty(self.spark, join_path(self.path, "versions"), "version long").agg(F.max("version")).first()[0]
        table = self.spark.createDataFrame([((last or 0) + 1, *p) for p in parts], "version long, part string, size long")
        table.coalesce(1).write.mode("append").parquet(join_path(self.path, "versions"))

    def _write(self, rows: DataFrame, log: DataFrame) -> tuple[str, int]:
        part = uuid.uuid4().hex
        rows.write.parquet(join_path(self.path, part, "rows"))
        log.write.parquet(join_path(self.path, part, "log"))
        return part, self._read("rows", [part]).count()

    def _read(self, kind: str, parts: Sequence[str]) -> DataFrame:
        tables = [self.spark.read.schema(self._schemas[kind]).parquet(join_path(self.path, p, kind)) for p in parts]
        return reduce(DataFrame.union, tables) if tables else self.spark.createDataFrame([], self._schemas[kind])

    def add(self, rows: DataFrame, log: DataFrame) -> None:
        """Add a part, then merge parts until each is at least twice the size of the next."""
        self._switch([*self.parts(), self._write(rows, log)])
        self.merge()

    def merge(self) -> None:
        """Merge the smallest parts while they are close in size to the one before them."""
        kept = self.parts()
        taken = [kept.pop()] if kept else []
        while kept and kept[-1][1] < 2 * sum(size for _, size in taken):
            taken.append(kept.pop())
        if len(taken) > 1:
            names = [name for name, _ in taken]
            self._switch([*kept, self._write(self.combine(self._read("rows", names)), self._read("log", names))])

    def rows(self) -> DataFrame:
        """All rows, combined."""
        names = [name for name, _ in self.parts()]
        found = self._read("rows", names)
        return self.combine(found) if len(names) > 1 else found

    def log(self) -> DataFrame:
        """What has been logged for all parts."""
        return self._read("log", [name for name, _ in self.parts()])


def sum_plays(rows: DataFrame) -> DataFrame:
    """Plays added up by listener and track."""
    return rows.groupBy("user_id", "track_id").agg(F.sum("total_playcount").cast("bigint").alias("total_playcount"))


class PartedTotals(GrowingTable):
    """Plays of each listener and track; every delivery or batch counts once."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "user_id string, track_id string, total_playcount bigint", "part string", sum_plays)

    def put(self, rows: DataFrame) -> None:
        """Add the valid staging rows of each ``part`` in ``rows`` that isn't in the log yet."""
        new = rows.join(self.log(), "part", "left_anti")
        names = new.select("part").distinct()
        if not names.isEmpty():
            self.add(sum_plays(valid_listening_rows(new).withColumnRenamed("playcount", "total_playcount")), names)

    def totals(self) -> DataFrame:
        """One row per listener and track with all its plays."""
        return self.rows()

    def track_totals(self) -> DataFrame:
        """One row per track with its plays and distinct listeners."""
        return self.totals().groupBy("track_id").agg(
            F.sum("total_playcount").cast("bigint").alias("total_plays"),
            F.count(F.lit(1)).cast("bigint").alias("unique_listeners"))
