"""Tables that can be replaced while others read them.

Each version has a folder of its own. A small list of versions is added to last, in
one file, so a stop at any moment leaves the table as it was before or after the change.
Readers keep the version they began with. Older versions stay until somebody deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.session import join_path

_VERSIONS = "version long, folder string, columns string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """The table at ``path``; any number of readers, but one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _newest(self) -> Row | None:
        return read_or_empty(self.spark, join_path(self.path, "versions"), _VERSIONS).orderBy(F.desc("version")).first()

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Make the rows of ``df``, which may come from this table, its new version."""
        folder = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(join_path(self.path, folder))
        last = self._newest()
        entry = (last.version + 1 if last else 1, folder, df.schema.json())
        (self.spark.createDataFrame([entry], _VERSIONS).coalesce(1)
         .write.mode("append").parquet(join_path(self.path, "versions")))

    def read(self) -> DataFrame:
        """The newest complete version; an error if there is none."""
        newest = self._newest()
        if newest is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        columns = T.StructType.fromJson(json.loads(newest.columns))
        return self.spark.read.schema(columns).parquet(join_path(self.path, newest.folder)).select(columns.names)
