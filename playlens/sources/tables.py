"""Reading the raw inputs and writing/reading Parquet result tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.schemas import (
    LISTENING_HISTORY_SCHEMA, MUSIC_CSV_SCHEMA, MUSIC_INFO_SCHEMA,
)
from playlens.session import join_path

INPUT_SCHEMAS = {
    "music_info": MUSIC_INFO_SCHEMA,
    "music_csv": MUSIC_CSV_SCHEMA,
    "listening_history": LISTENING_HISTORY_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one staging input (``<data_dir>/<name>.parquet``) with its explicit schema.

    A missing folder raises at once: a job must not silently run on nothing.
    """
    path = join_path(data_dir, f"{name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def write_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the Snappy Parquet table at ``path``; a rerun is idempotent.

    ``single_file`` is for tiny report tables only: it funnels all rows
    through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_table(spark: SparkSession, path: str, skip_corrupt: bool = False) -> DataFrame:
    """Read a written Parquet folder as one table.

    Part files need no ``.parquet`` extension; Spark skips ``_SUCCESS`` and
    other marker files that start with ``_`` or ``.``. ``skip_corrupt`` skips
    unreadable files instead of failing.
    """
    reader = spark.read
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader.parquet(path)


@contextmanager
def discarded_after(spark: SparkSession, parent: str) -> Iterator[str]:
    """The path of a new folder in ``parent`` that is removed at the end of the block."""
    folder = join_path(parent, uuid.uuid4().hex)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def mark(spark: SparkSession, path: str) -> None:
    """Leave a marker at ``path``, complete once its ``_SUCCESS`` file is there."""
    spark.range(1).coalesce(1).write.mode("overwrite").json(path)


def is_marked(spark: SparkSession, path: str) -> bool:
    """True when ``mark`` has completed for ``path``."""
    try:
        spark.read.text(join_path(path, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def input_identity(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Tells two states of some inputs apart by their files' names, sizes and times.

    Reads no column of the tables.
    """
    files = [read_input(spark, data_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for name in names]
    found = reduce(DataFrame.union, files).agg(
        F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("*")).alias("hash")).first()
    return f"{data_dir.rstrip('/')} {found.files} {found.hash}"
