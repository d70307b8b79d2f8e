"""Intermediate tables in the shared work folder.

A written table cuts lineage: a later stage, or a stage repeated after an
executor is lost, reads it instead of computing it again.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlens.session import join_path, output_root

#: Bytes of text that Spark hands to Python at once.
BATCH_BYTES = "16777216"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own for each call, which every executor can reach."""
    return join_path(output_root(spark), "corpus", f"{name}-{uuid.uuid4().hex[:16]}")


class _Made(threading.local):
    """Folders that this thread's calls of ``stored`` have made, in order."""

    def __init__(self) -> None:
        self.folders: list[str] = []


_made = _Made()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _made.folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns, then remove the tables that it stored on the way."""
    before = len(_made.folders)
    result = stored(build(), name)
    jvm, conf = result.sparkSession._jvm, result.sparkSession._jsc.hadoopConfiguration()
    for folder in _made.folders[before:-1]:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
    del _made.folders[before:-1]
    return result


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes, as rows of text differ in size by orders of magnitude."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
