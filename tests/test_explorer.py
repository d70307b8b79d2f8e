"""The explorer's stored statistics, tables with versions, and how often charts read their input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from playlens.operators import reports
from playlens.operators.explorer import TrackExplorer
from playlens.operators.ingest import valid_listening_rows
from playlens.sources.versions import VersionedTable

COLUMNS = "track_id string, genre string, year int, total_plays bigint"
TRACKS = [("T1", "rock", 1990, 50), ("T2", "rock", 0, 50), ("T3", "", 2000, 5), ("T4", None, 2005, 500),
          ("T5", "1980", 1980, 9), ("T6", "a/b=c %", 2010, 9), ("T7", "rock", None, 1), ("T8", "rock", 2010, None),
          ("T9", "rock", 2010, 50)]


@pytest.fixture
def folder(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir)


@pytest.mark.parametrize("genre", [None, " ROCK ", "", "1980", "a/b=c %", "none such"])
@pytest.mark.parametrize("years", [None, (1985, 2005)])
def test_stored_statistics_answer_as_the_unstored_do(spark, folder, genre, years):
    ms = spark.createDataFrame(TRACKS, COLUMNS)
    explorer = TrackExplorer(spark, folder)
    explorer.refresh(ms)
    found = explorer.tracks(genre, years, 5)
    assert found.schema == ms.schema
    assert found.collect() == reports.explore_tracks(ms, genre, years, 5).collect()


def test_one_genre_reads_few_files(spark, folder):
    ms = spark.range(5000).select(F.col("id").cast("string").alias("track_id"), F.lit(1).alias("total_plays"),
                                  F.concat(F.lit("g"), F.col("id") % 100).alias("genre"), F.lit(2000).alias("year"))
    explorer = TrackExplorer(spark, folder)
    explorer.refresh(ms)
    files = F.input_file_name()
    scanned = explorer.tracks("g7")
    assert scanned.count() == 50
    every = explorer._table.read().select(files).distinct().count()
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(genre_slot" in plan
    assert scanned.select(files).distinct().count() <= 2 < every


def test_no_tracks(spark, folder):
    explorer = TrackExplorer(spark, folder)
    explorer.refresh(spark.createDataFrame([], COLUMNS))
    assert explorer.tracks("rock").collect() == []


def test_a_rewrite_that_stops_leaves_the_old_version(spark, folder):
    table = VersionedTable(spark, os.path.join(folder, "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(5))
    reader = table.read()
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(spark.range(100).select(
            F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped halfway"))).alias("id")))
    assert table.read().count() == 5
    table.replace(table.read().where("id > 2"))  # from its own rows
    assert sorted(r.id for r in table.read().collect()) == [3, 4]
    assert reader.count() == 5
