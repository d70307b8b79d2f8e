"""Start from folders of CSV files: the catalogue's and the listening deliveries'.

Catalogue files are taken line by line, so a damaged line affects no other.
Listening files have a header and the columns track_id, user_id and playcount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import ingest
from playlens.plans.layers import persist
from playlens.schemas import LISTENING_HISTORY_SCHEMA
from playlens.session import join_path
from playlens.sources.tables import write_table
from playlens.sources.text import parse_delimited_lines, read_delimited, read_lines

_LISTENING_FIELDS = LISTENING_HISTORY_SCHEMA.names[:3]


def read_listening_files(spark: SparkSession, path: str) -> DataFrame:
    """Listening rows as in the staging table; line breaks inside quotes belong to the value."""
    return read_delimited(spark, path, _LISTENING_FIELDS, line_breaks=True)


def stage_csv_folders(spark: SparkSession, music_dir: str, listening_dir: str, data_dir: str) -> None:
    """Write both folders as the staging tables that every job reads, under ``data_dir``."""
    write_table(parse_delimited_lines(read_lines(spark, music_dir)), join_path(data_dir, "music_info.parquet"))
    write_table(read_listening_files(spark, listening_dir), join_path(data_dir, "listening_history.parquet"))


def ingest_csv_folders(spark: SparkSession, music_dir: str, listening_dir: str, root: str) -> DataFrame:
    """Land both folders as typed raw tables under ``root``; one row for each file.

    ``rows_read`` counts a file's records after its first line, without blank
    lines of the catalogue, and ``rows_landed`` those in the raw table.
    """
    lines, plays = read_lines(spark, music_dir), read_listening_files(spark, listening_dir)
    tracks = parse_delimited_lines(lines, more=["src_file"])
    persist(spark, ingest.ingest_music(tracks), join_path(root, "raw-parquet", "music_raw"))
    persist(spark, ingest.ingest_listening(plays), join_path(root, "raw-parquet", "listening_raw"))

    # Catalogue files may have a header only, so they are counted from their lines.
    marks = (lines.select("src_file", F.lit(0).alias("read"), F.lit(0).alias("landed"))
             .union(tracks.select("src_file", F.lit(1), F.lit(0)))
             .union(ingest.ingest_music(tracks, "src_file").select("src_file", F.lit(0), F.lit(1))))
    report = (marks.groupBy(F.lit("music").alias("source"), "src_file")
              .agg(F.sum("read").alias("rows_read"), F.sum("landed").alias("rows_landed"))
              .union(plays.groupBy(F.lit("listening"), "src_file")
                     .agg(F.count(F.lit(1)), F.count_if(ingest.is_listening_row()))))
    return persist(spark, report, join_path(root, "reports", "ingest", "csv_files"), order=["source", "src_file"])
