"""Ingestion: typing the staging rows and validating listening deliveries.

Every cast goes through ``try_cast`` so that dirty text becomes NULL instead of
failing a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import decimal_number, whole_number
from playlens.schemas import CATALOGUE_FIELDS

# Catalogue fields kept as text.
_TEXT_FIELDS = {"track_id", "name", "artist", "spotify_preview_url", "spotify_id", "tags",
                "genre"}
# Catalogue fields typed as whole numbers, with their target types.
_WHOLE_FIELDS = {"year": "int", "duration_ms": "bigint", "key_val": "int",
                 "mode": "int", "time_signature": "int"}
_RENAMED = {"name": "title", "key_val": "key_signature"}


def ingest_music(music_info: DataFrame, *more: str) -> DataFrame:
    """Typed catalogue rows (music_raw).

    Drops rows whose ``track_id`` is NULL, empty or the header text; keeps
    repeated rows. Renames ``name`` to ``title`` and ``key_val`` to
    ``key_signature`` and types the 14 numeric fields. Keeps ``more`` columns too.
    """
    cols = []
    for field in CATALOGUE_FIELDS:
        c = F.col(field)
        if field in _WHOLE_FIELDS:
            c = whole_number(c, _WHOLE_FIELDS[field])
        elif field not in _TEXT_FIELDS:
            c = decimal_number(c)
        cols.append(c.alias(_RENAMED.get(field, field)))
    tid = F.col("track_id")
    return (music_info
            .where(tid.isNotNull() & (tid != "") & (tid != "track_id"))
            .select(*cols, *more))


def _listening_reason() -> F.Column:
    """First reason a staging listening row never reaches the clean totals, else NULL."""
    uid, tid, pc = F.col("user_id"), F.col("track_id"), F.col("playcount")
    count = whole_number(pc, "int")
    return (F.when(uid.isNull() | tid.isNull() | (uid == "") | (tid == ""),
                   F.lit("missing_id"))
            .when((tid == "track_id") | (uid == "user_id"), F.lit("header"))
            .when(pc.isNull(), F.lit("missing_count"))
            .when(count.isNull(), F.lit("bad_count"))
            .when(count <= 0, F.lit("non_positive")))


def is_listening_row() -> F.Column:
    """Whether a staging row has all fields and is no header line."""
    uid, tid, pc = F.col("user_id"), F.col("track_id"), F.col("playcount")
    return (uid.isNotNull() & tid.isNotNull() & pc.isNotNull()
            & (uid != "") & (tid != "")
            & (tid != "track_id") & (uid != "user_id"))


def ingest_listening(listening_history: DataFrame, *more: str) -> DataFrame:
    """Typed listening rows (listening_raw): ``user_id, track_id, playcount INT``.

    Drops rows with a NULL field, an empty id or header text. The NULL test
    reads the text, so an unreadable count survives as NULL here.
    """
    return listening_history.where(is_listening_row()).select(
        "user_id", "track_id", whole_number(F.col("playcount"), "int").alias("playcount"), *more)


def valid_listening_rows(listening_history: DataFrame, *more: str) -> DataFrame:
    """Staging rows that count towards the clean totals, with their typed count and ``more`` columns."""
    return (listening_history
            .where(_listening_reason().isNull())
            .select("user_id", "track_id",
                    whole_number(F.col("playcount"), "int").alias("playcount"),
                    "src_file", "loaded_at", *more))


def quarantine_listening_rows(listening_history: DataFrame) -> DataFrame:
    """Every staging row the cleaning discards, unchanged, with the first failing reason."""
    return (listening_history
            .withColumn("reason", _listening_reason())
            .where(F.col("reason").isNotNull())
            .select("track_id", "user_id", "playcount", "src_file",
                    "loaded_at", "reason"))


def delivery_audit(listening_history: DataFrame) -> DataFrame:
    """Per delivery file: rows, rejected rows, late rows and the landing-time range.

    One aggregation pass over the staging rows; a row is late when it landed
    on or after midnight UTC of the day after the date in its file name.
    """
    file_date = F.regexp_extract("src_file", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    # Compare instants in epoch microseconds, so the session time zone never matters.
    day_after_micros = (F.unix_date(file_date) + 1).cast("long") * 86_400_000_000
    late = F.unix_micros(F.col("loaded_at")) >= day_after_micros
    return (listening_history
            .withColumn("_reason", _listening_reason())
            .groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("_reason").alias("rejected_rows"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("src_file", file_date.alias("file_date"), "rows",
                    "rejected_rows", "late_rows", "first_loaded_at",
                    "last_loaded_at"))


def ingest_summary(music_raw: DataFrame, listening_raw: DataFrame) -> DataFrame:
    """One row: catalogue rows, listening rows, distinct listeners, distinct played tracks."""
    # One aggregate over both inputs stacked, so no join of one-row results is needed.
    songs = music_raw.select(F.lit(True).alias("_song"),
                             F.lit(None).cast("string").alias("user_id"),
                             F.lit(None).cast("string").alias("track_id"))
    plays = listening_raw.select(F.lit(False).alias("_song"), "user_id", "track_id")
    return songs.unionByName(plays).agg(
        F.count_if(F.col("_song")).alias("total_songs"),
        F.count_if(~F.col("_song")).alias("total_interactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("track_id").alias("unique_tracks_played"))
