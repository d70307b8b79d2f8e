"""Column lists and explicit schemas of the inputs and the core layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 positional fields of a catalogue line, in file order.
CATALOGUE_FIELDS = [
    "track_id", "name", "artist", "spotify_preview_url", "spotify_id", "tags",
    "genre", "year", "duration_ms", "danceability", "energy", "key_val",
    "loudness", "mode", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "time_signature",
]

MUSIC_INFO_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CATALOGUE_FIELDS])

MUSIC_CSV_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

LISTENING_HISTORY_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("playcount", T.StringType(), True),
    T.StructField("src_file", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

# Typed catalogue columns (music_raw and music_clean) with their types.
TRACK_COLUMNS = [
    ("track_id", "string"), ("title", "string"), ("artist", "string"),
    ("spotify_preview_url", "string"), ("spotify_id", "string"),
    ("tags", "string"), ("genre", "string"), ("year", "int"),
    ("duration_ms", "bigint"), ("danceability", "double"), ("energy", "double"),
    ("key_signature", "int"), ("loudness", "double"), ("mode", "int"),
    ("speechiness", "double"), ("acousticness", "double"),
    ("instrumentalness", "double"), ("liveness", "double"),
    ("valence", "double"), ("tempo", "double"), ("time_signature", "int"),
]
TRACK_COLUMN_NAMES = [c for c, _ in TRACK_COLUMNS]

STATS_COLUMNS = ["total_plays", "unique_listeners", "avg_plays_per_user",
                 "popularity_score"]
