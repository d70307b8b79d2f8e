"""Reference SQL (DuckDB) for ingestion and cleaning results; see ``layers_sql``."""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS, TRACK_COLS, whole

MUSIC_RAW_ROWS = LAYERS + f"\nSELECT {TRACK_COLS} FROM music_raw"

LISTENING_RAW_ROWS = LAYERS + "\nSELECT user_id, track_id, playcount FROM listening_raw"

DEDUPED_TRACKS = LAYERS + f"\nSELECT {TRACK_COLS} FROM deduped"

CLEAN_MUSIC_ROWS = LAYERS + f"\nSELECT {TRACK_COLS} FROM m"

CLEAN_LISTENING_ROWS = LAYERS + "\nSELECT user_id, track_id, total_playcount FROM l"

MUSIC_WITH_STATS_ROWS = LAYERS + (
    f"\nSELECT {TRACK_COLS}, total_plays, unique_listeners, avg_plays_per_user, "
    "popularity_score FROM ms")

_COUNT = whole("playcount", "INTEGER")

QUARANTINED_LISTENING_ROWS = f"""
SELECT track_id, user_id, playcount, src_file,
  CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at, reason FROM (
  SELECT *, CASE
    WHEN user_id IS NULL OR track_id IS NULL OR user_id = '' OR track_id = '' THEN 'missing_id'
    WHEN track_id = 'track_id' OR user_id = 'user_id' THEN 'header'
    WHEN playcount IS NULL THEN 'missing_count'
    WHEN ({_COUNT}) IS NULL THEN 'bad_count'
    WHEN ({_COUNT}) <= 0 THEN 'non_positive'
  END AS reason
  FROM listening_history) WHERE reason IS NOT NULL
"""

DELIVERY_FILE_AUDIT = f"""
WITH q AS ({QUARANTINED_LISTENING_ROWS}),
rej AS (SELECT src_file, count(*) AS n FROM q GROUP BY src_file)
SELECT h.src_file,
  TRY_CAST(nullif(regexp_extract(h.src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)
    AS file_date,
  count(*) AS rows,
  CAST(coalesce(any_value(rej.n), 0) AS BIGINT) AS rejected_rows,
  count(*) FILTER (WHERE epoch_us(h.loaded_at) >= (date_diff('day', DATE '1970-01-01',
    TRY_CAST(nullif(regexp_extract(h.src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '')
    AS DATE)) + 1) * 86400000000) AS late_rows,
  CAST(min(h.loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_loaded_at,
  CAST(max(h.loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_loaded_at
FROM listening_history h LEFT JOIN rej ON h.src_file = rej.src_file
GROUP BY h.src_file
"""

INGEST_SUMMARY = LAYERS + """
SELECT (SELECT count(*) FROM music_raw) AS total_songs,
  count(*) AS total_interactions,
  count(DISTINCT user_id) AS unique_users,
  count(DISTINCT track_id) AS unique_tracks_played
FROM listening_raw
"""

CLEANING_AUDIT = LAYERS + """,
c AS (SELECT (SELECT count(*) FROM music_raw) AS mr, (SELECT count(*) FROM m) AS mc,
  (SELECT count(*) FROM listening_raw) AS lr, (SELECT count(*) FROM l) AS lc,
  (SELECT count(*) FROM ms) AS mws)
SELECT 'Music raw count' AS metric, mr AS value FROM c
UNION ALL SELECT 'Music clean count', mc FROM c
UNION ALL SELECT 'Music duplicates removed', mr - mc FROM c
UNION ALL SELECT 'Listening raw count', lr FROM c
UNION ALL SELECT 'Listening clean count', lc FROM c
UNION ALL SELECT 'Listening invalid removed', lr - lc FROM c
UNION ALL SELECT 'Music with stats count', mws FROM c
"""

TRACK_PLAY_TOTALS = LAYERS + """
SELECT track_id, CAST(sum(total_playcount) AS BIGINT) AS total_plays,
  count(DISTINCT user_id) AS unique_listeners
FROM l GROUP BY track_id
"""

LAYER_ROW_COUNTS = LAYERS + """
SELECT 'music_raw' AS table_name, count(*) AS records FROM music_raw
UNION ALL SELECT 'listening_raw', count(*) FROM listening_raw
UNION ALL SELECT 'music_clean', count(*) FROM m
UNION ALL SELECT 'listening_clean', count(*) FROM l
UNION ALL SELECT 'music_with_stats', count(*) FROM ms
"""

# Deliveries in the order in which they began to land, and their rows that count.
_DELIVERIES = LAYERS + f""",
deliveries AS (
  SELECT src_file, row_number() OVER (ORDER BY min(loaded_at), src_file) AS delivery
  FROM listening_history GROUP BY src_file),
counted AS (
  SELECT delivery, src_file, user_id, track_id, {_COUNT} AS playcount
  FROM listening_history JOIN deliveries USING (src_file)
  WHERE user_id <> '' AND track_id <> '' AND user_id <> 'user_id' AND track_id <> 'track_id' AND ({_COUNT}) > 0)
"""

DELIVERY_CHANGES = _DELIVERIES + """,
known AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, track_id ORDER BY delivery) = 1 AS first
  FROM counted WHERE track_id IN (SELECT track_id FROM m))
SELECT CAST(d.delivery AS INTEGER) AS delivery, d.src_file, count(DISTINCT track_id) AS tracks_changed,
  CAST(coalesce(sum(playcount), 0) AS BIGINT) AS plays_added,
  count(*) FILTER (WHERE first) AS listeners_added
FROM deliveries d LEFT JOIN known USING (delivery) GROUP BY d.delivery, d.src_file ORDER BY d.delivery
"""

GROWN_ID_DICTIONARIES = _DELIVERIES + """,
ids AS (
  SELECT 'user' AS kind, user_id AS id, min((delivery, src_file)) AS first FROM counted GROUP BY user_id
  UNION ALL SELECT 'track', track_id, min((delivery, src_file)) FROM counted GROUP BY track_id)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY first[1], id) - 1 AS INTEGER) AS idx, id,
  first[2] AS first_file
FROM ids
"""
