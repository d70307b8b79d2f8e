"""Reference SQL (DuckDB) for the deterministic parts of the recommender; see ``layers_sql``."""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS

INTERACTION_STATS = LAYERS + """
SELECT count(*) AS total_interactions, count(DISTINCT user_id) AS distinct_users,
  count(DISTINCT track_id) AS distinct_tracks, avg(total_playcount) AS avg_playcount,
  stddev_samp(total_playcount) AS stddev_playcount,
  CAST(min(total_playcount) AS BIGINT) AS min_playcount,
  CAST(max(total_playcount) AS BIGINT) AS max_playcount
FROM l
"""

USER_INTERACTION_PROFILE = LAYERS + """,
pu AS (SELECT user_id, CAST(count(*) AS DOUBLE) AS num_songs, avg(total_playcount) AS avg_plays
       FROM l GROUP BY user_id)
SELECT 'count' AS statistic, CAST(count(num_songs) AS DOUBLE) AS num_songs,
  CAST(count(avg_plays) AS DOUBLE) AS avg_plays FROM pu
UNION ALL SELECT 'mean', avg(num_songs), avg(avg_plays) FROM pu
UNION ALL SELECT 'stddev', stddev_samp(num_songs), stddev_samp(avg_plays) FROM pu
UNION ALL SELECT 'min', min(num_songs), min(avg_plays) FROM pu
UNION ALL SELECT 'max', max(num_songs), max(avg_plays) FROM pu
"""

_USER_INDEX = """user_index AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id ASC) - 1 AS INTEGER) AS user_idx,
    user_id FROM l GROUP BY user_id)"""

_TRACK_INDEX = """track_index AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_id ASC) - 1 AS INTEGER) AS track_idx,
    track_id FROM l GROUP BY track_id)"""

USER_INDEX = LAYERS + f", {_USER_INDEX}\nSELECT user_idx, user_id FROM user_index"

_RATINGS = """ratings AS (
  SELECT u.user_idx AS "user", t.track_idx AS item, CAST(l.total_playcount AS INTEGER) AS rating
  FROM l JOIN user_index u ON l.user_id = u.user_id JOIN track_index t ON l.track_id = t.track_id)"""

ENCODED_RATINGS = LAYERS + f", {_USER_INDEX}, {_TRACK_INDEX}, {_RATINGS}\nSELECT * FROM ratings"

SUPPORTED_RATINGS = LAYERS + f""", {_USER_INDEX}, {_TRACK_INDEX}, {_RATINGS}
SELECT * FROM ratings
WHERE "user" IN (SELECT "user" FROM ratings GROUP BY "user" HAVING count(*) >= 5)
  AND item IN (SELECT item FROM ratings GROUP BY item HAVING count(*) >= 5)
"""

ID_MAPPINGS = LAYERS + f""", {_USER_INDEX}, {_TRACK_INDEX}
SELECT 'user' AS kind, user_idx AS idx, user_id AS id FROM user_index
UNION ALL SELECT 'track', track_idx, track_id FROM track_index
"""
