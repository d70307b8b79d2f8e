"""Reference SQL (DuckDB) for the rollups and the dashboard figures built on them."""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS, decade, rnd, rnd_even

_ARTIST_PLAYS_BODY = """
SELECT lower(trim(m.artist)) AS artist, CAST(sum(l.total_playcount) AS BIGINT) AS total_plays
FROM l JOIN m ON l.track_id = m.track_id
WHERE m.artist IS NOT NULL AND lower(trim(m.artist)) <> ''
GROUP BY 1
"""

ARTIST_PLAYS = LAYERS + _ARTIST_PLAYS_BODY

ARTIST_LEADERBOARD = LAYERS + f""", ap AS ({_ARTIST_PLAYS_BODY})
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, artist ASC) AS INTEGER) AS rank,
  artist, total_plays
FROM ap ORDER BY total_plays DESC, artist ASC LIMIT 20
"""

USER_TOP_GENRES = LAYERS + """,
ug AS (SELECT trim(l.user_id) AS user_id, m.genre, sum(l.total_playcount) AS plays
       FROM l JOIN m ON l.track_id = m.track_id
       WHERE m.genre <> 'unknown' AND trim(l.user_id) <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre ASC) AS r
           FROM ug)
SELECT user_id, string_agg(genre || ':' || CAST(plays AS VARCHAR), ',' ORDER BY r) AS top_genres
FROM ranked WHERE r <= 3 GROUP BY user_id
"""

_DECADE_STATS_BODY = f"""
SELECT {decade('year')} AS decade, count(*) AS count,
  {rnd_even('avg(danceability)', 3)} AS avg_dance, {rnd_even('avg(energy)', 3)} AS avg_energy,
  {rnd_even('avg(valence)', 3)} AS avg_valence, {rnd_even('avg(tempo)', 2)} AS avg_tempo
FROM m WHERE danceability IS NOT NULL AND energy IS NOT NULL AND tempo IS NOT NULL
  AND valence IS NOT NULL
GROUP BY 1
"""

DECADE_STATS = LAYERS + _DECADE_STATS_BODY + "ORDER BY 1"

FEATURE_CHANGE = LAYERS + f""", ds AS ({_DECADE_STATS_BODY}),
dated AS (SELECT *, CASE decade WHEN '1950s' THEN 1 WHEN '1960s' THEN 2 WHEN '1970s' THEN 3
            WHEN '1980s' THEN 4 WHEN '1990s' THEN 5 WHEN '2000s' THEN 6 WHEN '2010s+' THEN 7 END AS o
          FROM ds),
latest AS (SELECT * FROM dated WHERE o IS NOT NULL ORDER BY o DESC LIMIT 1),
base AS (SELECT * FROM ds WHERE decade = '1950s')
SELECT 'energy' AS feature, '1950s' AS base_decade, latest.decade AS latest_decade,
  base.avg_energy AS base_value, latest.avg_energy AS latest_value,
  CASE WHEN base.avg_energy <> 0 THEN (latest.avg_energy - base.avg_energy) * 100.0 / base.avg_energy END
    AS pct_change
FROM latest LEFT JOIN base ON TRUE
UNION ALL
SELECT 'danceability', '1950s', latest.decade, base.avg_dance, latest.avg_dance,
  CASE WHEN base.avg_dance <> 0 THEN (latest.avg_dance - base.avg_dance) * 100.0 / base.avg_dance END
FROM latest LEFT JOIN base ON TRUE
"""

_USER_ACTIVITY_BODY = """
SELECT trim(user_id) AS user_id, count(*) AS total_songs,
  CAST(sum(total_playcount) AS BIGINT) AS total_plays,
  CASE WHEN count(*) < 5 THEN 'casual' WHEN count(*) < 20 THEN 'regular'
       WHEN count(*) < 50 THEN 'active' WHEN count(*) < 100 THEN 'heavy'
       ELSE 'power_user' END AS user_type
FROM l WHERE trim(user_id) <> '' GROUP BY 1
"""

USER_ACTIVITY = LAYERS + _USER_ACTIVITY_BODY

ACTIVITY_SHARES = LAYERS + f""", ua AS ({_USER_ACTIVITY_BODY})
SELECT user_type, count(*) AS num_users,
  {rnd('count(*) * 100.0 / sum(count(*)) OVER ()', 1)} AS pct_users
FROM ua GROUP BY user_type ORDER BY num_users DESC, user_type ASC
"""
