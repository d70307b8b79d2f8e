"""Reference SQL (DuckDB) for the row counts of every result table the pipeline writes.

Each count is derived from the staging tables with the definitions in the
``playlens.operators.*_sql`` modules, independently of the Spark pipeline.
"""

from __future__ import annotations

from playlens.operators.exploration_sql import (
    _ARTIST_POPULARITY_BODY, _GENRE_POPULARITY_BODY,
)
from playlens.operators.layers_sql import LAYERS, decade
from playlens.operators.rollups_sql import (
    _ARTIST_PLAYS_BODY, _DECADE_STATS_BODY, _USER_ACTIVITY_BODY,
)
from playlens.operators.trends_sql import (
    _ARTIST_TRENDS_BODY, _CONSISTENCY_BODY, _GENRE_EVOLUTION_BODY, _GENRE_TRENDS_BODY,
    _MOMENTUM_BODY,
)

_PAIRS = "m JOIN l ON m.track_id = l.track_id"

PIPELINE_TABLE_COUNTS = LAYERS + f"""
SELECT 'music_raw' AS table_name, count(*) AS records FROM music_raw
UNION ALL SELECT 'listening_raw', count(*) FROM listening_raw
UNION ALL SELECT 'music_clean', count(*) FROM m
UNION ALL SELECT 'listening_clean', count(*) FROM l
UNION ALL SELECT 'music_with_stats', count(*) FROM ms
UNION ALL SELECT 'audio_features_stats', 1
UNION ALL SELECT 'decade_evolution', count(DISTINCT {decade('year')})
  FROM m WHERE duration_ms > 0 AND duration_ms < 600000
UNION ALL SELECT 'genre_popularity', count(*) FROM ({_GENRE_POPULARITY_BODY})
UNION ALL SELECT 'artist_popularity', count(*) FROM ({_ARTIST_POPULARITY_BODY})
UNION ALL SELECT 'user_behavior', count(DISTINCT user_id) FROM l
UNION ALL SELECT 'user_segments', count(DISTINCT CASE
    WHEN n < 5 THEN 1 WHEN n < 20 THEN 2 WHEN n < 50 THEN 3 WHEN n < 100 THEN 4 ELSE 5 END)
  FROM (SELECT user_id, count(*) AS n FROM l GROUP BY user_id)
UNION ALL SELECT 'most_played_songs', least(50, count(*)) FROM ms WHERE total_plays > 0
UNION ALL SELECT 'popularity_tiers', count(DISTINCT CASE
    WHEN total_plays >= 1000 THEN 1 WHEN total_plays >= 100 THEN 2
    WHEN total_plays >= 10 THEN 3 ELSE 4 END) FROM ms
UNION ALL SELECT 'genre_trends_by_decade', count(*) FROM ({_GENRE_TRENDS_BODY})
UNION ALL SELECT 'genre_evolution', count(*) FROM ({_GENRE_EVOLUTION_BODY})
UNION ALL SELECT 'artist_trends_by_decade', count(*) FROM ({_ARTIST_TRENDS_BODY})
UNION ALL SELECT 'artist_consistency', count(*) FROM ({_CONSISTENCY_BODY})
UNION ALL SELECT 'musical_diversity', count(DISTINCT {decade('year')})
  FROM m WHERE genre <> 'unknown' AND year > 0
UNION ALL SELECT 'genre_momentum', count(*) FROM ({_MOMENTUM_BODY})
UNION ALL SELECT 'user_mapping', count(DISTINCT user_id) FROM l
UNION ALL SELECT 'track_mapping', count(DISTINCT track_id) FROM l
UNION ALL SELECT 'top_100_global', least(100, count(DISTINCT m.track_id)) FROM {_PAIRS}
UNION ALL SELECT 'top_50_by_genre', CAST(coalesce(sum(least(n, 50)), 0) AS BIGINT)
  FROM (SELECT m.genre, count(DISTINCT m.track_id) AS n FROM {_PAIRS}
        WHERE m.genre <> 'unknown' GROUP BY m.genre)
UNION ALL SELECT 'top_50_artists', least(50, count(*))
  FROM (SELECT m.artist FROM {_PAIRS} GROUP BY m.artist)
UNION ALL SELECT 'artist_plays', count(*) FROM ({_ARTIST_PLAYS_BODY})
UNION ALL SELECT 'user_genres', count(DISTINCT trim(l.user_id)) FROM {_PAIRS}
  WHERE m.genre <> 'unknown' AND trim(l.user_id) <> ''
UNION ALL SELECT 'decade_stats', count(*) FROM ({_DECADE_STATS_BODY})
UNION ALL SELECT 'user_activity', count(*) FROM ({_USER_ACTIVITY_BODY})
UNION ALL SELECT 'artist_plays_input', count(*) FROM {_PAIRS}
UNION ALL SELECT 'user_genres_input', count(*) FROM {_PAIRS} WHERE m.genre <> 'unknown'
UNION ALL SELECT 'decade_stats_input', count(*) FROM m
UNION ALL SELECT 'user_activity_input', count(*) FROM l
"""
