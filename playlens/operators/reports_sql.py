"""Reference SQL (DuckDB) for the dashboard figures and catalogue profiles."""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS, TRACK_COLS, decade

OVERVIEW_KPIS = LAYERS + """
SELECT count(*) AS total_tracks, CAST(sum(total_plays) AS BIGINT) AS total_plays,
  CAST(sum(unique_listeners) AS BIGINT) AS total_listeners,
  avg(popularity_score) AS avg_popularity
FROM ms
"""

TOP_10_BY_POPULARITY = LAYERS + """
SELECT track_id, title, artist, total_plays, unique_listeners, popularity_score
FROM ms ORDER BY popularity_score DESC, track_id ASC LIMIT 10
"""

NUMERIC_DECADE_COUNTS = LAYERS + """
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS num_songs
FROM m WHERE year > 0 GROUP BY 1 ORDER BY 1
"""

FILTER_DOMAINS = LAYERS + """
SELECT list_sort(list(DISTINCT genre)) AS genres,
  CAST(coalesce(min(year) FILTER (WHERE year > 0), 1900) AS INTEGER) AS min_year,
  CAST(coalesce(max(year) FILTER (WHERE year > 0), 2025) AS INTEGER) AS max_year
FROM m
"""

ROCK_TRACKS_WITH_TEN_PLAYS = LAYERS + f"""
SELECT {TRACK_COLS}, total_plays, unique_listeners, avg_plays_per_user,
  CAST(popularity_score AS BIGINT) AS popularity_score
FROM ms WHERE genre = 'rock' AND total_plays >= 10
  AND year BETWEEN (SELECT min(year) FILTER (WHERE year > 0) FROM m)
               AND (SELECT max(year) FILTER (WHERE year > 0) FROM m)
ORDER BY total_plays DESC, track_id ASC
"""

GENRE_TRACK_SHARES = LAYERS + """
SELECT genre, count(*) AS amount, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM ms WHERE genre <> 'unknown' GROUP BY genre ORDER BY share_pct DESC, genre ASC
"""

TOP_10_GENRES_BY_SONGS = LAYERS + """
SELECT genre, count(*) AS num_songs FROM m GROUP BY genre
ORDER BY num_songs DESC, genre ASC LIMIT 10
"""

TOP_10_ARTISTS_BY_SONGS = LAYERS + """
SELECT artist, count(*) AS num_songs FROM m GROUP BY artist
ORDER BY num_songs DESC, artist ASC NULLS LAST LIMIT 10
"""

DECADE_DISTRIBUTION = LAYERS + f"""
SELECT {decade('year')} AS decade, count(*) AS count FROM m GROUP BY 1 ORDER BY 1
"""

FIRST_FIVE_TRACKS = LAYERS + """
SELECT track_id, title, artist, genre, year FROM m ORDER BY track_id LIMIT 5
"""

STATS_TABLE_SUMMARY = LAYERS + """
SELECT ['track_id', 'title', 'artist', 'spotify_preview_url', 'spotify_id', 'tags', 'genre',
        'year', 'duration_ms', 'danceability', 'energy', 'key_signature', 'loudness', 'mode',
        'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
        'time_signature', 'total_plays', 'unique_listeners', 'avg_plays_per_user',
        'popularity_score'] AS column_names,
  count(*) AS row_count, avg(year) AS first_numeric_mean
FROM ms
"""
