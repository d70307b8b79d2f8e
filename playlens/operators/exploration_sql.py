"""Reference SQL (DuckDB) for the exploratory tables; see ``layers_sql``.

These aggregate the listener rows directly (``joined``: one row per track and
listener, a zero row per unplayed track) with plain distinct counts.
"""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS, decade, rnd

_SECS = "duration_ms / 1000.0"

AUDIO_FEATURES_STATS = LAYERS + f"""
SELECT 'Global' AS segment, count(*) AS total_tracks,
  {rnd('sum(duration_ms) / (count(duration_ms) * 1000)', 2)} AS avg_duration_seconds,
  {rnd(f'min({_SECS})', 2)} AS min_duration_seconds,
  {rnd(f'max({_SECS})', 2)} AS max_duration_seconds,
  {rnd('avg(danceability)', 3)} AS avg_danceability,
  {rnd('stddev_pop(danceability)', 3)} AS std_danceability,
  {rnd('avg(energy)', 3)} AS avg_energy, {rnd('stddev_pop(energy)', 3)} AS std_energy,
  {rnd('avg(valence)', 3)} AS avg_valence, {rnd('stddev_pop(valence)', 3)} AS std_valence,
  {rnd('avg(tempo)', 2)} AS avg_tempo_bpm, {rnd('stddev_pop(tempo)', 2)} AS std_tempo_bpm,
  {rnd('avg(acousticness)', 3)} AS avg_acousticness,
  {rnd('avg(instrumentalness)', 3)} AS avg_instrumentalness,
  {rnd('avg(loudness)', 2)} AS avg_loudness_db,
  {rnd('min(loudness)', 2)} AS min_loudness_db,
  {rnd('max(loudness)', 2)} AS max_loudness_db
FROM m WHERE duration_ms > 0 AND duration_ms < 600000
"""

DECADE_EVOLUTION = LAYERS + f"""
SELECT {decade('year')} AS decade, count(*) AS num_songs,
  count(DISTINCT artist) AS unique_artists,
  {rnd('sum(duration_ms) / (count(duration_ms) * 1000)', 2)} AS avg_duration_sec,
  {rnd('avg(tempo)', 2)} AS avg_tempo, {rnd('avg(loudness)', 2)} AS avg_loudness,
  {rnd('avg(energy)', 3)} AS avg_energy, {rnd('avg(danceability)', 3)} AS avg_danceability,
  {rnd('avg(valence)', 3)} AS avg_valence, {rnd('avg(acousticness)', 3)} AS avg_acousticness
FROM m WHERE duration_ms > 0 AND duration_ms < 600000
GROUP BY 1 ORDER BY 1
"""

_GENRE_POPULARITY_BODY = f"""
SELECT genre, count(DISTINCT track_id) AS num_songs, count(DISTINCT artist) AS num_artists,
  CAST(sum(c) AS BIGINT) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
  {rnd('avg(c)', 2)} AS avg_plays_per_song,
  {rnd('avg(energy)', 3)} AS avg_energy, {rnd('avg(danceability)', 3)} AS avg_danceability,
  {rnd('avg(valence)', 3)} AS avg_valence, {rnd('avg(tempo)', 2)} AS avg_tempo
FROM joined WHERE genre <> 'unknown'
GROUP BY genre HAVING count(DISTINCT track_id) >= 10
"""

GENRE_POPULARITY = LAYERS + _GENRE_POPULARITY_BODY

TOP_GENRES_BY_PLAYS = LAYERS + f""", gp AS ({_GENRE_POPULARITY_BODY})
SELECT genre, num_songs, num_artists, total_plays, unique_listeners, avg_plays_per_song,
  avg_energy, avg_danceability
FROM gp ORDER BY total_plays DESC, genre ASC LIMIT 20
"""

_ARTIST_POPULARITY_BODY = f"""
SELECT artist, count(DISTINCT track_id) AS num_songs, CAST(sum(c) AS BIGINT) AS total_plays,
  count(DISTINCT user_id) AS unique_listeners, {rnd('avg(c)', 2)} AS avg_plays_per_song,
  max(genre) AS primary_genre,
  min(CASE WHEN year > 0 THEN year END) AS first_year,
  max(CASE WHEN year > 0 THEN year END) AS last_year
FROM joined GROUP BY artist HAVING count(DISTINCT track_id) >= 3
"""

ARTIST_POPULARITY = LAYERS + _ARTIST_POPULARITY_BODY

TOP_ARTISTS_ACTIVE_YEARS = LAYERS + f""", ap AS ({_ARTIST_POPULARITY_BODY})
SELECT artist, num_songs, total_plays, unique_listeners, avg_plays_per_song, primary_genre,
  CAST(first_year AS VARCHAR) || '-' || CAST(last_year AS VARCHAR) AS active_years
FROM ap ORDER BY total_plays DESC, artist ASC NULLS LAST LIMIT 30
"""

_USER_BEHAVIOR_BODY = f"""
SELECT user_id, count(DISTINCT track_id) AS unique_songs_played,
  CAST(sum(total_playcount) AS BIGINT) AS total_plays,
  {rnd('avg(total_playcount)', 2)} AS avg_plays_per_song,
  CAST(max(total_playcount) AS BIGINT) AS max_plays_single_song
FROM l GROUP BY user_id
"""

USER_BEHAVIOR = LAYERS + _USER_BEHAVIOR_BODY

USER_BEHAVIOR_SUMMARY = LAYERS + f""", ub AS ({_USER_BEHAVIOR_BODY})
SELECT 'Total users' AS metric, CAST(count(*) AS DOUBLE) AS value FROM ub
UNION ALL SELECT 'Avg songs per user', {rnd('avg(unique_songs_played)', 2)} FROM ub
UNION ALL SELECT 'Avg total plays per user', {rnd('avg(total_plays)', 2)} FROM ub
UNION ALL SELECT 'Power users (>100 songs)',
  CAST(count(*) FILTER (WHERE unique_songs_played > 100) AS DOUBLE) FROM ub
"""

USER_SEGMENTS = LAYERS + f""", ub AS ({_USER_BEHAVIOR_BODY})
SELECT CASE WHEN unique_songs_played < 5 THEN '1. Casual (1-4 songs)'
            WHEN unique_songs_played < 20 THEN '2. Regular (5-19 songs)'
            WHEN unique_songs_played < 50 THEN '3. Active (20-49 songs)'
            WHEN unique_songs_played < 100 THEN '4. Heavy (50-99 songs)'
            ELSE '5. Power User (100+ songs)' END AS user_segment,
  count(*) AS num_users, {rnd('avg(total_plays)', 2)} AS avg_total_plays,
  CAST((2 * sum(CAST(round(avg_plays_per_song * 100) AS BIGINT)) + count(*)) // (2 * count(*))
    AS DOUBLE) / 100 AS avg_plays_per_song
FROM ub GROUP BY 1 ORDER BY 1
"""

MOST_PLAYED_SONGS = LAYERS + f"""
SELECT title, artist, genre, year, total_plays, unique_listeners,
  {rnd('avg_plays_per_user', 2)} AS avg_plays_per_user, {rnd('energy', 2)} AS energy,
  {rnd('danceability', 2)} AS danceability
FROM ms WHERE total_plays > 0 ORDER BY total_plays DESC, track_id ASC LIMIT 50
"""

POPULARITY_TIERS = LAYERS + f"""
SELECT tier AS popularity_tier, count(*) AS num_songs,
  {rnd('avg(energy)', 3)} AS avg_energy, {rnd('avg(danceability)', 3)} AS avg_danceability,
  {rnd('avg(valence)', 3)} AS avg_valence, {rnd('avg(acousticness)', 3)} AS avg_acousticness,
  {rnd('avg(tempo)', 2)} AS avg_tempo, {rnd('sum(duration_ms) / (count(duration_ms) * 1000)', 2)} AS avg_duration_sec
FROM (SELECT *, CASE WHEN total_plays >= 1000 THEN 'High Popularity (1000+ plays)'
                     WHEN total_plays >= 100 THEN 'Medium Popularity (100-999 plays)'
                     WHEN total_plays >= 10 THEN 'Low Popularity (10-99 plays)'
                     ELSE 'Very Low Popularity (<10 plays)' END AS tier,
             CASE WHEN total_plays >= 1000 THEN 1 WHEN total_plays >= 100 THEN 2
                  WHEN total_plays >= 10 THEN 3 ELSE 4 END AS tier_order
      FROM ms)
GROUP BY tier, tier_order ORDER BY tier_order
"""

DATASET_SUMMARY = LAYERS + """
SELECT 'Total songs analyzed' AS metric, CAST(count(*) AS VARCHAR) AS value FROM m
UNION ALL SELECT 'Total listening events', CAST(count(*) AS VARCHAR) FROM l
UNION ALL SELECT 'Unique users', CAST(count(DISTINCT user_id) AS VARCHAR) FROM l
UNION ALL SELECT 'Genres identified',
  CAST(count(DISTINCT genre) FILTER (WHERE genre <> 'unknown') AS VARCHAR) FROM m
UNION ALL SELECT 'Artists identified', CAST(count(DISTINCT artist) AS VARCHAR) FROM m
"""

SIMILAR_ARTISTS = LAYERS + """,
fans AS (SELECT DISTINCT artist, user_id FROM l JOIN m USING (track_id) WHERE artist <> ''),
sizes AS (SELECT artist, count(*) AS n FROM fans GROUP BY artist),
pairs AS (
  SELECT a.artist, b.artist AS similar_artist, count(*) AS common_listeners
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.artist <> b.artist GROUP BY 1, 2),
ranked AS (
  SELECT p.*, common_listeners / (s.n + o.n - common_listeners) AS similarity
  FROM pairs p JOIN sizes s ON s.artist = p.artist JOIN sizes o ON o.artist = p.similar_artist)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist) AS INTEGER)
    AS position, similar_artist, common_listeners, similarity
FROM ranked QUALIFY position <= 10
"""
