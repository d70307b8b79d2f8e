"""Reference SQL (DuckDB) for the trend tables; see ``layers_sql``."""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS, decade, rnd

_GENRE_TRENDS_BODY = f"""
SELECT decade, genre, num_songs, num_artists, total_plays, unique_listeners,
  CAST(row_number() OVER (PARTITION BY decade ORDER BY total_plays DESC, genre ASC) AS INTEGER)
    AS popularity_rank
FROM (SELECT {decade('year')} AS decade, genre, count(DISTINCT track_id) AS num_songs,
        count(DISTINCT artist) AS num_artists, CAST(sum(c) AS BIGINT) AS total_plays,
        count(DISTINCT user_id) AS unique_listeners
      FROM joined WHERE genre <> 'unknown' GROUP BY 1, 2
      HAVING count(DISTINCT track_id) >= 5)
"""

GENRE_TRENDS_BY_DECADE = LAYERS + _GENRE_TRENDS_BODY

TOP_GENRES_PER_DECADE = LAYERS + f""", gt AS ({_GENRE_TRENDS_BODY})
SELECT * FROM gt WHERE popularity_rank <= 10 ORDER BY decade, popularity_rank
"""

_GENRE_EVOLUTION_BODY = f"""
SELECT genre, year, count(DISTINCT track_id) AS num_songs,
  count(DISTINCT artist) AS num_artists, CAST(sum(c) AS BIGINT) AS total_plays,
  {rnd('avg(energy)', 3)} AS avg_energy, {rnd('avg(danceability)', 3)} AS avg_danceability,
  {rnd('avg(tempo)', 2)} AS avg_tempo, {rnd('avg(valence)', 3)} AS avg_valence
FROM joined WHERE genre <> 'unknown' AND year >= 1950
GROUP BY genre, year HAVING count(DISTINCT track_id) >= 3
"""

GENRE_EVOLUTION = LAYERS + _GENRE_EVOLUTION_BODY

SELECTED_GENRE_EVOLUTION = LAYERS + f""", ge AS ({_GENRE_EVOLUTION_BODY})
SELECT year, genre, num_songs, total_plays, avg_energy, avg_tempo FROM ge
WHERE genre IN ('alternative', 'indie', 'rock', 'pop', 'electronic')
  AND year BETWEEN 1990 AND 2015
ORDER BY year ASC, total_plays DESC, genre ASC
"""

_ARTIST_TRENDS_BODY = f"""
SELECT decade, artist, primary_genre, num_songs, total_plays, unique_listeners,
  avg_plays_per_song,
  CAST(row_number() OVER (PARTITION BY decade ORDER BY total_plays DESC, artist ASC NULLS LAST)
    AS INTEGER) AS popularity_rank
FROM (SELECT {decade('year')} AS decade, artist, max(genre) AS primary_genre,
        count(DISTINCT track_id) AS num_songs, CAST(sum(c) AS BIGINT) AS total_plays,
        count(DISTINCT user_id) AS unique_listeners, {rnd('avg(c)', 2)} AS avg_plays_per_song
      FROM joined WHERE year > 0 GROUP BY 1, 2
      HAVING count(DISTINCT track_id) >= 3)
"""

ARTIST_TRENDS_BY_DECADE = LAYERS + _ARTIST_TRENDS_BODY

TOP_ARTISTS_PER_DECADE = LAYERS + f""", atr AS ({_ARTIST_TRENDS_BODY})
SELECT decade, artist, primary_genre, num_songs, total_plays, unique_listeners, popularity_rank
FROM atr WHERE popularity_rank <= 15 ORDER BY decade, popularity_rank
"""

_CONSISTENCY_BODY = f"""
SELECT artist, total_songs, total_plays, max_song_plays,
  {rnd('mean_c', 2)} AS avg_plays_per_song, {rnd('std_c', 2)} AS stddev_plays,
  {rnd('max_song_plays / mean_c', 2)} AS hit_concentration_ratio,
  CASE WHEN total_songs = 1 AND max_song_plays > 100 THEN 'One-Hit Wonder'
       WHEN total_songs >= 2 AND max_song_plays / mean_c > 5 THEN 'Hit-Driven Artist'
       WHEN total_songs >= 5 AND std_c < mean_c THEN 'Consistent Artist'
       ELSE 'Regular Artist' END AS artist_type
FROM (SELECT artist, count(DISTINCT track_id) AS total_songs,
        CAST(sum(c) AS BIGINT) AS total_plays, CAST(max(c) AS BIGINT) AS max_song_plays,
        avg(c) AS mean_c, stddev_pop(c) AS std_c
      FROM joined GROUP BY artist HAVING sum(c) > 0)
"""

ARTIST_CONSISTENCY = LAYERS + _CONSISTENCY_BODY

ARTIST_TYPE_DISTRIBUTION = LAYERS + f""", ac AS ({_CONSISTENCY_BODY})
SELECT artist_type, count(*) AS num_artists, {rnd('avg(total_plays)', 2)} AS avg_total_plays,
  {rnd('avg(total_songs)', 2)} AS avg_songs_per_artist
FROM ac GROUP BY artist_type ORDER BY num_artists DESC, artist_type ASC
"""

ONE_HIT_WONDERS = LAYERS + f""", ac AS ({_CONSISTENCY_BODY})
SELECT artist, total_songs, max_song_plays, artist_type FROM ac
WHERE artist_type = 'One-Hit Wonder'
ORDER BY max_song_plays DESC, artist ASC NULLS LAST LIMIT 20
"""

MUSICAL_DIVERSITY = LAYERS + f""",
scope AS (SELECT {decade('year')} AS decade, genre, year FROM m
          WHERE genre <> 'unknown' AND year > 0),
cells AS (SELECT decade, genre, year, count(*) AS n FROM scope GROUP BY ALL),
tot AS (SELECT decade, count(DISTINCT genre) AS num_genres, count(*) AS num_songs
        FROM scope GROUP BY decade)
SELECT tot.decade, num_genres, num_songs,
  {rnd('-sum((n * 1.0 / num_songs) * log2(n * 1.0 / num_songs))', 3)} AS genre_diversity_index
FROM cells JOIN tot ON cells.decade = tot.decade
GROUP BY tot.decade, num_genres, num_songs ORDER BY tot.decade
"""

_MOMENTUM_BODY = f"""
SELECT genre, p90 AS plays_1990s, p00 AS plays_2000s, p10 AS plays_2010s,
  s90 AS songs_1990s, s00 AS songs_2000s, s10 AS songs_2010s,
  {rnd('(p10 - p00) * 100.0 / p00', 2)} AS growth_2000s_to_2010s,
  CASE WHEN (p10 - p00) * 100.0 / p00 > 50 THEN 'Emerging'
       WHEN (p10 - p00) * 100.0 / p00 < -20 THEN 'Declining' ELSE 'Stable' END AS momentum
FROM (SELECT genre,
        CAST(coalesce(sum(total_plays) FILTER (WHERE year BETWEEN 1990 AND 1999), 0) AS BIGINT) AS p90,
        CAST(coalesce(sum(total_plays) FILTER (WHERE year BETWEEN 2000 AND 2009), 0) AS BIGINT) AS p00,
        CAST(coalesce(sum(total_plays) FILTER (WHERE year >= 2010), 0) AS BIGINT) AS p10,
        CAST(coalesce(sum(num_songs) FILTER (WHERE year BETWEEN 1990 AND 1999), 0) AS BIGINT) AS s90,
        CAST(coalesce(sum(num_songs) FILTER (WHERE year BETWEEN 2000 AND 2009), 0) AS BIGINT) AS s00,
        CAST(coalesce(sum(num_songs) FILTER (WHERE year >= 2010), 0) AS BIGINT) AS s10
      FROM ({_GENRE_EVOLUTION_BODY}) WHERE year >= 1990 GROUP BY genre)
WHERE p00 > 100
"""

GENRE_MOMENTUM = LAYERS + _MOMENTUM_BODY

EMERGING_GENRES = LAYERS + f""", gm AS ({_MOMENTUM_BODY})
SELECT genre, plays_2000s, plays_2010s, growth_2000s_to_2010s, momentum FROM gm
WHERE momentum = 'Emerging' ORDER BY growth_2000s_to_2010s DESC, genre ASC LIMIT 15
"""

DECLINING_GENRES = LAYERS + f""", gm AS ({_MOMENTUM_BODY})
SELECT genre, plays_2000s, plays_2010s, growth_2000s_to_2010s, momentum FROM gm
WHERE momentum = 'Declining' ORDER BY growth_2000s_to_2010s ASC, genre ASC LIMIT 15
"""

TREND_TABLE_COUNTS = LAYERS + f"""
SELECT 'Genre trends by decade' AS metric, count(*) AS value FROM ({_GENRE_TRENDS_BODY})
UNION ALL SELECT 'Genre evolution records', count(*) FROM ({_GENRE_EVOLUTION_BODY})
UNION ALL SELECT 'Artist trends by decade', count(*) FROM ({_ARTIST_TRENDS_BODY})
UNION ALL SELECT 'Artist consistency profiles', count(*) FROM ({_CONSISTENCY_BODY})
UNION ALL SELECT 'Musical diversity records', count(*) FROM
  (SELECT DISTINCT {decade('year')} FROM m WHERE genre <> 'unknown' AND year > 0)
UNION ALL SELECT 'Genre momentum analysis', count(*) FROM ({_MOMENTUM_BODY})
"""
