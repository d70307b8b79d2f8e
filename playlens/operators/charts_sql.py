"""Reference SQL (DuckDB) for the charts; see ``layers_sql``.

Charts join every (track, listener) pair of catalogue tracks directly.
"""

from __future__ import annotations

from playlens.operators.layers_sql import LAYERS, rnd, whole

_PAIRS = """pairs AS (SELECT m.*, l.user_id, l.total_playcount
                  FROM m JOIN l ON m.track_id = l.track_id)"""

TOP_100_TRACKS = LAYERS + f""", {_PAIRS}
SELECT track_id, any_value(title) AS title, any_value(artist) AS artist,
  any_value(genre) AS genre, any_value(year) AS year,
  CAST(sum(total_playcount) AS BIGINT) AS total_plays,
  count(DISTINCT user_id) AS unique_listeners,
  {rnd('avg(total_playcount)', 2)} AS avg_plays_per_user,
  {rnd('any_value(danceability)', 3)} AS danceability,
  {rnd('any_value(energy)', 3)} AS energy, {rnd('any_value(valence)', 3)} AS valence
FROM pairs GROUP BY track_id ORDER BY total_plays DESC, track_id ASC LIMIT 100
"""

TOP_50_TRACKS_PER_GENRE = LAYERS + f""", {_PAIRS}
SELECT genre, track_id, title, artist, total_plays, unique_listeners, genre_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY total_plays DESC, track_id ASC)
    AS INTEGER) AS genre_rank
  FROM (SELECT any_value(genre) AS genre, track_id, any_value(title) AS title,
          any_value(artist) AS artist, CAST(sum(total_playcount) AS BIGINT) AS total_plays,
          count(DISTINCT user_id) AS unique_listeners
        FROM pairs WHERE genre <> 'unknown' GROUP BY track_id))
WHERE genre_rank <= 50
"""

TOP_50_ARTISTS = LAYERS + f""", {_PAIRS}
SELECT artist, max(genre) AS primary_genre, count(DISTINCT track_id) AS num_songs,
  CAST(sum(total_playcount) AS BIGINT) AS total_plays,
  count(DISTINCT user_id) AS unique_listeners,
  {rnd('avg(total_playcount)', 2)} AS avg_plays_per_song
FROM pairs GROUP BY artist ORDER BY total_plays DESC, artist ASC NULLS LAST LIMIT 50
"""

MONTHLY_TOP_100_TRACKS = LAYERS + f""",
counted AS (
  SELECT h.track_id, h.user_id, {whole('h.playcount', 'INTEGER')} AS plays,
    date_trunc('month', TRY_CAST(nullif(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '')
      AS DATE)) AS month
  FROM listening_history h
  WHERE h.user_id <> '' AND h.user_id <> 'user_id' AND h.track_id <> '' AND h.track_id <> 'track_id'),
ranked AS (
  SELECT c.month, c.track_id, any_value(m.title) AS title, any_value(m.artist) AS artist,
    CAST(sum(plays) AS BIGINT) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
    CAST(row_number() OVER (PARTITION BY c.month ORDER BY sum(plays) DESC, c.track_id) AS INTEGER) AS month_rank
  FROM counted c JOIN m ON c.track_id = m.track_id
  WHERE c.month IS NOT NULL AND plays > 0 GROUP BY c.month, c.track_id)
SELECT strftime(r.month, '%Y-%m') AS month, r.month_rank, r.track_id, r.title, r.artist, r.total_plays,
  r.unique_listeners, b.month_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b
  ON b.track_id = r.track_id AND b.month = r.month - INTERVAL 1 MONTH AND b.month_rank <= 100
WHERE r.month_rank <= 100
"""

SAMPLED_TOP_20_TRACKS = LAYERS + """,
sampled AS (SELECT * FROM l
  WHERE CAST(('0x' || substr(md5(user_id || '|' || track_id), 1, 8)) AS UBIGINT) % 100 = 0)
SELECT any_value(m.title) AS title, any_value(m.artist) AS artist, any_value(m.genre) AS genre,
  CAST(sum(s.total_playcount) AS BIGINT) AS total_plays,
  count(DISTINCT s.user_id) AS unique_listeners
FROM m JOIN sampled s ON m.track_id = s.track_id
GROUP BY m.track_id ORDER BY total_plays DESC, m.track_id ASC LIMIT 20
"""
