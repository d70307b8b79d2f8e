"""Reference SQL (DuckDB dialect) for the core layers, used to test the Spark operators.

The statements read the staging tables ``music_info`` and
``listening_history`` registered as views, and are written directly from the
definitions of each layer, independently of the DataFrame code. ``LAYERS``
is a ``WITH`` prefix defining music_raw, listening_raw, m (clean catalogue),
l (clean play totals) and ms (catalogue with track statistics); the query
constants in the ``*_sql`` modules append their own CTEs and final SELECT.
"""

from __future__ import annotations

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
_PLAIN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def whole(expr: str, sql_type: str) -> str:
    """Integer part of trimmed numeric text, NULL if unreadable or out of range."""
    t = f"trim({expr})"
    return (f"CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN TRY_CAST("
            f"regexp_extract({t}, '^([+-]?)', 1) || '0' || "
            f"regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS {sql_type}) END")


def dbl(expr: str) -> str:
    """Value of trimmed decimal text, with or without an exponent, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), {_PLAIN[:-1]}([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


def rnd(expr: str, places: int) -> str:
    """Half-up rounding of a double's shortest decimal text."""
    return (f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) "
            f"AS DOUBLE)")


def rnd_even(expr: str, places: int) -> str:
    """Half-even rounding of a double's shortest decimal text."""
    return (f"CAST(round_even(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) "
            f"AS DOUBLE)")


def decade(year: str) -> str:
    return (f"CASE WHEN {year} IS NULL OR {year} = 0 THEN 'Unknown' "
            f"WHEN {year} < 1950 THEN 'Pre-1950' "
            f"WHEN {year} < 2010 THEN CAST(CAST(floor({year} / 10) * 10 AS INTEGER) AS VARCHAR) || 's' "
            f"ELSE '2010s+' END")


TRACK_COLS = ("track_id, title, artist, spotify_preview_url, spotify_id, tags, genre, year, "
              "duration_ms, danceability, energy, key_signature, loudness, mode, speechiness, "
              "acousticness, instrumentalness, liveness, valence, tempo, time_signature")

_ORDER_OTHERS = ", ".join(
    f"{c} ASC NULLS LAST" for c in TRACK_COLS.split(", ") if c != "track_id")

MUSIC_RAW = f"""music_raw AS (
  SELECT track_id, name AS title, artist, spotify_preview_url, spotify_id, tags, genre,
    {whole('year', 'INTEGER')} AS year,
    {whole('duration_ms', 'BIGINT')} AS duration_ms,
    {dbl('danceability')} AS danceability, {dbl('energy')} AS energy,
    {whole('key_val', 'INTEGER')} AS key_signature,
    {dbl('loudness')} AS loudness,
    {whole('mode', 'INTEGER')} AS mode,
    {dbl('speechiness')} AS speechiness, {dbl('acousticness')} AS acousticness,
    {dbl('instrumentalness')} AS instrumentalness, {dbl('liveness')} AS liveness,
    {dbl('valence')} AS valence, {dbl('tempo')} AS tempo,
    {whole('time_signature', 'INTEGER')} AS time_signature
  FROM music_info
  WHERE track_id IS NOT NULL AND track_id <> '' AND track_id <> 'track_id'
)"""

LISTENING_RAW = f"""listening_raw AS (
  SELECT user_id, track_id, {whole('playcount', 'INTEGER')} AS playcount
  FROM listening_history
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND playcount IS NOT NULL
    AND user_id <> '' AND track_id <> '' AND track_id <> 'track_id' AND user_id <> 'user_id'
)"""

DEDUPED = f"""deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY {_ORDER_OTHERS}) AS rn
    FROM music_raw) WHERE rn = 1
)"""

M = """m AS (
  SELECT track_id, trim(title) AS title, lower(trim(artist)) AS artist,
    spotify_preview_url, spotify_id, tags,
    CASE WHEN genre IS NULL OR trim(genre) = '' THEN 'unknown' ELSE lower(trim(genre)) END AS genre,
    coalesce(year, 0) AS year, duration_ms, danceability, energy, key_signature, loudness,
    mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature
  FROM deduped
)"""

L = """l AS (
  SELECT user_id, track_id, CAST(sum(playcount) AS BIGINT) AS total_playcount
  FROM listening_raw WHERE playcount > 0 GROUP BY user_id, track_id
)"""

MS = """ms AS (
  SELECT m.*,
    CAST(coalesce(s.plays, 0) AS BIGINT) AS total_plays,
    CAST(coalesce(s.listeners, 0) AS BIGINT) AS unique_listeners,
    CASE WHEN coalesce(s.listeners, 0) > 0 THEN s.plays / s.listeners ELSE 0.0 END
      AS avg_plays_per_user,
    CAST(coalesce(s.plays, 0) AS DECIMAL(38,0)) * coalesce(s.listeners, 0) AS popularity_score
  FROM m LEFT JOIN (
    SELECT track_id, sum(total_playcount) AS plays, count(DISTINCT user_id) AS listeners
    FROM l GROUP BY track_id) s ON m.track_id = s.track_id
)"""

# Every catalogue track joined to each of its listeners, or one zero row if unplayed.
LISTENER_ROWS = """joined AS (
  SELECT m.*, l.user_id, coalesce(l.total_playcount, 0) AS c
  FROM m LEFT JOIN l ON m.track_id = l.track_id
)"""

LAYERS = "WITH " + ",\n".join([MUSIC_RAW, LISTENING_RAW, DEDUPED, M, L, MS, LISTENER_ROWS])
