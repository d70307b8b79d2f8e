"""Small hand-built cases for parsing, ingestion and cleaning rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.functions import decade_label, decimal_number, whole_number
from playlens.operators import cleaning, ingest
from playlens.schemas import CATALOGUE_FIELDS, LISTENING_HISTORY_SCHEMA, MUSIC_INFO_SCHEMA


def test_whole_number_reads_integer_part_and_rejects_junk(spark):
    cases = [("2004.0", 2004), ("2004.9", 2004), (" 7", 7), ("12 ", 12), ("3.0", 3),
             ("-1", -1), (".5", 0), ("0", 0), ("1,0", None), ("x", None), ("n/a", None),
             ("", None), (None, None), ("unknown", None), ("2147483648", None),
             ("1e3", None), ("+8", 8)]
    df = spark.createDataFrame(cases, "t string, want int")
    got = df.select("want", whole_number(F.col("t"), "int").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_whole_number_bigint_range_and_doubles(spark):
    df = spark.createDataFrame([("3000000000",), ("99999999999999999999",), ("n/a",),
                                (" 0.25 ",)], "t string")
    rows = df.select(whole_number(F.col("t"), "bigint").alias("b"),
                     decimal_number(F.col("t")).alias("d")).collect()
    assert [r.b for r in rows] == [3000000000, None, None, 0]
    assert [r.d for r in rows] == [3000000000.0, 1e20, None, 0.25]


def test_decade_labels(spark):
    years = [None, 0, -5, 1949, 1950, 1959, 1999, 2000, 2009, 2010, 2024]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r.d for r in df.select(decade_label(F.col("y")).alias("d")).collect()]
    assert got == ["Unknown", "Unknown", "Pre-1950", "Pre-1950", "1950s", "1950s", "1990s",
                   "2000s", "2000s", "2010s+", "2010s+"]


def _music_info(spark, rows):
    full = [tuple(r.get(f) for f in CATALOGUE_FIELDS) for r in rows]
    return spark.createDataFrame(full, MUSIC_INFO_SCHEMA)


def test_ingest_music_drops_missing_and_header_ids_keeps_repeats(spark):
    rows = [{"track_id": "TR1", "name": "a", "year": "2004.0"},
            {"track_id": "TR1", "name": "a", "year": "2004.0"},
            {"track_id": None, "name": "b"},
            {"track_id": "", "name": "c"},
            {"track_id": "track_id", "name": "name", "year": "year"}]
    out = ingest.ingest_music(_music_info(spark, rows))
    assert out.count() == 2
    assert out.columns[:3] == ["track_id", "title", "artist"]
    assert "key_signature" in out.columns
    assert {r.year for r in out.collect()} == {2004}


def test_dedupe_keeps_first_by_other_columns_nulls_last(spark):
    rows = [{"track_id": "TR1", "name": None, "artist": "z"},
            {"track_id": "TR1", "name": "b", "artist": "y"},
            {"track_id": "TR1", "name": "b", "artist": None},
            {"track_id": "TR1", "name": "B", "artist": "x"},
            {"track_id": "TR2", "name": "q"},
            {"track_id": "TR2", "name": "q"}]
    raw = ingest.ingest_music(_music_info(spark, rows))
    first = {r.track_id: (r.title, r.artist) for r in cleaning.dedupe_tracks(raw).collect()}
    # 'B' sorts before 'b' by code point.
    assert first == {"TR1": ("B", "x"), "TR2": ("q", None)}
    shuffled = {r.track_id: (r.title, r.artist)
                for r in cleaning.dedupe_tracks(raw.repartition(7)).collect()}
    assert shuffled == first


def test_clean_music_normalises_and_is_idempotent(spark):
    rows = [{"track_id": "TR1", "name": "  Song ", "artist": " ABBA ", "genre": " ROCK "},
            {"track_id": "TR2", "name": "x", "artist": None, "genre": " "},
            {"track_id": "TR3", "name": "y", "artist": "", "genre": None, "year": "unknown"}]
    once = cleaning.clean_music(ingest.ingest_music(_music_info(spark, rows)))
    got = {r.track_id: (r.title, r.artist, r.genre, r.year) for r in once.collect()}
    assert got == {"TR1": ("Song", "abba", "rock", 0), "TR2": ("x", None, "unknown", 0),
                   "TR3": ("y", "", "unknown", 0)}
    twice = cleaning.normalise_tracks(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _history(spark, rows):
    return spark.createDataFrame(
        [(t, u, p, "listening/dt=2024-01-01/a.csv", None) for t, u, p in rows],
        LISTENING_HISTORY_SCHEMA)


def test_listening_rules_and_quarantine_partition_the_rows(spark):
    rows = [("TR1", "u1", "3"), ("TR1", "u1", "3"), ("TR1", "u1", "2.0"),
            ("TR1", "U1", "1"), ("TR1", " u1", "1"),
            ("TR2", "u2", "0"), ("TR2", "u2", "-1"), ("TR2", "u2", "x"), ("TR2", "u2", ""),
            ("TR2", "u2", None), (None, "u3", "1"), ("", "u3", "1"),
            ("track_id", "user_id", "playcount"), ("TR3", "u3", "99999999999")]
    history = _history(spark, rows)
    raw = ingest.ingest_listening(history)
    assert raw.count() == 10  # NULL fields, empty ids and the header line drop
    clean = {(r.user_id, r.track_id): r.total_playcount
             for r in cleaning.clean_listening(raw).collect()}
    assert clean == {("u1", "TR1"): 8, ("U1", "TR1"): 1, (" u1", "TR1"): 1}
    reasons = [r.reason for r in ingest.quarantine_listening_rows(history).collect()]
    assert sorted(reasons) == sorted(["non_positive", "non_positive", "bad_count", "bad_count",
                                      "missing_count", "missing_id", "missing_id", "header",
                                      "bad_count"])
    kept = ingest.valid_listening_rows(history).count()
    assert kept + len(reasons) == len(rows)


def test_music_with_stats_conserves_catalogued_plays(spark):
    rows = [{"track_id": "TR1"}, {"track_id": "TR2"}]
    m = cleaning.clean_music(ingest.ingest_music(_music_info(spark, rows)))
    l = cleaning.clean_listening(ingest.ingest_listening(_history(spark, [
        ("TR1", "a", "2"), ("TR1", "b", "3"), ("TR1", "a", "1"), ("TR9", "a", "5")])))
    ms = {r.track_id: r for r in cleaning.music_with_stats(m, l).collect()}
    assert (ms["TR1"].total_plays, ms["TR1"].unique_listeners) == (6, 2)
    assert ms["TR1"].avg_plays_per_user == 3.0 and ms["TR1"].popularity_score == 12
    assert (ms["TR2"].total_plays, ms["TR2"].unique_listeners,
            ms["TR2"].avg_plays_per_user, ms["TR2"].popularity_score) == (0, 0, 0.0, 0)


def test_scale_conf_sizes_partitions_from_input():
    from playlens.session import scale_conf

    big = scale_conf(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
    assert scale_conf(10)["spark.sql.shuffle.partitions"] == "200"


def test_play_totals_keep_each_listener_in_one_partition(spark):
    rows = [(f"listener {i % 40}", f"track {i}", 1) for i in range(2000)]
    raw = spark.createDataFrame(rows, "user_id string, track_id string, playcount int").repartition(7)
    where = cleaning.clean_listening(raw).select("user_id", F.spark_partition_id().alias("part")).distinct()
    assert where.count() == 40


def test_play_totals_keep_their_partitions(spark):
    """Small compressed partitions aren't merged, as a task would have to hold the totals of them all."""
    plays = spark.range(1000).selectExpr("concat('u', id % 100) as user_id", "concat('t', id % 7) as track_id", "2 as playcount")
    totals = cleaning.clean_listening(plays)
    assert totals.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [[r.user_id for r in part] for part in totals.rdd.glom().collect()]
    assert sum(len(set(part)) for part in parts) == 100 and all(part == sorted(part) for part in parts)
