"""Predicted genres: every track without one gets one, and a real pattern is learned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from playlens.operators.cleaning import TRACK_COLUMN_NAMES
from playlens.operators.genres import genre_accuracy, predict_genres, split_known, train_genre_model
from playlens.plans import catalogue
from playlens.plans.layers import Layers


def catalogue_rows(spark, rows):
    """Clean catalogue rows from made-up ``(track_id, artist, genre, energy)``."""
    df = spark.createDataFrame(rows, "track_id string, artist string, genre string, energy double")
    kinds = {"year": "int", "tags": "string"}
    return df.withColumns({c: F.lit(None).cast(kinds.get(c, "double")) for c in TRACK_COLUMN_NAMES if c not in df.columns})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_unknown_track_gets_a_known_genre(spark, scale):
    got = catalogue.fill_genres(spark, data_dir(scale)).toPandas()
    m = Layers(spark, data_dir(scale)).m().select("track_id", "genre").toPandas()
    unknown = m["genre"] == "unknown"
    assert sorted(got["track_id"]) == sorted(m["track_id"][unknown])
    assert set(got["predicted_genre"]) <= set(m["genre"][~unknown])
    assert got["confidence"].between(0, 1, inclusive="right").all()


def test_artists_tell_their_genre(spark):
    rng = random.Random(4)
    genres = ["rock", "jazz", "pop"]
    rows = [(f"T{i}", f"artist {i % 60}", genres[i % 3], rng.random()) for i in range(900)]
    m = catalogue_rows(spark, rows)
    learned, held_out = split_known(m)
    model = train_genre_model(learned)
    figures = {r.method: r.accuracy for r in genre_accuracy(predict_genres(model, held_out), learned).collect()}
    assert figures["model"] > 0.95 and figures["most_frequent"] < 0.5
    assert 100 < held_out.count() < 260 and learned.join(held_out, "track_id").isEmpty()


def test_few_known_tracks(spark):
    for i in range(6):  # whichever part the only known track falls into
        m = catalogue_rows(spark, [(f"K{i}", None, "rock", None), ("U", None, "unknown", None)])
        learned, _ = split_known(m)
        row = predict_genres(train_genre_model(learned), m.where("genre = 'unknown'")).first()
        assert (row.track_id, row.predicted_genre, row.confidence) == ("U", "rock", 1.0)
    assert train_genre_model(split_known(catalogue_rows(spark, [("U", "a", "unknown", 0.5)]))[0]) is None
