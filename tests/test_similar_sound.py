"""Tracks that sound alike, against brute force."""

from __future__ import annotations

import math
import random
import tempfile

import pytest

from compare import data_dir
from playlens.operators import similar_sound
from playlens.operators.similar_sound import FEATURES, similar_sounding_tracks
from playlens.plans import catalogue
from playlens.plans.layers import Layers

COLUMNS = "track_id string, " + ", ".join(f"{f} double" for f in FEATURES)


def brute_force(rows, k=10):
    known = [(r[0], r[1:]) for r in rows if all(x is not None and math.isfinite(x) for x in r[1:])]
    out = []
    for track, a in known:
        near = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))), other) for other, b in known if other != track)
        out += [(track, i + 1, other, distance) for i, (distance, other) in enumerate(near[:k])]
    return sorted(out)


def test_catalogue_equals_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in Layers(spark, folder).m().select("track_id", *FEATURES).collect()]
    found = catalogue.similar_sounding_tracks(spark, folder)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


@pytest.mark.parametrize("k", [1, 4])
def test_ties_equal_features_and_odd_values(spark, scratch_dir, monkeypatch, k):
    # Small cells and groups of visitors, so that few made-up tracks need several of each.
    monkeypatch.setattr(similar_sound, "CELL", 6)
    monkeypatch.setattr(similar_sound, "VISITS", 20)
    rng = random.Random(2)
    rows = [(f"T{rng.random()}", *[rng.choice([0.0, 0.5, 1.0]) if i < 3 else 0.25 for i in range(7)]) for _ in range(90)]
    rows += [(f"S{i}", *[0.75] * 7) for i in range(60)]
    rows += [("é", *[-3.0] * 7), ("far", *[40.0] * 7), ("zero", -0.0, *[0.0] * 6), ("Zero", *[0.0] * 7),
             ("none", None, *[0.5] * 6), ("nan", math.nan, *[0.5] * 6), ("inf", *[0.5] * 6, -math.inf)]
    found = similar_sounding_tracks(spark.createDataFrame(rows, COLUMNS), tempfile.mkdtemp(dir=scratch_dir), k)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, k)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_tracks(spark, scratch_dir, count):
    rows = [(f"T{i}", *[i / 4] * 7) for i in range(count)]
    found = similar_sounding_tracks(spark.createDataFrame(rows, COLUMNS), tempfile.mkdtemp(dir=scratch_dir))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
