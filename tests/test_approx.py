"""Approximate per-track figures stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from playlens.plans import dashboard
from playlens.plans.layers import Layers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listener_estimates_within_bounds(spark, scale):
    folder = data_dir(scale)
    est = {r.track_id: r for r in dashboard.approx_unique_listeners(spark, folder).collect()}
    exact = {r.track_id: r for r in Layers(spark, folder).ms().collect()}
    assert set(est) == set(exact)
    for tid, row in exact.items():
        got = est[tid]
        assert got.total_plays == row.total_plays
        if row.unique_listeners == 0:
            assert got.approx_listeners == 0
        elif row.unique_listeners >= 100:
            assert abs(got.approx_listeners - row.unique_listeners) <= 0.05 * row.unique_listeners
        else:
            assert abs(got.approx_listeners - row.unique_listeners) <= 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    folder = data_dir(scale)
    l = Layers(spark, folder).l()
    sums = {r.track_id: r.plays for r in
            l.groupBy("track_id").agg(F.sum("total_playcount").alias("plays")).collect()}
    total = sum(sums.values())
    got = {r.track_id: r.est_plays for r in dashboard.approx_top_tracks(spark, folder).collect()}
    for tid, plays in sums.items():
        if plays >= 0.01 * total:
            assert tid in got
        if plays < 0.005 * total:
            assert tid not in got
    for tid, est in got.items():
        assert abs(est - sums[tid]) <= 0.001 * total
