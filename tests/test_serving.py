"""Dashboard refresh, recommendations of unplayed tracks, and the choice of model settings."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from compare import data_dir
from playlens.plans import dashboard, recommender
from playlens.plans.layers import Layers


def test_explorer_page_and_data_sets(spark):
    folder = data_dir("sf0.01")
    page = dashboard.dashboard_job(spark, folder)
    rows, root = page.collect(), os.path.dirname(os.path.dirname(page.inputFiles()[0].removeprefix("file://")))
    want = sorted((r for r in Layers(spark, folder).ms().collect() if r.year > 0), key=lambda r: (-r.total_plays, r.track_id))
    assert [r.position for r in rows] == list(range(1, 101)) and {r.matches for r in rows} == {len(want)}
    assert [(r.title, r.total_plays) for r in rows] == [(r.title, r.total_plays) for r in want[:100]]
    preview = spark.read.parquet(os.path.join(root, "genre_chart_preview")).collect()
    assert len(preview) == 20 and all(r.genre_rank <= 5 for r in preview)
    assert spark.read.parquet(os.path.join(root, "genre_bars")).count() <= 15
    assert spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(
        os.path.join(os.path.dirname(root), "exports", "explorer_csv")).count() == len(want)


def test_recommendations_are_the_best_unplayed_tracks(spark):
    folder = data_dir("sf0.001")
    rows = recommender.listener_recommendations(spark, folder).collect()
    run = recommender._run_for(spark, folder)
    items = {r.id: np.array(r.features) for r in run.model.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in run.model.userFactors.collect()}
    user_ids = {r.user_idx: r.user_id for r in run.users.collect()}
    track_ids = {r.track_idx: r.track_id for r in run.tracks.collect()}
    played, found = defaultdict(set), defaultdict(list)
    for r in Layers(spark, folder).l().collect():
        played[r.user_id].add(r.track_id)
    for r in sorted(rows, key=lambda r: r.position):
        found[r.user_id].append(r)
    assert set(found) == {user_ids[u] for u in users}
    for u, factors in users.items():
        own = found[user_ids[u]]
        best = sorted((float(factors @ f) for i, f in items.items() if track_ids[i] not in played[user_ids[u]]), reverse=True)
        assert [r.position for r in own] == list(range(1, min(10, len(best)) + 1))
        assert not {r.track_id for r in own} & played[user_ids[u]]
        assert np.allclose([r.score for r in own], best[:10], rtol=1e-4, atol=1e-4)


def test_four_settings_and_one_best(spark):
    rows = recommender.tune_recommender(spark, data_dir("sf0.001")).collect()
    assert [(r["rank"], r.reg_param) for r in rows] == [(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]
    assert [r.rmse for r in rows if r.best] == [min(r.rmse for r in rows)] and min(r.rmse for r in rows) >= 0
