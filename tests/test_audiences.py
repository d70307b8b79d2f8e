"""Similar artists, new listeners' recommendations and ranking figures against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from compare import assert_same_rows, data_dir, duckdb_result
from playlens.operators import recommender as rec
from playlens.operators.exploration_sql import SIMILAR_ARTISTS
from playlens.operators.fold_in import fold_in, nonnegative_solutions
from playlens.operators.similar_artists import BLOCK, _matches, similar_artists
from playlens.plans import analysis, recommender


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_artists_match_the_reference_sql(spark, scale):
    assert_same_rows(analysis.similar_artists(spark, data_dir(scale)).toPandas(),
                     duckdb_result(data_dir(scale), SIMILAR_ARTISTS))


def test_a_very_active_listener_counts_with_all_artists(spark):
    artists = [(i, f"artist {i:04}") for i in range(700)]
    rows = [("everything", i) for i in range(700)] + [("some", i) for i in range(0, 700, 7)] + [("one", 3), ("two", 3), ("two", 4)]
    got = similar_artists(spark.createDataFrame(rows, "user_id string, artist_id int"),
                          spark.createDataFrame(artists, "artist_id int, artist string"), k=700).collect()
    fans = defaultdict(set)
    for user, artist in rows:
        fans[f"artist {artist:04}"].add(user)
    assert len(got) == 700 * 699
    assert all(r.common_listeners == len(fans[r.artist] & fans[r.similar_artist]) for r in got)
    assert all(r.similarity == r.common_listeners / len(fans[r.artist] | fans[r.similar_artist]) for r in got)


def test_only_the_best_matches_leave_a_pair_of_blocks(spark):
    """Three blocks of artists: equal to all pairs, though hardly any pair leaves the task that counts it."""
    rng, n = np.random.default_rng(5), 2 * BLOCK + 300
    played = rng.random((60, n)) < np.append(rng.random(58) * 0.02, [0.6, 1])[:, None]
    users, artists = np.nonzero(played)
    got = similar_artists(spark.createDataFrame(list(zip(map(str, users), artists.tolist())), "user_id string, artist_id int"),
                          spark.createDataFrame([(i, f"{n - i:05}") for i in range(n)], "artist_id int, artist string")).toPandas()
    played = played[:, ::-1].astype(np.float32)  # by name
    common, fans = played.T @ played, played.sum(axis=0)
    got = got.sort_values(["artist", "position"])
    assert len(got) == 10 * n
    mine = got["similar_artist"].astype(int).to_numpy().reshape(n, 10) - 1
    for i in range(0, n, 37):
        share = common[i].astype(float) / (fans[i] + fans - common[i])
        share[i] = -1
        assert (np.argsort(-share, kind="stable")[:10] == mine[i]).all()

    lists = pa.array([list(range(BLOCK))], pa.list_(pa.int16()))
    rows = pa.RecordBatch.from_pydict({"low_block": [0], "high_block": [1], "low": lists, "high": lists})
    assert sum(len(x) for x in _matches([rows], np.ones(2 * BLOCK, np.int64), 10)) == 2 * 10 * BLOCK


def test_solutions_are_optimal():
    rng = np.random.default_rng(2)
    v, r = rng.gamma(1, size=(300, 40, 10)), rng.integers(1, 50, size=(300, 40))
    squares, products = np.einsum("nri,nrj->nij", v, v) + 4 * np.eye(10), np.einsum("nri,nr->ni", v, r)
    x = nonnegative_solutions(squares, products)
    slope = np.einsum("nij,nj->ni", squares, x) - products
    assert (x >= 0).all() and (slope > -1e-4).all() and (np.abs(slope[x > 0]) < 1e-4).all() and (x == 0).any()


def test_similar_tracks_need_few_exchanges(monkeypatch):
    """Listeners whose tracks have nearly the same factors are solved exactly, in a few steps for all of them."""
    rng, steps, solve = np.random.default_rng(3), [], np.linalg.solve
    monkeypatch.setattr(np.linalg, "solve", lambda *x: steps.append(1) or solve(*x))
    v = 20 * (rng.gamma(1, size=(2000, 8, 1)) + 0.03 * rng.random((2000, 8, 10)))
    r = rng.integers(1, 50, size=(2000, 8))
    squares, products = np.einsum("nri,nrj->nij", v, v) + 0.8 * np.eye(10), np.einsum("nri,nr->ni", v, r)
    x = nonnegative_solutions(squares, products)
    slope = (np.einsum("nij,nj->ni", squares, x) - products) / np.abs(products).max(axis=1, keepdims=True)
    assert (x >= 0).all() and (slope > -1e-8).all() and (np.abs(slope[x > 0]) < 1e-8).all()
    assert 0 < len(steps) < 100


def test_known_listeners_get_nearly_their_own_factors(spark):
    """Folding trained listeners in again gives the factors that the fit's next sweep would."""
    run = recommender._run_for(spark, data_dir("sf0.01"))
    again = {r.id: r.features for r in fold_in(run.train, run.model.itemFactors).collect()}
    items = {r.id: np.array(r.features) for r in run.model.itemFactors.collect()}
    own = {r.id: np.array(r.features) for r in run.model.userFactors.collect()}
    rows = defaultdict(list)
    for r in run.train.collect():
        rows[r.user].append((items[r.item], r.rating))

    def error(user, x):
        return sum((rating - x @ v) ** 2 for v, rating in rows[user]) + 0.1 * len(rows[user]) * (x @ x)

    assert again.keys() == own.keys()
    assert all(error(user, np.array(again[user])) <= error(user, own[user]) * (1 + 1e-5) + 1e-3 for user in own)


def test_new_listeners_get_unplayed_tracks(spark):
    folder = data_dir("sf0.01")
    run = recommender._run_for(spark, folder)
    got = recommender.new_listener_recommendations(spark, folder).toPandas()
    known = {r.user_id for r in recommender.listener_recommendations(spark, folder).collect()}
    played = {(r.user_id, r.track_id) for r in run.layers.l().collect()}
    assert len(got) and not known & set(got["user_id"])
    assert not played & set(zip(got["user_id"], got["track_id"]))
    assert (got.groupby("user_id")["position"].max() == got.groupby("user_id").size()).all()
    assert (got.sort_values(["user_id", "position"]).groupby("user_id")["score"].diff().dropna() <= 0).all()


def test_ranking_figures(spark):
    run = recommender._run_for(spark, data_dir("sf0.01"))
    got = {r.method: r for r in recommender.ranking_evaluation(spark, data_dir("sf0.01")).collect()}
    train, test = run.train.toPandas(), run.test.toPandas()
    users = {r.id: np.array(r.features, dtype=np.float32) for r in run.model.userFactors.collect()}
    ids, vectors = zip(*((r.id, r.features) for r in run.model.itemFactors.collect()))
    ids, vectors = np.array(ids), np.array(vectors, dtype=np.float32)
    count = train.groupby("item").size()
    popular = sorted(ids.tolist(), key=lambda i: (-count.get(i, 0), i))
    seen = train.groupby("user")["item"].agg(set)
    judged = test[test["user"].isin(users) & test["item"].isin(set(ids.tolist()))].groupby("user")["item"].agg(set)
    for method in ("model", "popular"):
        hits, items = [], set()
        for user, relevant in judged.items():
            ranked = popular if method == "popular" else ids[np.argsort(-(vectors @ users[user]), kind="stable")].tolist()
            chosen = [i for i in ranked if i not in seen[user]][:10]
            items |= set(chosen)
            hits.append((len(relevant & set(chosen)), len(relevant)))
        hit, wanted = np.array(hits).T
        want = [(hit / 10).mean(), (hit / wanted).mean(), (hit > 0).mean(), len(items) / len(ids)]
        r = got[method]
        assert r.users == len(judged) and np.allclose([r.precision, r.recall, r.hit_rate, r.coverage], want, atol=2e-3)
