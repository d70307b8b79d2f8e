"""Document scores: the base against a plain count, the model against the base on unseen texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from compare import data_dir
from playlens.llm import recurrent
from playlens.llm.likelihood import WordModel, _as_symbols, _trained, document_likelihoods, score_documents
from playlens.llm.storage import read_documents

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD)) + [None]


def check(rows, texts, held_out):
    counts = Counter(t for i, text in texts if i not in held_out for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i, len(t := tokens(text)), sum(x in counts for x in t),
                   sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in t)) for i, text in texts)
    for r, (doc_id, n, known, base) in zip(sorted(rows, key=lambda r: (r.doc_id, r.n_tokens)), want, strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (doc_id, n, known, total)
        assert r.held_out == (doc_id in held_out)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9) and r.score < 0


def test_scores_of_a_table(spark):
    folder = data_dir("sf0.01")
    texts = [(r.doc_id, r.text) for r in read_documents(spark, folder).select("doc_id", "text").collect()]
    held_out = {i for i, _ in texts if crc32(str(i).encode()) % 7 == 2}
    rows = document_likelihoods(spark, folder).collect()
    check(rows, texts, held_out)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.96 * sum(r.base_score for r in unseen)
    assert sum(r.score > r.base_score for r in unseen) > 0.9 * len(unseen)


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = [(1, None), (2, ""), (3, "a B a"), (3, "a B a"), (4, "unseen words"), (5, "x " * 40_000)]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as row", "2 as n", "3 as word")
    check(score_documents(df, F.col("doc_id") == 4).collect(), texts, {4})
    check(score_documents(df, F.lit(True)).where("doc_id > 9").collect(), [], set())
    assert score_documents(df.where("false"), F.lit(False)).collect() == []


def test_scores_carry_the_state_through_a_whole_text():
    rng = np.random.default_rng(0)
    symbols = recurrent.VOCABULARY + recurrent.OPEN_CLASSES
    model = recurrent.Recurrent.from_counts(rng.integers(1, 90, symbols).astype(float))
    size = rng.integers(1, 300, 200)
    first = np.concatenate([[0], np.cumsum(size)])
    text = rng.integers(0, symbols, first[-1])
    scores = model.score(text, first, lanes=16)
    for i in range(0, 200, 23):
        h, before, total = np.zeros((1, recurrent.HIDDEN), np.float32), symbols, 0.0
        for symbol in text[first[i]:first[i + 1]]:
            h = model.step(np.array([before]), h)[0]
            total += float(model.log_probability(h, np.array([symbol]))[0][0])
            before = symbol
        assert math.isclose(total, scores[i], rel_tol=1e-5)


def test_training_takes_every_word_and_carries_the_state(monkeypatch):
    # Texts made up for the test.
    texts = [" ".join(f"w{i}{chr(97 + k * i % 23)}" for i in range(size)) for k, size in enumerate([0, 1, 23, 24, 700, 90, 2500])]
    none = np.zeros(0, dtype=np.uint64)
    words = WordModel(none, none, none, 0, 0, np.ones(recurrent.OPEN_CLASSES))
    encoded = list(_as_symbols([pa.RecordBatch.from_pydict({"text": texts})], words))
    seen, states = [], [np.zeros((1, recurrent.HIDDEN), np.float32)]
    slopes = recurrent.Recurrent.slopes

    def watched(self, given, target, h):
        for symbol, state in zip(given[0], h):
            known = states[0] if symbol == recurrent.VOCABULARY + recurrent.OPEN_CLASSES else states[-1]
            assert (known == state).all(axis=1).any()
        seen.extend(target[target >= 0].tolist())
        out, last = slopes(self, given, target, h)
        states.append(last.copy())
        return out, last

    monkeypatch.setattr(recurrent.Recurrent, "slopes", watched)
    model = recurrent.Recurrent.from_counts(np.ones(recurrent.VOCABULARY + recurrent.OPEN_CLASSES))
    (weights,) = _trained(encoded, model)
    want = np.frombuffer(b"".join(x for batch in encoded for x in batch.column("symbols").to_pylist()), np.int16)
    assert len(want) == sum(len(tokens(text)) for text in texts) == weights.column("n")[0].as_py()
    assert Counter(seen) == Counter(want.tolist())


def test_probabilities_sum_to_one_and_slopes_fit():
    rng = np.random.default_rng(1)
    symbols = recurrent.VOCABULARY + recurrent.OPEN_CLASSES
    model = recurrent.Recurrent(*(x.astype(np.float64) for x in recurrent.Recurrent.from_counts(np.ones(symbols)).arrays()))
    state = rng.normal(size=(1, recurrent.HIDDEN)).repeat(symbols, axis=0)
    assert math.isclose(np.exp(model.log_probability(state, np.arange(symbols))[0]).sum(), 1, rel_tol=1e-4)
    given, target = rng.integers(0, symbols, (2, 6, 5))
    target[4:, 2] = -1
    start = np.zeros((5, recurrent.HIDDEN))

    def loss():
        h, states = start, []
        for symbol in given:
            h = model.step(symbol, h)[0]
            states.append(h)
        real = target >= 0
        return -model.log_probability(np.stack(states)[real], target[real])[0].mean()

    for weights, slope in zip(model.arrays(), model.slopes(given, target, start)[0]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, sides = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = old + step
            sides.append(loss())
        weights[at] = old
        assert math.isclose((sides[0] - sides[1]) / 0.02, slope[at], rel_tol=0.01)


def test_a_window_at_once_gives_the_states_of_single_steps():
    rng = np.random.default_rng(4)
    model = recurrent.Recurrent.from_counts(np.ones(recurrent.VOCABULARY + recurrent.OPEN_CLASSES))
    given = rng.integers(0, recurrent.VOCABULARY, (9, 5))
    going_on = rng.integers(0, 2, given.shape).astype(np.float32)
    start = h = rng.normal(size=(5, recurrent.HIDDEN)).astype(np.float32)
    states = model.run(given, start, going_on)[0]
    for symbol, on, state in zip(given, going_on, states):
        h = model.step(symbol, h * on[:, None])[0]
        assert np.allclose(state.T, h, atol=1e-6)
