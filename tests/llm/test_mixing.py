"""Mixtures: targets against a plain computation, words taken near them, order by moment."""

from __future__ import annotations

import re
from collections import defaultdict

from compare import data_dir
from playlens.llm.mixing import document_mixture, mix_documents
from playlens.llm.storage import read_documents


def targets(sizes):
    """Share one and a half times all words by weights 5, 2, 1; what passes twice a source's size goes to the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    budget, out, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        share = budget / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] >= 2 * sizes[s]}
        if not over:
            return out | {s: share * weight[s] for s in open_}
        for s in over:
            out[s] = 2.0 * sizes[s]
            budget -= out[s]
        open_ -= over
    return out


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_words_taken_from_a_table(spark):
    folder = data_dir("sf0.01")
    documents = {r.doc_id: r for r in read_documents(spark, folder).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in documents.values():
        sizes[r.source] += n_words(r.text)
    want = targets(sizes)
    rows = document_mixture(spark, folder).collect()
    assert len(rows) == len(documents)
    for r in rows:
        source = documents[r.doc_id].source
        assert r.size == n_words(documents[r.doc_id].text) and r.source_size == sizes[source]
        assert abs(r.target - want[source]) < 1e-6 * want[source] and r.taken in (0, r.size, 2 * r.size)
        assert all(0 <= x <= 1 for x in r.moments)
        taken[source] += r.taken
    longest = max(r.size for r in rows)
    assert all(abs(taken[s] - want[s]) <= longest for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, document_mixture(spark, folder).collect()))


def test_positions_follow_the_order_of_training(spark):
    rows = document_mixture(spark, data_dir("sf0.01")).collect()
    readings = sorted((p, m) for r in rows for p, m in zip(r.positions, r.moments, strict=True))
    assert [p for p, _ in readings] == list(range(len(readings)))
    assert [m for _, m in readings] == sorted(m for _, m in readings)
    assert any(not r.positions for r in rows)


def test_rising_sources_come_later(spark):
    # Three made-up sources of equal size; the first one's weight falls, the last one's rises.
    rows = [(i, "a b c d", "abc"[i % 3]) for i in range(3000)]
    mixed = [r.source for r in mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    half = len(mixed) // 2
    assert mixed[:half].count("a") > mixed[half:].count("a") and mixed[:half].count("c") < mixed[half:].count("c")
    assert abs(len(mixed) - 4500) <= 3


def test_odd_rows(spark):
    # Made up for the test: null and repeated rows, texts without words, clashing names.
    rows = [(1, None, "a"), (2, "", None), (3, "x y", None), (3, "x y", None), (None, "z", "b"), (4, " ", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "9 as row", "8 as moment", "7 as size")
    mixed = mix_documents(df)
    assert mixed.columns == df.columns and {r.text for r in mixed.collect()} >= {"x y"}
    assert mix_documents(df.where("false")).collect() == []
    assert mix_documents(df.where("doc_id = 4")).count() == 0
