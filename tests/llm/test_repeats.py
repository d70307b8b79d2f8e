"""Repeated passages against a count of every window, on random text with planted repeats."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from compare import data_dir
from playlens.llm.repeats import document_repeats, maximal_repeats, remove_repeats, repeat_groups

DOCUMENTS = "doc_id long, text string, repeat int, spans string"


def expected(texts: list[str | None], least: int) -> list[tuple[int, int, int, bytes]]:
    """Bytes, removed bytes, removed runs and kept bytes of each text."""
    raw = [(text or "").encode() for text in texts]
    seen = Counter(hash(data[i:i + least]) for data in raw for i in range(len(data) - least + 1))
    found = []
    for data in raw:
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - least + 1):
            if seen[hash(data[i:i + least])] > 1:
                gone[i:i + least] = True
        kept = bytes(np.frombuffer(data, dtype=np.uint8)[~gone[:-1]])
        found.append((len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), kept))
    return found


def planted(seed: int) -> list[str | None]:
    """Made-up texts that share passages, with copies, edited copies, loops and odd rows."""
    rng = np.random.default_rng(seed)
    def words(n):
        return " ".join("".join(rng.choice(list("abcdeé\\n"), rng.integers(2, 9))) for _ in range(n))
    shared = [words(n) for n in (4, 12, 30, 90)]
    texts = [words(rng.integers(1, 40)) + rng.choice(shared) + words(rng.integers(0, 40)) for _ in range(40)]
    base = words(120)
    for _ in range(40):  # copies with an edit each
        at = int(rng.integers(0, len(base)))
        texts.append(base[:at] + "#" + base[at + 1:])
    return texts + [texts[0], texts[0], "x" * 500, "ab" * 300, shared[3] * 3, None, "", " ", "é" * 99, shared[0]]


@pytest.mark.parametrize("least, most", [(40, 4096), (40, 3), (100, 4096), (7, 4096)])
def test_equals_a_count_of_all_windows(spark, least, most):
    texts = planted(least)
    rows = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
           for r in remove_repeats(rows, least, most).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, least)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    documents = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()
    want = [(d.doc_id, *x[:3], sha256(x[3]).hexdigest()) for d, x in
            zip(documents, expected([d.text for d in documents], 200))]
    got = document_repeats(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_long_text_and_repeated_rows(spark):
    long = "".join(np.random.default_rng(5).choice(list("abcdefgh "), 5 << 20))
    rows = [(1, long, 1, ""), (2, long[3 << 20:][:1000], 1, ""),
            (None, "seldom " * 40, 1, ""), (None, "seldom " * 40, 1, "")]
    got = remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()
    spans = {r.doc_id: [tuple(s) for s in r.removed] for r in got}
    assert len(got) == 4 and spans == {1: [(3 << 20, (3 << 20) + 1000)], 2: [(0, 1000)], None: [(0, 280)]}
    assert remove_repeats(spark.createDataFrame([], DOCUMENTS)).isEmpty()


def test_groups_hold_all_occurrences():
    """Maximal repeats of a text, found by extending every repeated string as far as it goes."""
    text = b"abcabxabcdabcabcdabxab" * 2 + b"zzzzzz"
    places = defaultdict(list)
    for n in range(3, len(text) + 1):
        for i in range(len(text) - n + 1):
            places[text[i:i + n]].append(i)
    want = set()
    for string, at in places.items():
        before = {text[i - 1] if i else None for i in at}
        after = {text[i + len(string)] if i + len(string) < len(text) else None for i in at}
        if len(at) > 1 and (len(before) > 1) and (len(after) > 1):
            want.add((string, tuple(at)))
    data = np.frombuffer(text, dtype=np.uint8)
    groups = maximal_repeats(data, np.array([0, len(text)]), np.array([1]), 3)
    got = {(text[groups.start[a]:groups.start[a] + n], tuple(sorted(groups.start[a:b + 1].tolist())))
           for a, b, n in zip(groups.first, groups.last, groups.length)}
    assert got == want


def test_occurrences_in_documents(spark):
    passage = "a passage that several documents have, word for word"
    rows = [(i, f"{i * 7} {passage} {i * 11}", 0, "") for i in range(5)] + [(9, passage, 0, "")]
    found = repeat_groups(spark.createDataFrame(rows, DOCUMENTS), least=30).collect()
    texts = {row[0]: row[1].encode() for row in rows}
    groups = defaultdict(set)
    for r in found:
        groups[r.repeat].add((r.doc_id, texts[r.doc_id][r.start:r.start + r.length]))
    assert all(len({text for _, text in members}) == 1 for members in groups.values())
    assert any({doc for doc, _ in members} == set(texts) for members in groups.values())
