"""Benchmark phrases against a plain search of every window in every document."""

from __future__ import annotations

import hashlib
import re

import pytest

from compare import data_dir
from playlens.llm import leakage
from playlens.llm.storage import read_documents

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def plain(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        terms = words(text)
        n = min(10, len(terms))
        for i in range(len(terms) - n + 1 if n else 0):
            windows.setdefault(tuple(terms[i:i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in documents:
        terms, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(terms) - n + 1):
                if found := windows.get(tuple(terms[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        names = sorted(str(x) for x in items if x is not None)
        yield doc_id, len(terms), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)


def found(documents, benchmark):
    rows = leakage.leaked_documents(documents, benchmark).drop("n_near_items").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_leaks_of_a_table_equal_a_plain_search(spark, scale):
    documents = read_documents(spark, data_dir(scale))
    benchmark = spark.read.parquet(f"{data_dir(scale)}/benchmark.parquet")
    want = plain([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in benchmark.collect()])
    assert found(documents, benchmark) == sorted(want, key=str)


def test_odd_rows_in_one_and_several_passes(spark, monkeypatch):
    # Texts made up for the test.
    long = " ".join(f"t{i}" for i in range(14))
    items = [(1, long), (1, "a second text of item one"), (2, "short one"), (3, None), (4, "!!"), (None, "no id here"),
             (12, "short one"), (5, "again " * 12)]
    texts = [(1, f"before, {long.upper()}; after"), (2, "a Short-one. no\nid here short one"), (3, None), (4, ""),
             (None, long), (5, "t0 t1 t2 t3 t4 t5 t6 t7 t8 other t9 t10"), (5, "again " * 30), (6, "short"), (7, "one short")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'b' as block")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(plain(texts, items), key=str)
    assert found(documents, benchmark) == want
    monkeypatch.setattr(leakage, "PASS_WORDS", 9)
    assert found(documents, benchmark) == want
    assert found(documents.where("false"), benchmark) == []
    assert not any(r[-1] for r in found(documents, benchmark.where("false")))


def test_words_close_together_are_a_proximity_match(spark):
    # Texts made up for the test: the item's words in another order, near and far apart.
    item = "one two three four five"
    texts = [(1, "five x four x three x two x one"), (2, "five four three two " + "x " * 60 + "one"), (3, item)]
    rows = leakage.leaked_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                    spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in rows} == {1: (0, 1), 2: (0, 0), 3: (1, 1)}
