"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from compare import data_dir
from playlens.llm import duplicates
from playlens.llm.components import connected_groups
from playlens.llm.duplicates import near_duplicates
from playlens.llm.storage import read_documents

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force(rows):
    """(doc_id, set size, smallest linked id) of each row, by comparing all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in itertools.combinations(range(len(rows)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
            parent[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted(((d, len(sets[i]), smallest.get(find(i))) for i, (d, _) in enumerate(rows)), key=str)


def found(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id)
                   for r in near_duplicates(df).collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_groups_of_a_table_equal_brute_force(spark, scale):
    documents = read_documents(spark, data_dir(scale))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert found(documents) == brute_force(rows)


def test_made_up_copies_and_odd_rows(spark):
    # Texts made up for the test: a family of edited copies, whose original isn't the smallest id.
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    rows = [(500, " ".join(base))]
    for i in range(120):
        words = list(base)
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "One  TWO"), (905, "one two three"),
             (906, "É two"), (907, "é two"), (908, "same row " * 40), (908, "same row " * 40),
             (909, "other text under a repeated id"), (909, "a text of its own, with the id of another"),
             (None, "no id but six words here"), (910, "no id but six words here"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as set_key", "1 as band")
    assert found(df) == brute_force(rows)


def template_pages(count, family_every):
    """Made-up pages with a common template of 300 words and 100 to 130 words of their own, some with a near copy."""
    rng = random.Random(11)
    template = [f"t{i}" for i in range(300)]
    rows = []
    for i in range(count):
        own = [f"p{i}x{k}" for k in range(rng.randrange(100, 130))]
        rows.append((2 * i, " ".join(template + own)))
        if i % family_every == 0:
            rows.append((2 * i + 1, " ".join(template + own[:-4] + ["changed"])))
    return rows


def test_pages_of_one_template_group_with_their_copies_only(spark):
    rows = template_pages(250, 5)
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


def test_pages_of_one_template_make_few_pairs(spark, monkeypatch):
    verified = []
    check = duplicates._verified

    def counted(pairs, sets):
        verified.append(pairs.count())
        return check(pairs, sets)

    monkeypatch.setattr(duplicates, "_verified", counted)
    monkeypatch.setattr(duplicates, "_MAY_BE_SIMILAR", "true")  # so that no pair is left out of the count
    rows = template_pages(1500, 10)
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("not kept").count() == 150
    assert sum(verified) < 60 * len(rows)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_chains_form_one_group(spark):
    chain = list(range(400))
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(1000, 1001)], "a long, b long").repartition(16)
    assert {(r.node, r.root) for r in connected_groups(links).collect()} == {
        *((x, 0) for x in range(1, 400)), (1001, 1000)}
