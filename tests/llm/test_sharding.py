"""Shards: the largest is as small as possible, equal texts stay together, slots have no gaps."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import pytest

from compare import data_dir
from playlens.llm import sharding
from playlens.llm.storage import read_documents


def smallest_capacity(sizes, shards):
    """By trying all cuts, from the last group on."""
    upto = [0]
    for size in sizes:
        upto.append(upto[-1] + size)
    best = [0] + [upto[-1] + 1] * len(sizes)
    for _ in range(shards):
        best = [min([max(best[i], upto[j] - upto[i]) for i in range(j)] + [best[j]]) for j in range(len(upto))]
    return best[-1]


@pytest.mark.parametrize("seed", range(4))
def test_no_cut_makes_the_largest_shard_smaller(spark, seed, monkeypatch):
    monkeypatch.setattr(sharding, "PIECES", 8)  # so that the search has to look closer several times
    rng = random.Random(seed)
    keys = sorted(rng.getrandbits(64) - (1 << 63) for _ in range(60))
    sizes = [rng.choice([1, 5, rng.randrange(1, 2000)]) for _ in keys]
    cuts = sharding.balanced_cuts(spark.createDataFrame(list(zip(keys, sizes)), "key long, size long"), 5)
    shards = defaultdict(int)
    for key, size in zip(keys, sizes):
        shards[sum(key > cut for cut in cuts)] += size
    assert max(shards.values()) == smallest_capacity(sizes, 5)


def check(rows, texts, shards=8):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in texts)
    slots, of_text, sizes = defaultdict(list), {}, defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert of_text.setdefault(r.text_crc32, r.shard) == r.shard
        sizes[r.shard] += r.size
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(shards))
    return sizes


def test_documents_of_a_table(spark):
    folder = data_dir("sf0.01")
    texts = [(r.doc_id, r.text) for r in read_documents(spark, folder).select("doc_id", "text").collect()]
    sizes = check(sharding.document_shards(spark, folder).collect(), texts)
    assert len(sizes) == 8 and max(sizes.values()) < 1.2 * min(sizes.values())


def test_odd_rows(spark):
    # Texts made up for the test: one group holds a third of all rows.
    texts = [(i, "a copy") for i in range(60)] + [(i, f"text {i}") for i in range(60, 180)] + [(500, None), (501, ""), (501, "")]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as shard", "2 as size", "3 as key")
    check(sharding.shard_documents(df).collect(), texts)
    assert sharding.shard_documents(df.where("false")).collect() == []
    assert len(sharding.shard_documents(df.where("doc_id = 3")).collect()) == 1
