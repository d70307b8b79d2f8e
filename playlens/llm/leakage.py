"""Benchmark passages in training documents, found through a positional inverted index.

The index has one row for each block of about a million words: every word's
positions in ascending order, and where the block's documents begin. A phrase is
looked up from its rarest word: the positions of that word, less its place in the
phrase, are intersected with those of the next rarest, until none is left or all
words agree. Blocks are independent, so a lookup moves no postings between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import bound_batches, read_documents, settled, stored
from playlens.llm.words import ALPHANUMERIC, split_words, text_runs
from playlens.session import join_path

#: Words of a phrase that count as a leak.
PHRASE_WORDS = 10
#: All words of a phrase within so many words of its rarest one are a proximity match.
NEAR_WORDS = 20
#: Benchmark words sent to the executors at once; larger benchmarks take several passes.
PASS_WORDS = 2_000_000

_INDEX = ("doc_ids array<long>, first array<int>, terms binary, term_first binary, positions binary")
_FOUND = ("block long, place int, doc_id long, n_words long, hits array<struct<item:string,start:int,end:int>>, "
          "near array<string>")


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC)
            order = np.argsort(words.keys, kind="stable").astype(np.int32)
            ordered = words.keys[order]
            new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
            ids = batch.column("doc_id").slice(first, last - first)
            yield pa.RecordBatch.from_arrays([
                pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                pa.array([words.first.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([ordered[new].tobytes()]),
                pa.array([np.append(new, len(order)).astype(np.int32).tobytes()]),
                pa.array([order.tobytes()]),
            ], names=["doc_ids", "first", "terms", "term_first", "positions"])


def positional_index(documents: DataFrame) -> DataFrame:
    """Write the index of ``documents`` (columns ``doc_id`` and ``text``) and return it.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z
    equals a-z. A null text has no words.
    """
    bound_batches(documents.sparkSession)
    index = documents.select("doc_id", "text").mapInArrow(_indexed, _INDEX)
    return stored(index.withColumn("block", F.monotonically_increasing_id()), "positional-index")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each item, as bytes."""
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([
                batch.column("item").slice(first, last - first), pa.array(words.counts, pa.int64()),
                pa.array([words.keys[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]),
            ], names=["item", "n", "terms"])


def _windows(terms: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(terms, min(PHRASE_WORDS, len(terms)))


class _Block:
    """One row of the index."""

    def __init__(self, terms: bytes, term_first: bytes, positions: bytes, first: np.ndarray):
        self.terms = np.frombuffer(terms, np.uint64)
        self.term_first = np.frombuffer(term_first, np.int32)
        self.positions = np.frombuffer(positions, np.int32)
        self.first = first

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.term_first[term]:self.term_first[term + 1]]

    def places(self, at: np.ndarray) -> np.ndarray:
        """Which document of the block each position is in."""
        return np.searchsorted(self.first, at, side="right") - 1

    def known(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows all of whose words occur in the block, and the numbers of their terms."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros((0, windows.shape[1]), np.int64)
        term = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        whole = np.flatnonzero((self.terms[term] == windows).all(axis=1))
        return whole, term[whole]

    def exact(self, phrase: np.ndarray, by_rarity: np.ndarray) -> np.ndarray:
        """Start positions of a phrase."""
        start = self.postings(phrase[by_rarity[0]]) - by_rarity[0]
        for k in by_rarity[1:]:
            if not len(start):
                return start
            there = self.postings(phrase[k])
            at = np.minimum(np.searchsorted(there, start + k), len(there) - 1)
            start = start[there[at] == start + k]
        start = start[start >= 0]
        return start[self.places(start) == self.places(start + len(phrase) - 1)]

    def near(self, phrase: np.ndarray, by_rarity: np.ndarray, reach: int) -> np.ndarray:
        """Positions of the rarest word with all others within ``reach`` words, in the same document."""
        middle = self.postings(phrase[by_rarity[0]])
        for k in by_rarity[1:]:
            if not len(middle):
                break
            place = self.places(middle)
            there = self.postings(phrase[k])
            low = np.maximum(middle - reach, self.first[place])
            at = np.searchsorted(there, low)
            fits = at < len(there)
            fits[fits] = there[at[fits]] <= np.minimum(middle + reach, self.first[place + 1] - 1)[fits]
            middle = middle[fits]
        return middle


def _looked_up(batches: Iterator[pa.RecordBatch], items: list[tuple[str | None, bytes]],
               reach: int) -> Iterator[pa.RecordBatch]:
    """Every document of a block, with the phrases found in it."""
    by_length: dict[int, list] = {}
    for name, terms in items:
        windows = _windows(np.frombuffer(terms, np.uint64))
        by_length.setdefault(windows.shape[1], []).append((windows, name))
    groups = [(np.concatenate([w for w, _ in group]), np.repeat(np.arange(len(group)), [len(w) for w, _ in group]),
               [name for _, name in group]) for group in by_length.values()]
    for batch in batches:
        for row in range(len(batch)):
            ids, first = batch.column("doc_ids")[row].values, batch.column("first")[row].values.to_numpy()
            block = _Block(*(batch.column(k)[row].as_buffer() for k in ("terms", "term_first", "positions")), first)
            hits: list[list[dict]] = [[] for _ in range(len(ids))]
            near: list[set] = [set() for _ in range(len(ids))]
            size = np.diff(block.term_first)
            for windows, owner, names in groups:
                whole, terms = block.known(windows)
                rarity = np.argsort(size[terms], axis=1, kind="stable") if len(terms) else terms
                for window, phrase, order in zip(whole, terms, rarity):
                    name = names[owner[window]]
                    start = block.exact(phrase, order)
                    for place, at in zip(block.places(start).tolist(), start.tolist()):
                        hits[place].append({"item": name, "start": at, "end": at + len(phrase)})
                    for place in set(block.places(block.near(phrase, order, reach)).tolist()):
                        near[place].add(name)
            n = len(ids)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(batch.column("block")[row], n), pa.array(range(n), pa.int32()), ids,
                pa.array(np.diff(first), pa.int64()),
                pa.array(hits, pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([[x for x in found if x is not None] for found in near], pa.list_(pa.string())),
            ], names=["block", "place", "doc_id", "n_words", "hits", "near"])


def find_phrases(index: DataFrame, items: DataFrame, reach: int = NEAR_WORDS) -> DataFrame:
    """Exact phrase and proximity matches of ``items`` (``item_id``, ``text``) in an index.

    A phrase is any ten consecutive words of an item, or all words of a shorter
    one. Returns a row for each indexed document: ``n_words``, ``hits`` (item,
    first word and end of every phrase found, counted within the block) and
    ``near`` (items of which a phrase's words all lie close together). An item
    without an id still marks the words it hits.
    """
    items = (items.select(F.col("item_id").cast("string").alias("item"), "text")
             .mapInArrow(_phrases, "item string, n long, terms binary").where("n > 0"))
    items = stored(items, "phrases")
    total = items.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    passes = max(1, -(-total // PASS_WORDS))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "terms"), F.lit(passes)) == k)
        sent = [(r.item, bytes(r.terms)) for r in part.select("item", "terms").distinct().toLocalIterator()]
        some = index.mapInArrow(partial(_looked_up, items=sent, reach=reach), _FOUND)
        found = some if found is None else found.union(some)
    if passes == 1:
        return found
    return found.groupBy("block", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("near")).alias("near"))


def leaked_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies inside passages of a benchmark.

    ``n_hit`` counts the words inside any phrase found, ``n_items`` the items
    found, ``items_sha256`` digests their ids (sorted as strings, joined by
    commas), ``contaminated`` says whether there is any hit, and ``n_near_items``
    counts the items with a proximity match.
    """
    return settled(lambda: _summed_up(find_phrases(positional_index(documents), benchmark)), "leaks")


def _summed_up(found: DataFrame) -> DataFrame:
    covered = F.aggregate(
        F.array_sort(F.transform("hits", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen["end"], x["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(seen["end"], x["start"]))).alias("n")),
        lambda seen: seen["n"])
    names = F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda x: x["item"]))))
    return (found.withColumns({"n_hit": covered, "items": names})
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.size(F.array_distinct("near")).cast("long").alias("n_near_items")))


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows in which a phrase of ``benchmark`` occurs."""
    keyed = documents.select(F.struct("*").alias("document"), "text", F.xxhash64("doc_id", "text").alias("key"))
    leaked = (leaked_documents(keyed.select(F.col("key").alias("doc_id"), "text"), benchmark)
              .where("contaminated").select(F.col("doc_id").alias("key")))
    return keyed.select("key", "document").join(leaked, "key", "left_anti").select("document.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a folder."""
    benchmark = spark.read.parquet(join_path(data_dir, "benchmark.parquet"))
    return leaked_documents(read_documents(spark, data_dir), benchmark)
