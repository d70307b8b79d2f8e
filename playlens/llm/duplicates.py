"""Near-duplicate documents: SuperMinHash candidates, exact verification, connected groups.

1. Each text becomes its set of distinct word shingles, and a signature whose
   bands put similar sets into common buckets.
2. Equal sets form one class, so thousands of copies count as one from here on.
3. In each bucket all classes are compared with its most central one. Those
   that are still apart afterwards are compared with those that share one of
   their rare shingles, unless a bound shows that they differ too much.
   A pair counts as linked only if the full sets are similar enough.
4. Links are joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.components import connected_groups
from playlens.llm.signatures import bands, shingle_sets, signatures
from playlens.llm.storage import bound_batches, read_documents, settled, stored
from playlens.llm.words import mixed, split_words, text_runs

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: With these, sets of similarity 0.75 miss each other in all bands once in 20,000 pairs.
BANDS, BAND_ROWS = 52, 6
#: Words of a set's parity: bit ``i`` tells whether it has an odd number of shingles that hash to ``i``.
PARITY_WORDS = 16
#: Sets differ in at least as many shingles as their parities in bits, so no similar pair fails this.
_MAY_BE_SIMILAR = "{} <= {} * (n_shingles + size)".format(
    " + ".join(f"bit_count(parity[{i}] ^ marks[{i}])" for i in range(PARITY_WORDS)),
    (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT) + 1e-9)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and band keys of each text's shingle set."""
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            n = last - first
            owner, hashes = shingle_sets(split_words(data, offsets), SHINGLE_WORDS)
            size = np.bincount(owner, minlength=n)
            key = np.zeros(n, dtype=np.uint64)
            np.add.at(key, owner, mixed(hashes + np.uint64(0x2545F491)))
            key = mixed(key + size.astype(np.uint64))
            keys = bands(signatures(owner, hashes, n, BANDS * BAND_ROWS), BAND_ROWS)
            bit = np.bincount(owner * 64 * PARITY_WORDS + (hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64),
                              minlength=n * 64 * PARITY_WORDS) % 2
            parity = np.packbits(bit.astype(np.uint8)).view(np.int64)
            empty = size == 0
            some = np.repeat(~empty, BANDS)
            at = np.concatenate([[0], np.cumsum(np.where(empty, 0, BANDS))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, n), batch.column("text_key").slice(first, n),
                pa.array(size, pa.int64()), pa.array(key.view(np.int64), mask=empty),
                pa.ListArray.from_arrays(pa.array(at), pa.array(keys.reshape(-1)[some].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(parity) + 1, PARITY_WORDS, dtype=np.int32)),
                                         pa.array(parity)),
            ], names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "parity"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each text, as bytes."""
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            owner, hashes = shingle_sets(split_words(data, offsets), SHINGLE_WORDS)
            at = np.searchsorted(owner, np.arange(last - first + 1)) * 8
            sets = pa.Array.from_buffers(pa.large_binary(), last - first,
                                         [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key").slice(first, last - first), sets.cast(pa.binary())],
                names=["set_key", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets have enough in common."""
    for batch in batches:
        left, right = batch.column("left_set"), batch.column("right_set")
        linked = np.zeros(len(batch), dtype=bool)
        for i in range(len(batch)):
            a = np.frombuffer(left[i].as_buffer(), dtype=np.uint64)
            b = np.frombuffer(right[i].as_buffer(), dtype=np.uint64)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked[i] = 100 * shared >= SIMILAR_PERCENT * (len(both) - shared)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right_set"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_alike, "a long, b long")


def _similar_classes(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """``(node, root)`` of classes that are linked, directly or by others."""
    keys = classes.select("set_key", F.explode("bands").alias("band"))
    shared = stored(keys.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1"),
                    "shared-bands")
    buckets = stored(keys.join(shared, "band")
                     .join(classes.select("set_key", "n_shingles", "parity"), "set_key"), "buckets")

    central = buckets.groupBy("set_key").agg(F.sum("members").alias("weight"))
    wanted = (classes.select("set_key", F.col("doc_id"), "text_key")
              .join(central.select("set_key"), "set_key", "left_semi"))
    texts = (documents.join(wanted.withColumnsRenamed({"doc_id": "id"}),
                            (documents["text_key"] == wanted["text_key"])
                            & documents["doc_id"].eqNullSafe(F.col("id")))
             .groupBy("set_key").agg(F.first("text").alias("text")))
    sets = stored(texts.mapInArrow(_shingled, "set_key long, shingles binary"), "shingle-sets")

    centre = (buckets.join(central, "set_key").groupBy("band")
              .agg(F.max(F.struct("weight", "set_key", "n_shingles", "parity")).alias("centre")))
    to_centre = (buckets.join(stored(centre, "centres"), "band")
                 .select(F.col("set_key").alias("a"), F.col("centre.set_key").alias("b"),
                         "n_shingles", "parity", F.col("centre.n_shingles").alias("size"),
                         F.col("centre.parity").alias("marks"))
                 .where("a <> b").where(_MAY_BE_SIMILAR)
                 .select("a", "b").distinct())
    links = stored(_verified(to_centre, sets), "links")

    groups = connected_groups(links)
    more = stored(_verified(_missed_pairs(buckets, groups, sets), sets), "links")
    return groups if more.isEmpty() else connected_groups(groups.union(more))


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        sets = batch.column("shingles").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("set_key").to_numpy(), [len(s) // 8 for s in sets])),
             pa.array(np.frombuffer(b"".join(sets), dtype=np.int64))], names=["set_key", "shingle"])


def _missed_pairs(buckets: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes in different groups that may yet be similar, among those that share a bucket with such.

    A bucket can hold a million pages of one template, so its members aren't
    compared with each other. With the shingles of every set in one order, from
    rare to frequent, two similar sets share one near the start of both: the
    first that they share has all others behind it. Only sets with such a
    shingle in common make a pair, which a frequent one hardly ever is.
    """
    placed = (buckets.join(groups, buckets["set_key"] == groups["node"], "left")
              .select("band", "set_key", "n_shingles", "parity", F.coalesce("root", "set_key").alias("part")))
    bands_apart = (placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                   .where("low <> high").select("band"))
    apart = stored(placed.join(bands_apart, "band", "left_semi").drop("band").dropDuplicates(["set_key"]), "apart")

    shingles = (sets.join(apart.select("set_key"), "set_key", "left_semi")
                .mapInArrow(_single_shingles, "set_key long, shingle long"))
    owners = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    # ``left`` counts the shingles from this one to the end of the order.
    place = F.row_number().over(Window.partitionBy("set_key").orderBy(F.desc("owners"), F.desc("shingle")))
    starts = stored(
        shingles.join(owners, "shingle").select("set_key", "shingle", place.alias("left"))
        .join(apart.drop("parity"), "set_key")
        .where(f"100 * left >= {SIMILAR_PERCENT} * n_shingles"), "rare-shingles")
    smaller = (starts.where(f"{100 + SIMILAR_PERCENT} * left >= {2 * SIMILAR_PERCENT} * n_shingles")
               .toDF("b", "shingle", "other_left", "size", "other"))
    pairs = (starts.withColumnRenamed("set_key", "a").join(smaller, "shingle")
             .where("part <> other and (size < n_shingles or size = n_shingles and a < b)")
             .where(f"{100 + SIMILAR_PERCENT} * least(left, other_left) >= {SIMILAR_PERCENT} * (n_shingles + size)")
             .select("a", "b").distinct())
    return (pairs.join(apart.select(F.col("set_key").alias("a"), "n_shingles", "parity"), "a")
            .join(apart.select(F.col("set_key").alias("b"), F.col("n_shingles").alias("size"),
                               F.col("parity").alias("marks")), "b")
            .where(_MAY_BE_SIMILAR).select("a", "b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of 0.75 or more.

    Words end at white space and A-Z equals a-z. A text with fewer than five
    words has them all as its only shingle; one without words, or null, is
    linked with nothing. Returns for each row ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its group), ``kept`` (whether it has
    that id), ``text_key``, a hash of the text, and ``stays``, which marks one text
    of each group. Rows that repeat an id each
    count with their own text; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    return settled(lambda: _grouped(documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))),
                   "near-duplicates")


def _grouped(documents: DataFrame) -> DataFrame:
    described = stored(documents.mapInArrow(
        _described, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, parity array<long>"),
        "signatures")
    classes = stored(
        described.where("set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first"),
             F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
             F.first("parity").alias("parity"))
        .select("set_key", "n_shingles", "first.doc_id", "first.text_key", "bands", "parity"), "classes")
    groups = _similar_classes(classes, documents)
    member = (classes.join(groups, classes["set_key"] == groups["node"], "left")
              .select("set_key", F.coalesce("root", "set_key").alias("root"),
                      F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key").alias("first")))
    first = member.groupBy("root").agg(F.min("first").alias("first"))
    labels = stored(member.drop("first").join(first, "root").select(
        "set_key", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("first_text")), "labels")
    smallest = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (described.drop("bands", "parity").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", smallest.alias("component_id"),
                    F.coalesce(F.col("doc_id") == smallest, F.lit(False)).alias("kept"),
                    "text_key", (F.col("set_key").isNull() | F.col("doc_id").eqNullSafe(smallest)
                                 & (F.col("text_key") == F.col("first_text"))).alias("stays")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that with the smallest id.

    Rows without any word are linked with nothing and stay, but of rows that
    repeat both id and text one stays.
    """
    def keyed(df: DataFrame, text_key: Column) -> DataFrame:
        return df.select(F.struct(F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), text_key).alias("key"), "*")

    stays = keyed(near_duplicates(documents).where("stays"), F.col("text_key")).select("key").distinct()
    rows = keyed(documents.select("doc_id", "text", F.struct("*").alias("document")), F.xxhash64("text"))
    return (rows.select("key", "document").join(stays, "key").groupBy("key").agg(F.first("document").alias("document"))
            .select("document.*"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return near_duplicates(read_documents(spark, data_dir))
