"""Token-id files: documents in a given order, compressed shard by shard with a Re-Pair grammar.

A file is a Parquet table with a row for each shard of consecutive documents:

=============  ==========================================================
``part``       place of the shard's range of ids among all ranges
``shard``      place of the shard within its range
``doc_ids``    ids of its documents
``ends``       number of symbols up to the end of each document
``base``       the first id that stands for a rule
``rules``      pairs of symbols, unsigned 32-bit little-endian
``sizes``      number of token ids that each rule stands for, likewise
``symbols``    the compressed ids, likewise
``n_tokens``   number of token ids in the shard
=============  ==========================================================

Any document can be read by itself: its symbols and the rules suffice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.grammar import Grammar, compress
from playlens.llm.storage import bound_batches, new_folder, read_documents
from playlens.llm.tokens import piece_encoder, tokenizer_file
from playlens.llm.words import text_runs

#: Id after each document.
END_ID = 0

_ROW = ("part int, shard long, doc_ids array<long>, ends binary, base long, rules binary, sizes binary, "
        "symbols binary, n_tokens long")


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder, shard = piece_encoder(tokenizer), 0
    base = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            ids, counts = encoder.encode(data, offsets)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, END_ID)
            is_last = np.zeros(len(ids), dtype=bool)
            is_last[ends + np.arange(len(ends))] = True
            symbols, is_last, grammar = compress(ids, is_last, base)
            yield pa.RecordBatch.from_arrays([
                batch.column("part").slice(first, 1), pa.array([shard], pa.int64()),
                pa.array([batch.column("doc_id").slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                pa.array([(np.flatnonzero(is_last) + 1).astype("<u4").tobytes()]), pa.array([base], pa.int64()),
                pa.array([grammar.rules.astype("<u4").tobytes()]), pa.array([grammar.sizes.astype("<u4").tobytes()]),
                pa.array([symbols.astype("<u4").tobytes()]), pa.array([len(ids)], pa.int64()),
            ], names=["part", "shard", "doc_ids", "ends", "base", "rules", "sizes", "symbols", "n_tokens"])
            shard += 1


def stored_order() -> list[Column]:
    """The order in which the rows of a table read from files were written, as columns to sort by."""
    name = F.col("_metadata.file_name")
    return [F.length(name), name, F.col("_metadata.row_index")]


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None,
                      order: Sequence[Column] | None = None) -> None:
    """Encode whole texts and write them to ``path``, in ascending order of ``doc_id`` or of ``order``.

    A null text counts as empty and has the end id alone; null ids come first,
    and rows that share an id are ordered by a hash of their text. ``tokenizer``
    is the content of a tokenizer's file.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    places = {f"place_{i}": c for i, c in enumerate(order or [F.col("doc_id"), F.xxhash64("text")])}
    order = list(places)
    rows = (documents.select("doc_id", "text", *[c.alias(name) for name, c in places.items()])
            .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
            .sortWithinPartitions(*order).select("doc_id", "text", F.spark_partition_id().alias("part")))
    rows.mapInArrow(partial(_encoded, tokenizer=tokenizer or tokenizer_file()), _ROW).write.parquet(path)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, Grammar]]:
    """The columns, document ends, symbols and grammar of each shard."""
    for batch in batches:
        for row in range(len(batch)):
            x = {name: batch.column(name)[row] for name in batch.schema.names}
            ends, rules, sizes, symbols = (np.frombuffer(x[k].as_buffer(), "<u4")
                                           for k in ("ends", "rules", "sizes", "symbols"))
            yield x, ends, symbols, Grammar(x["base"].as_py(), rules.reshape(-1, 2), sizes.astype(np.int64))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for x, ends, symbols, grammar in _shards(batches):
        ids = grammar.expand(symbols)
        upto = np.concatenate([[0], np.cumsum(grammar.symbol_sizes(symbols))])
        at = upto[np.concatenate([[0], ends])]
        yield pa.RecordBatch.from_arrays(
            [x["doc_ids"].values, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int64()))],
            names=["doc_id", "ids"])


def _some_decoded(batches: Iterator[pa.RecordBatch], wanted: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Only the wanted documents, each from its own symbols."""
    for x, ends, symbols, grammar in _shards(batches):
        doc_ids = x["doc_ids"].values
        begins = np.concatenate([[0], ends[:-1]])
        for i in np.flatnonzero(pc.is_in(doc_ids, pa.array(wanted, pa.int64())).to_numpy(zero_copy_only=False)):
            ids = grammar.expand(symbols[begins[i]:ends[i]])
            yield pa.RecordBatch.from_arrays([doc_ids.slice(i, 1), pa.array([ids], pa.list_(pa.int64()))],
                                             names=["doc_id", "ids"])


def read_token_ids(files: DataFrame, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id`` and all ``ids`` of each document, with the end id.

    With ``doc_ids``, other documents aren't decoded.
    """
    if doc_ids is None:
        return files.mapInArrow(_decoded, "doc_id long, ids array<long>")
    wanted = F.array(*map(F.lit, doc_ids)).cast("array<long>")
    return files.where(F.arrays_overlap("doc_ids", wanted)).mapInArrow(
        partial(_some_decoded, wanted=list(doc_ids)), "doc_id long, ids array<long>")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for x, ends, symbols, grammar in _shards(batches):
        ids = grammar.expand(symbols).astype("<u4", copy=False)
        upto = np.concatenate([[0], np.cumsum(grammar.symbol_sizes(symbols))])
        at = upto[np.concatenate([[0], ends])]
        n = len(ends)
        yield pa.RecordBatch.from_arrays([
            x["doc_ids"].values, pa.repeat(x["part"], n), pa.repeat(x["shard"], n),
            pa.array(at[:-1], pa.int64()), pa.array(np.diff(at), pa.int64()),
            pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64()),
        ], names=["doc_id", "part", "shard", "within", "n_tokens", "ids_crc32"])


def token_file_contents(files: DataFrame) -> DataFrame:
    """What the files hold, decoded: a row for each document in them.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, ``ids_crc32`` is the checksum of its ids as unsigned 32-bit
    little-endian numbers.
    """
    bound_batches(files.sparkSession)
    shards = files.select("part", "shard", "n_tokens")
    ranges = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("range_start"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
              .join(ranges, "part").select("part", "shard", (F.col("range_start") + F.col("before")).alias("offset")))
    rows = files.mapInArrow(_summed, "doc_id long, part int, shard long, within long, "
                                     "n_tokens long, ids_crc32 long")
    return rows.join(shards, ["part", "shard"]).select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents of a folder as token files and read them back."""
    path = new_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path)
    return token_file_contents(spark.read.parquet(path))
