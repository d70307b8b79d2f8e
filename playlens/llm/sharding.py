"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts stand in the order of a hash of their text. The shards are
runs of that order, cut so that the largest shard is as small as it can be.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.ordering import in_order
from playlens.llm.storage import read_documents

SHARDS = 8
#: A range of the order is summed up in so many pieces at once.
PIECES = 8192


@dataclass(frozen=True)
class Piece:
    """Consecutive groups, from key ``low`` to ``high``; one group alone if they are equal."""

    low: int
    high: int
    size: int


def _summed(groups: DataFrame, ranges: list[Piece]) -> list[list[Piece]]:
    """Cut each range of keys into up to ``PIECES`` pieces; all ranges in one pass."""
    number, piece = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, x in enumerate(ranges):
        inside = F.col("key").between(x.low, x.high)
        width = (x.high - x.low) // PIECES + 1
        # Halves keep the difference of two keys within 64 bits.
        offset = F.expr(f"(key div {width}) - ({x.low} div {width})") if width > 1 else F.col("key") - x.low
        number, piece = F.when(inside, i).otherwise(number), F.when(inside, offset).otherwise(piece)
    rows = (groups.select("key", "size", number.alias("number"), piece.alias("piece")).where("number is not null")
            .groupBy("number", "piece")
            .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size")).collect())
    out: list[list[Piece]] = [[] for _ in ranges]
    for r in sorted(rows, key=lambda r: r.low):
        out[r.number].append(Piece(r.low, r.high, r.size))
    return out


def _fill(pieces: list[Piece], upto: list[int], begin: int, capacity: int, shards: int,
          split: bool) -> list[int] | None:
    """Fill shards in turn from size ``begin`` on; the sizes at which they end, or None if they don't suffice.

    With ``split``, a piece of several groups may be cut anywhere, which no
    real cut betters.
    """
    ends = []
    while begin < upto[-1]:
        if len(ends) == shards:
            return None
        at = bisect_right(upto, begin + capacity) - 1
        end = upto[at]
        if split and at < len(pieces) and pieces[at].low < pieces[at].high:
            end = begin + capacity
        if end <= begin:
            return None
        ends.append(begin := end)
    return ends


def _smallest(fits, low: int, high: int) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def balanced_cuts(groups: DataFrame, shards: int = SHARDS) -> list[int]:
    """Last keys of all shards but the last, for the smallest possible largest shard.

    ``groups`` has ``key`` (long) and ``size``; rows with a key stay together.
    The driver sees sums over pieces of the order only, and asks for finer ones
    where a cut may fall, until no other cut could make the largest shard smaller.
    """
    full = [Piece(-(1 << 63), -1, 0), Piece(0, (1 << 63) - 1, 0)]
    pieces = [x for part in _summed(groups, full) for x in part]
    while True:
        upto = [0, *accumulate(x.size for x in pieces)]
        total = upto[-1]
        best = _smallest(lambda c: _fill(pieces, upto, 0, c, shards, False) is not None, 0, total)
        bound = _smallest(lambda c: _fill(pieces, upto, 0, c, shards, True) is not None, 0, best)
        if bound == best:
            break
        touched = set()
        for capacity in {bound, (bound + best) // 2, best - 1}:
            for end in _fill(pieces, upto, 0, capacity, shards, True) or ():
                at = bisect_right(upto, end) - 1
                if upto[at] < end and pieces[at].low < pieces[at].high:
                    touched.add(at)
        finer = dict(zip(touched, _summed(groups, [pieces[i] for i in touched])))
        pieces = [y for i, x in enumerate(pieces) for y in finer.get(i, [x])]
    # Within that capacity, end each shard as near as possible to an even share of the rest.
    cuts, begin = [], 0
    for left in range(shards, 1, -1):
        even = begin + (total - begin) / left
        at = bisect_right(upto, even) - 1
        near = sorted({at, min(at + 1, len(pieces))}, key=lambda i: abs(upto[i] - even))
        last = bisect_right(upto, begin + best) - 1
        at = next((i for i in [*near, last] if begin <= upto[i] <= begin + best
                   and _fill(pieces, upto, upto[i], best, left - 1, False) is not None), last)
        begin = upto[at]
        cuts.append(pieces[at - 1].high if at else -(1 << 63))
    return cuts


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row in one of ``shards`` shards whose sizes are nearly equal.

    A row's ``size`` is the UTF-8 length of its text and one; null counts as
    empty. Equal texts share a shard. ``slot`` numbers the rows of a shard from 0.
    Also returns ``doc_id`` and ``text_crc32``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = in_order(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                     F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")),
                    "key", "doc_id", name="sharded")
    shard = F.lit(0)
    for cut in balanced_cuts(rows.select("key", "size"), shards):
        shard = shard + (F.col("key") > cut).cast("int")
    rows = rows.withColumn("shard", shard)
    runs = rows.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each range and shard that meet: no more than both together.
    return (rows.join(F.broadcast(runs), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a folder in eight shards of nearly equal bytes."""
    return shard_documents(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
