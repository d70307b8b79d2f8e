"""Artists whose audiences overlap most.

Two artists share a listener if someone played both. Artists are cut into blocks, and for each pair of
blocks there is a small table of common listeners that one task fills and reduces to the best matches.
So no pair of artists is ever shuffled with its count, however many artists a listener has played.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.id_index import index_ids
from playlens.session import shuffle_width

#: Artists in a block.
BLOCK = 2048
#: Pairs that are counted at once.
PAIRS = 1 << 22
#: From this many pairs on, a listener is cheaper to count as a row of a matrix.
MANY = 1 << 14


def _matrix(lists: pa.Array) -> np.ndarray:
    """A row for each list, with 1 at its members."""
    out = np.zeros((len(lists), BLOCK), dtype=np.float32)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)] = 1
    return out


def _add_pairs(common: np.ndarray, left: pa.Array, right: pa.Array) -> None:
    """Count every member of a ``left`` list with every member of the ``right`` list beside it."""
    a, b = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in (left, right))
    many = a * b >= MANY
    rows = np.flatnonzero(many)
    for first in range(0, len(rows), 1024):
        some = pa.array(rows[first:first + 1024])
        common += (_matrix(left.take(some)).T @ _matrix(right.take(some))).astype(np.int32)
    few = pa.array(~many)
    left, right, a, b = left.filter(few), right.filter(few), a[~many], b[~many]
    upto = np.cumsum(a * b)
    cuts = np.searchsorted(upto, np.arange(PAIRS, upto[-1] + PAIRS, PAIRS)) + 1 if len(upto) else []
    first = 0
    for last in np.minimum(cuts, len(a)).tolist():
        x, y = left[first:last].flatten().to_numpy(), right[first:last].flatten().to_numpy()
        n, m = a[first:last], b[first:last]
        times = np.repeat(m, n)  # each left member meets all right ones of its listener
        begin = np.repeat(np.cumsum(m) - m, n)
        place = np.arange(times.sum()) + np.repeat(begin - np.cumsum(times) + times, times)
        pairs = np.repeat(x.astype(np.int64) * BLOCK, times) + y[place]
        if len(pairs) < common.size // 8:
            np.add.at(common.reshape(-1), pairs, 1)
        else:
            common += np.bincount(pairs, minlength=common.size).reshape(common.shape).astype(np.int32)
        first = last


def _best(common: np.ndarray, own: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, column and similarity of the ``k`` best matches of each row; the first columns win ties."""
    found = []
    for first in range(0, len(common), 256):
        shared = common[first:first + 256]
        share = shared / np.maximum(own[first:first + 256, None] + others - shared, 1)
        least = -np.partition(-share, k - 1, axis=1)[:, k - 1:k] if k < share.shape[1] else np.zeros((len(share), 1))
        above, equal = share > least, share == least
        chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
        row, column = np.nonzero(chosen & (shared > 0))
        found.append((row + first, column, share[row, column]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matches(batches: Iterator[pa.RecordBatch], listeners: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best matches within each pair of blocks, whose rows stand together."""
    at, common = None, np.zeros((BLOCK, BLOCK), dtype=np.int32)

    def matches() -> Iterator[pa.RecordBatch]:
        low, high = (listeners[block * BLOCK:(block + 1) * BLOCK] for block in at)
        table = common[:len(low), :len(high)]
        if at[0] == at[1]:
            np.fill_diagonal(table, 0)
        sides = [(table, at[0], at[1], low, high), (table.T, at[1], at[0], high, low)]
        for shared, own, other, n, m in sides[:1 if at[0] == at[1] else 2]:
            row, column, share = _best(shared, n, m, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array((row + own * BLOCK).astype(np.int32)), pa.array((column + other * BLOCK).astype(np.int32)),
                 pa.array(shared[row, column].astype(np.int64)), pa.array(share)],
                names=["place", "other", "common_listeners", "similarity"])

    for batch in batches:
        blocks = np.stack([batch.column(x).to_numpy() for x in ("low_block", "high_block")], axis=1)
        starts = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]).any(axis=1))) if len(blocks) else []
        for first, last in zip(starts, np.append(starts[1:], len(blocks))):
            if at is not None and at != tuple(blocks[first]):
                yield from matches()
                common[:] = 0
            at = tuple(blocks[first].tolist())
            rows = batch.slice(first, last - first)
            _add_pairs(common, rows.column("low"), rows.column("high"))
    if at is not None:
        yield from matches()


def similar_artists(listeners: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with the highest share of common listeners for every artist.

    ``listeners`` has ``user_id`` and ``artist_id``, each pair once; ``artists`` has ``artist_id``, an INT,
    and ``artist``, each once. The share is that of the listeners of either or both. Ties go to the
    artist that comes first by name; artists without a common listener are left out.
    """
    spark = listeners.sparkSession
    # Numbered by name, so that the order of numbers settles ties.
    named = artists.join(index_ids(artists, "artist", "place"), "artist").select("artist_id", "artist", "place").checkpoint()
    played = listeners.join(named.select("artist_id", "place"), "artist_id").select("user_id", "place")
    blocks = (played.groupBy("user_id", F.floor(F.col("place") / BLOCK).cast("int").alias("block"))
              .agg(F.collect_list((F.col("place") % BLOCK).cast("smallint")).alias("members"))
              .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("block", "members"))).alias("blocks"))
              .checkpoint())
    members = blocks.select(F.explode("blocks").alias("b")).select(F.col("b.block").alias("block"), F.explode("b.members").alias("at"))
    # One number for each artist.
    totals = members.groupBy((F.col("block") * BLOCK + F.col("at")).alias("place")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    sizes = np.zeros(named.count(), dtype=np.int64)
    sizes[totals["place"].to_numpy()] = totals["n"].to_numpy()
    shared = spark.sparkContext.broadcast(sizes)

    low = blocks.select("blocks", F.posexplode("blocks").alias("at", "low"))
    pairs = (low.select("low", F.explode(F.expr("slice(blocks, at + 1, size(blocks))")).alias("high"))
             .select(F.col("low.block").alias("low_block"), F.col("high.block").alias("high_block"),
                     F.col("low.members").alias("low"), F.col("high.members").alias("high"))
             .repartition(shuffle_width(spark), "low_block", "high_block").sortWithinPartitions("low_block", "high_block"))
    found = pairs.mapInArrow(lambda batches: _matches(batches, shared.value, k),
                             "place int, other int, common_listeners long, similarity double")
    position = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("similarity"), "other"))
    best = found.withColumn("position", position).where(F.col("position") <= k)
    names = named.select("place", "artist")
    return (best.join(names, "place").join(names.toDF("other", "similar_artist"), "other")
            .select("artist", "position", "similar_artist", "common_listeners", "similarity"))
