"""Factors for listeners that a fitted recommender doesn't know, against its fixed track factors.

Each listener's factors solve a small least-squares problem of their own, the one that the
fit would solve for them. Spark adds up its coefficients, so a listener with many plays is
summed in parallel, and tasks solve many listeners at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries and slopes this far below zero, as a share of the largest, are due to rounding.
_ROUNDING = 1e-10
#: Exchanges after which a system counts as disturbed by rounding, which is then allowed to be larger.
_PATIENCE = 100


def nonnegative_solutions(squares: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For each system, the ``x`` without negative entries that minimises ``x'Ax / 2 - b'x``.

    ``squares`` holds the positive definite matrices ``A``. Each system is solved for the entries
    that are free, with the others at zero. Entries that would be negative lose their freedom,
    and those that should grow get it, all at once as long as their number falls and else only the last
    one, which ends at the solution however similar the entries' columns are.
    """
    size = products.shape[1]
    scale = 1 / np.sqrt(np.einsum("nii->ni", squares))
    a, b = squares * scale[:, :, None] * scale[:, None, :], products * scale
    found = np.zeros_like(b)
    free = b > 0
    fewest, chances = np.full(len(b), size + 1), np.full(len(b), 3)
    open_rows, rounding, turn = np.arange(len(b)), _ROUNDING, 0
    while len(open_rows):
        f, m, r = free[open_rows], a[open_rows], b[open_rows]
        among = np.where(f[:, :, None] & f[:, None, :], m, np.eye(size))
        x = np.linalg.solve(among, np.where(f, r, 0)[:, :, None])[:, :, 0]
        slope = np.einsum("nij,nj->ni", m, x) - r
        wrong = np.where(f, x < -rounding * np.abs(x).max(axis=1, keepdims=True),
                         slope < -rounding * np.abs(r).max(axis=1, keepdims=True))
        found[open_rows] = np.maximum(x, 0)
        n = wrong.sum(axis=1)
        fewer = n < fewest[open_rows]
        chances[open_rows] = np.where(fewer, 3, chances[open_rows] - 1)
        fewest[open_rows] = np.minimum(n, fewest[open_rows])
        last = size - 1 - wrong[:, ::-1].argmax(axis=1)
        single = wrong & (np.arange(size) == last[:, None])
        free[open_rows] = f ^ np.where((chances[open_rows] >= 0)[:, None], wrong, single)
        open_rows = open_rows[n > 0]
        turn += 1
        if turn % _PATIENCE == 0:
            rounding *= 10
    return found * scale


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """Factors of every user in ``ratings`` (``user``, ``item``, ``rating``), as ``id`` and ``features``.

    They minimise the squared errors over the user's ratings plus ``reg`` times their number times
    the factors' squares, and are never negative. Items without factors are left out, and so
    are users who have no others.
    """
    first = item_factors.first()
    if first is None:
        return ratings.sparkSession.createDataFrame([], "id int, features array<float>")
    rank = len(first["features"])
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i + 1)]
    sums = (ratings.join(item_factors.select(F.col("id").alias("item"), "features"), "item").groupBy("user").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v[i] * v[j]).alias(f"a{i}_{j}") for i, j in pairs],
        *[F.sum(v[i] * F.col("rating")).alias(f"b{i}") for i in range(rank)]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            squares = np.empty((len(batch), rank, rank))
            for (i, j), column in zip(pairs, columns[2:]):
                squares[:, i, j] = squares[:, j, i] = column
            squares += reg * columns[1][:, None, None] * np.eye(rank)
            found = nonnegative_solutions(squares, np.column_stack(columns[2 + len(pairs):])).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                np.arange(0, found.size + 1, rank, dtype=np.int32), found.reshape(-1))], names=["id", "features"])

    return sums.mapInArrow(solve, "id int, features array<float>")
