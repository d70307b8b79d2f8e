"""Whitened embeddings: vectors projected on their leading components, each with variance one.

1. Spark adds up the vectors, then the products of their differences from the
   mean, in whole numbers, so the sums are exact in any order.
2. The covariance has one row and column for each dimension, whatever the number
   of vectors. Its leading eigenvalues are separated by slicing the spectrum: the
   signs of an LDL' factorisation of the shifted matrix tell how many of them lie
   above the shift. Rayleigh quotient iteration then finds each one with its
   vector, and the counts certify that it has the right number.
3. Spark projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.session import join_path

COMPONENTS = 8
#: Entries are taken as whole multiples of 1 / SCALE, rounded down.
SCALE = 1024
#: Entries count as this many multiples at most, on either side of zero.
_LARGEST = 1 << 52


def _complete(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and scaled entries of the vectors without gaps, by length."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = pc.cast(column.take(pa.array(rows)).flatten(), pa.float64())
        values = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
        whole = np.isfinite(values).all(axis=1)
        yield size, rows[whole], np.clip(np.floor(SCALE * values[whole]), -_LARGEST, _LARGEST).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of whole numbers, as Python integers where they need it."""
    peak = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[-1]
    if peak >= 1 << 53:
        return a.astype(object) @ b.astype(object)
    return (a.astype(float) @ b.astype(float)).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the complete vectors of each length."""
    for batch in batches:
        for size, rows, values in _complete(batch.column(0)):
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, len(rows))),
                     pa.array([str(x) for x in values.astype(object).sum(axis=0)])],
                    names=["size", "place", "n", "total"])


class Centre:
    """Number, length and sum of the vectors, and the whole numbers nearest below their mean."""

    def __init__(self, n: int, totals: list[int]):
        self.n, self.totals = n, totals
        self.base = np.array([total // n for total in totals], dtype=np.int64)
        self.rest = np.array([total % n for total in totals], dtype=np.int64)

    def differences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of this length's complete vectors and their differences from ``base``."""
        for size, rows, values in _complete(column):
            if size == len(self.totals):
                return rows, values - self.base
        return np.empty(0, np.int64), np.empty((0, len(self.totals)), np.int64)


def find_centre(vectors: DataFrame) -> Centre | None:
    """The centre of the complete vectors of the most frequent length; None without any."""
    sums = (vectors.mapInArrow(_sums, "size long, place long, n long, total string").groupBy("size", "place")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    best = sums.groupBy("size").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return None
    return Centre(best["n"], [int(r["total"]) for r in sums.where(F.col("size") == best["size"])
                              .orderBy("place").collect()])


def covariance(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Covariance of the scaled vectors, from exact sums of products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            _, differences = centre.differences(batch.column(0))
            total = total + _products(differences.T, differences).astype(object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array([str(x) for x in total.reshape(-1)])],
                names=["place", "total"])

    sums = (vectors.mapInArrow(products, "place long, total string").groupBy("place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect())
    size, n, rest = len(centre.totals), centre.n, centre.rest.astype(object)
    exact = n * np.array([int(r["total"]) for r in sums], dtype=object).reshape(size, size) - np.outer(rest, rest)
    return np.array([[x / (n * n) for x in row] for row in exact], dtype=float)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            x /= length
            a[k + 1:, k:] -= 2 * np.outer(x, x @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix's LDL' factors."""
    positive, pivot, tiny = 0, 1.0, np.finfo(float).tiny
    for a, b in zip(diagonal.tolist(), [0.0, *side.tolist()]):
        pivot = (a - shift) - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        positive += pivot > 0
    return positive


def _refined(matrix: np.ndarray, value: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from near ``value``, at right angles to the ``known`` vectors."""
    size, scale = len(matrix), np.abs(matrix).max()
    vector = np.random.default_rng(len(known)).standard_normal(size)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(size), vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if step:  # the first steps keep the shift, so that the vector turns to the nearest eigenvalue
            value = float(vector @ matrix @ vector)
        if step > 2 and np.linalg.norm(matrix @ vector - value * vector) <= 4e-16 * size * scale:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero up to rounding are left out. The largest entry of each
    vector is positive.
    """
    size = len(matrix)
    diagonal, side = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    least = top * size * 1e-15
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(most, count_above(diagonal, side, least)) + 1):
        low, high, above_low, above_high = least, top * (1 + 1e-12), size, 0
        value = None
        while value is None:
            middle = (low + high) / 2
            above = count_above(diagonal, side, middle)
            low, above_low, high, above_high = (
                (middle, above, high, above_high) if above >= number else (low, above_low, middle, above))
            close = high - low <= 4e-15 * top * size
            if close or above_low - above_high == 1 and high - low < 0.1 * low:
                found, vector = _refined(matrix, (low + high) / 2, vectors)
                margin = 1e-14 * top * size
                if close or low - margin <= found <= high + margin:
                    value = found
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


def whiten(rows: DataFrame, vector: str = "embedding", identifier: str = "vec_id", most: int = COMPONENTS) -> DataFrame:
    """Project each vector on up to ``most`` leading components of all vectors, scaled to variance one.

    Returns for each row and component: ``identifier``, ``component`` (from 1),
    ``n`` (vectors in all), ``deviation`` (exact squared distance from the mean, in
    units of 1 / (n * SCALE)), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (the largest difference between the covariance of
    the whitened vectors and the identity).

    A vector that is null, or has a null or an entry that isn't finite, gives no rows,
    nor does one of another length than most have. Repeated rows count each time.
    Components without any variance are left out, so equal vectors give no rows at
    all. Other columns are ignored.
    """
    spark = rows.sparkSession
    schema = (f"{identifier} {rows.schema[identifier].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    vectors = rows.select(F.col(vector).alias("vector"))
    centre = find_centre(vectors)
    if centre is None:
        return spark.createDataFrame([], schema)
    matrix = covariance(vectors, centre)
    values, directions = leading_eigenpairs(matrix, most)
    if not len(values):
        return spark.createDataFrame([], schema)
    n, rest = centre.n, centre.rest
    project = (directions / np.sqrt(values)[:, None]).T
    explained = values / np.trace(matrix)

    def whitened(differences: np.ndarray) -> np.ndarray:
        return (differences - rest / n) @ project

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values) + 1, len(values)))
        for batch in batches:
            found = whitened(centre.differences(batch.column(0))[1])
            total += np.vstack([found.sum(axis=0), found.T @ found])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))],
                                         names=["place", "total"])

    sums = (vectors.mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
            .orderBy("place").collect())
    sums = np.array([r["total"] for r in sums]).reshape(len(values) + 1, len(values)) / n
    error = float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(len(values))).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            at, differences = centre.differences(batch.column("vector"))
            exact = differences.astype(object if np.abs(differences).max(initial=0) >= 1 << 28 else np.int64)
            squares, mixed = (exact * exact).sum(axis=1), _products(differences, rest)
            distance = n * n * squares.astype(object) - 2 * n * mixed.astype(object) + int(_products(rest, rest))
            again = np.repeat(np.arange(len(at)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(at[again])),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                pa.array(np.full(len(again), n)), pa.array([str(x) for x in distance]).take(pa.array(again)),
                pa.array(whitened(differences).reshape(-1)), pa.array(np.tile(explained, len(at))),
                pa.array(np.full(len(again), error))], names=[f.split(" ")[0] for f in schema.split(", ")])

    return (rows.select(F.col(identifier).alias("id"), F.col(vector).alias("vector"))
            .mapInArrow(projected, schema.replace("decimal(38,0)", "string"))
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of a folder, whitened; ``deviation`` as BIGINT."""
    found = whiten(spark.read.parquet(join_path(data_dir, "embeddings.parquet")))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
