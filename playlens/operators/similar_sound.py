"""The tracks that sound most like a track, by distance of their audio features.

1. Tracks with equal features share one point, so thousands of them are searched for once.
2. Points near each other go to the same cell; each cell's extremes are known to all tasks.
3. The nearest points in its own cell give each point a radius. It visits only cells
   within that radius, which are those that can hold a nearer one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import join_path

FEATURES = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence")
#: Points in a cell, unless that makes more than ``MOST_CELLS``: every task knows the extremes of all.
CELL = 512
MOST_CELLS = 1 << 14
#: Visits to a cell that one task takes at once.
VISITS = 1 << 14
_SLACK = 1 + 1e-9


def _place(features: list[Column]) -> Column:
    """Position on a curve that passes nearby points soon after each other: four bits of each feature, by turns."""
    steps = [F.least(F.greatest(F.floor(f * 16), F.lit(0)), F.lit(15)) for f in features]
    code = F.lit(0).cast("long")
    for bit in range(4):
        for i, step in enumerate(steps):
            code = code.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(steps) + i))
    return code


def _points(table: pa.Table) -> np.ndarray:
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    total = np.zeros((len(some), len(others)))
    for i in range(some.shape[1]):
        total += (some[:, i, None] - others[None, :, i]) ** 2
    return np.sqrt(total)


def _to_visit(cells: list, low: np.ndarray, high: np.ndarray, k: int):
    """For all points of a cell, the cells that may hold one of their ``k`` nearest points."""
    numbers = np.array(cells, dtype=np.int64)

    def visits(cell: pa.Table) -> pa.Table:
        points, out = _points(cell), []
        for first in range(0, len(points), 256):
            some = points[first:first + 256]
            radius = (np.partition(_distances(some, points), k - 1, axis=1)[:, k - 1] if len(points) >= k
                      else np.full(len(some), np.inf))
            gap = np.zeros((len(some), len(numbers)))
            for i in range(points.shape[1]):
                x = some[:, i, None]
                gap += np.maximum(np.maximum(low[:, i] - x, x - high[:, i]), 0) ** 2
            line, at = np.nonzero(np.sqrt(gap) <= radius[:, None] * _SLACK)
            out.append(pa.table({"id": cell["id"].take(pa.array(first + line)), "cell": numbers[at],
                                 "point": cell["point"].take(pa.array(first + line))}))
        return pa.concat_tables(out)

    return visits


def _nearest(k: int):
    """The ``k`` nearest points of a cell for each visitor; of equally near ones, those with the first track ids."""
    def search(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        out = [pa.table({"id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64()),
                         "tracks": pa.array([], pa.list_(pa.string()))})]
        if len(visitors) and len(cell):
            first_ids = [tracks[0] for tracks in cell["tracks"].to_pylist()]
            cell = cell.take(pa.array(sorted(range(len(cell)), key=first_ids.__getitem__)))
            points, visiting = _points(cell), _points(visitors)
            for first in range(0, len(visiting), 256):
                distance = _distances(visiting[first:first + 256], points)
                enough = min(k, len(points)) - 1
                line, at = np.nonzero(distance <= np.partition(distance, enough, axis=1)[:, enough, None])
                order = np.lexsort([at, distance[line, at], line])
                line, at = line[order], at[order]
                kept = np.arange(len(line)) - np.searchsorted(line, line) < k
                line, at = line[kept], at[kept]
                out.append(pa.table({"id": visitors["id"].take(pa.array(first + line)), "distance": distance[line, at],
                                     "tracks": cell["tracks"].take(pa.array(at)).cast(pa.list_(pa.string()))}))
        return pa.concat_tables(out)

    return search


def similar_sounding_tracks(m: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` other tracks with the least distance for each track, nearest first; ties by track id.

    Tracks without all features, or with one that is no finite number, are left out on both sides.
    ``m`` has one row for each track. ``folder`` takes tables that the result is read from.
    """
    spark, known = m.sparkSession, F.lit(True)
    for name in FEATURES:
        known = known & F.col(name).isNotNull() & (F.abs(name) < float("inf"))
    # Adding 0.0 turns -0.0 into 0.0, which is equal to it.
    tracks = m.where(known).select("track_id", F.array(*[F.col(f) + F.lit(0.0) for f in FEATURES]).alias("point"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.schema(df.schema).parquet(join_path(folder, name))

    # A track's list needs no more than the first k + 1 tracks of any point, one of which may be itself.
    first = F.row_number().over(Window.partitionBy("point").orderBy("track_id"))
    curve = _place([F.col("point")[i] for i in range(len(FEATURES))])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = written(tracks.withColumn("first", first).where(F.col("first") <= k + 1)
                     .groupBy("point").agg(F.sort_array(F.collect_list("track_id")).alias("tracks"))
                     .withColumn("curve", curve).repartitionByRange(parts, "curve", "point")
                     .sortWithinPartitions("curve", "point")
                     .select("point", "tracks", F.monotonically_increasing_id().alias("id")), "points")
    size = max(CELL, -(-points.count() // MOST_CELLS))
    # The upper bits of an id name its range, so no cell has points of two ranges.
    cell = F.shiftright("id", 33) * F.lit(1 << 33) + F.floor(F.col("id").bitwiseAND(F.lit((1 << 33) - 1)) / size)
    points = points.withColumn("cell", cell.cast("long"))
    axes = range(len(FEATURES))
    boxes = points.groupBy("cell").agg(F.array(*[F.min(F.col("point")[i]) for i in axes]).alias("low"),
                                       F.array(*[F.max(F.col("point")[i]) for i in axes]).alias("high")).collect()
    low, high = (np.array([b[side] for b in boxes]).reshape(-1, len(FEATURES)) for side in ("low", "high"))
    visits = written(points.select("id", "cell", "point").groupBy("cell").applyInArrow(
        _to_visit([b["cell"] for b in boxes], low, high, k + 1), "id long, cell long, point array<double>"), "visits")

    # A cell with many visitors is copied for several tasks.
    copies = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITS).cast("int").alias("copies"))
    visitors = visits.join(copies, "cell").withColumn("copy", F.pmod(F.xxhash64("id"), F.col("copies")).cast("int"))
    visited = points.join(copies, "cell").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    found = (visitors.select("cell", "copy", "id", "point").groupBy("cell", "copy")
             .cogroup(visited.select("cell", "copy", "point", "tracks").groupBy("cell", "copy"))
             .applyInArrow(_nearest(k + 1), "id long, distance double, tracks array<string>"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "similar_track_id"))
    nearest = (found.select("id", "distance", F.explode("tracks").alias("similar_track_id"))
               .withColumn("place", place).where(F.col("place") <= k + 1).groupBy("id")
               .agg(F.sort_array(F.collect_list(F.struct("distance", "similar_track_id"))).alias("nearest")))
    lists = nearest.join(points.select("id", "point"), "id").select("point", "nearest")
    others = F.slice(F.filter("nearest", lambda x: x["similar_track_id"] != F.col("track_id")), 1, k)
    return (tracks.join(lists, "point").select("track_id", F.posexplode(others).alias("at", "other"))
            .select("track_id", (F.col("at") + 1).alias("position"), "other.similar_track_id", "other.distance"))
