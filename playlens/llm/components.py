"""Connected groups of a link table, found without gathering the links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored

_LINK = "node long, root long"


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from every node to its group's smallest."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        links = [(x, find(x)) for x in list(parent)]
        links = [(x, top) for x, top in links if x != top]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in links], pa.int64()), pa.array([t for _, t in links], pa.int64())],
            names=["node", "root"])


def _stars(links: DataFrame) -> DataFrame:
    """Hang all neighbours of each node on the smallest of them, first the larger, then the smaller."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    large = (both.join(least, "node").where("root > node")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.join(least, "node")
    return (small.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least)).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a root that has none."""
    ends = (links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(links.select("root", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up + down > 1 and up > 0").isEmpty())


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the smallest of each group, its root.

    ``links`` has two long columns. Each round runs union-find over bounded
    batches of links and then joins neighbours across batches; the table is
    written between rounds, and the number of rounds grows with the logarithm
    of the longest chain.
    """
    links = links.toDF("node", "root").where("node <> root")
    while True:
        links = stored(links.mapInArrow(_union_find, _LINK), "groups")
        if _settled(links):
            return links
        links = _stars(links)
