"""A hash tree over a table, with a proof for every row.

Whoever keeps the root can later tell whether a row has changed, from the row and
its proof alone. The tree is built by time-forward processing: nodes are labelled by
level and place, and each waits in a queue ordered by label until its children have
sent their digests. Between blocks of leaves that queue is a Spark shuffle on the
label, within a block a heap. A sweep in reverse order then sends every node the part
of its proof that lies above it, down to the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.ordering import in_order
from playlens.llm.storage import read_documents, settled, stored

#: A block holds the nodes under one node so many levels up.
BLOCK_LEVELS = 12

# A step of a proof is the sibling's digest after its side: on the left, on the right, or none.
_LEFT, _RIGHT, _ALONE = "<", ">", "="


def joined_digest(digests: Iterable[str]) -> str:
    """The SHA-256, in hex, of some digests one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


def height(nodes: int, most: int) -> int:
    """Levels from ``nodes`` nodes up to a single one, but no more than ``most``."""
    return min((nodes - 1).bit_length(), most)


def climb(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest ``levels`` above some leaves, and each inner node's label and children in label order."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    inner = []
    while queue[0][0] < levels:
        level, place, digest = heapq.heappop(queue)
        children = [digest]
        if queue and queue[0][:2] == (level, place + 1) and place % 2 == 0:
            children.append(heapq.heappop(queue)[2])
        inner.append((level + 1, place // 2, children))
        heapq.heappush(queue, (level + 1, place // 2, joined_digest(children)))
    return queue[0][2], inner


def proofs(digests: list[str], levels: int, above: list[str]) -> list[list[str]]:
    """The steps from each leaf to the root, given those ``above`` the block."""
    waiting = {(levels, 0): above}
    for level, place, children in reversed(climb(digests, levels)[1]):
        rest = waiting.pop((level, place))
        sides = [_ALONE] if len(children) == 1 else [_RIGHT + children[1], _LEFT + children[0]]
        for k, step in enumerate(sides):
            waiting[level - 1, 2 * place + k] = [step, *rest]
    return [waiting[0, place] for place in range(len(digests))]


def fold(digest: str, steps: Iterable[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for step in steps:
        side, sibling = step[0], step[1:]
        digest = joined_digest([sibling, digest] if side == _LEFT else [digest, sibling])
    return digest


def _numbered(rows: DataFrame, *order: str, name: str) -> DataFrame:
    """``rows`` with ``row``, their number in ascending order, from 0."""
    placed = in_order(rows, *order, name=name)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    # One row for each partition.
    return placed.join(F.broadcast(ahead), "part").withColumn("row", F.col("ahead") + F.col("place")).drop(
        "part", "place", "ahead")


def _block(levels: int) -> Column:
    return F.shiftright("place", levels).alias("block")


def _raised(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes``: ``tree``, ``place``, ``nodes`` (in its tree's level) and ``digest``."""
    def top(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        nodes = block["nodes"][0].as_py()
        digest, _ = climb(block["digest"].to_pylist(), height(nodes, levels))
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()],
                         "nodes": [(nodes - 1 >> levels) + 1], "digest": [digest]})

    return nodes.groupBy("tree", _block(levels)).applyInArrow(top, "tree long, place long, nodes long, digest string")


def _levels(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of nodes, from the given ones up to a single node for each tree."""
    found = [nodes]
    while not found[-1].where("nodes > 1").isEmpty():
        found.append(stored(_raised(found[-1], levels), "tree-nodes"))
    return found


def _delivered(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``steps``, their proofs, from those of the blocks' own nodes."""
    def deliver(key: tuple[pa.Scalar, ...], block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        steps = proofs(block["digest"].to_pylist(), height(block["nodes"][0].as_py(), levels), top["steps"][0].as_py())
        return pa.table({"tree": block["tree"], "place": block["place"], "digest": block["digest"],
                         "steps": pa.array(steps, pa.list_(pa.string()))})

    return (nodes.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "place"))
            .applyInArrow(deliver, "tree long, place long, digest string, steps array<string>"))


def _proven(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Each leaf's proof, as a digest of its siblings, and the root that its claimed digest leads to."""
    def prove(key: tuple[pa.Scalar, ...], block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        steps = proofs(block["digest"].to_pylist(), height(block["nodes"][0].as_py(), levels), top["steps"][0].as_py())
        return pa.table({
            "item": block["item"], "leaf": block["digest"],
            "subroot": pa.repeat(top["subroot"][0], len(block)), "root": pa.repeat(top["root"][0], len(block)),
            "proof_sha256": [joined_digest(step[1:] for step in x) for x in steps],
            "folded_root": [fold(digest, x) for digest, x in zip(block["claimed"].to_pylist(), steps)]})

    return (leaves.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "place"))
            .applyInArrow(prove, "item long, leaf string, subroot string, root string, proof_sha256 string, "
                                 "folded_root string"))


def _with_roots(leaves: DataFrame, block_levels: int) -> DataFrame:
    ordered = _numbered(leaves, "part_of", "item", "digest", name="ordered-leaves")
    trees = stored(ordered.groupBy("part_of").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("nodes")),
                   "trees")
    placed = ordered.join(trees, ordered["part_of"].eqNullSafe(trees["part_of"])).select(
        "tree", (F.col("row") - F.col("tree")).alias("place"), "nodes", "digest", "claimed", "item")
    levels = _levels(stored(placed, "leaves"), block_levels)

    subroots = levels[-1].select(F.col("tree").alias("part_of"), F.col("digest"))
    count = subroots.count()
    upper = _levels(_numbered(subroots, "part_of", name="subroots").select(
        F.lit(0).cast("long").alias("tree"), F.col("row").alias("place"), F.lit(count).cast("long").alias("nodes"),
        "digest", "part_of"), block_levels)
    above = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("steps"))
    for nodes in reversed(upper[:-1]):
        above = _delivered(nodes, above, block_levels)
    top = upper[-1].first()
    root = F.lit(top and top["digest"]).cast("string")
    tops = stored(upper[0].join(above.select("place", "steps"), "place").select(
        F.col("part_of").alias("tree"), F.col("digest").alias("subroot"), root.alias("root"), "steps"), "tree-tops")

    above = tops.select("tree", F.lit(0).cast("long").alias("place"), "steps")
    for nodes in reversed(levels[1:-1]):
        above = _delivered(nodes, above, block_levels)
    return _proven(levels[0], above.select("tree", "place", "steps").join(tops.drop("steps"), "tree"), block_levels)


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A hash tree for each part of a table, and one over the parts' roots.

    ``leaves`` has ``part_of`` (any type that has an order), ``item`` (a long), ``digest`` and
    ``claimed``, both hex digests: that of the row when the tree is made, and the one to
    be checked. In each part, leaves stand in the order of ``item``, nulls first, then of
    ``digest``; parts stand in ascending order, null first. Two neighbours at a time become
    the digest of both, and one left over the digest of itself, until one remains.

    Returns for each row ``item``, ``leaf``, ``subroot`` (its part's), ``root``, ``proof_sha256`` (the
    digest of its siblings from the leaf up), ``folded_root`` (what ``claimed`` leads to) and
    ``verified`` (whether that is the root). Rows may repeat; no rows give none.
    """
    def build() -> DataFrame:
        digests = stored(leaves.select("part_of", "item", "digest", "claimed"), "digests")
        return _with_roots(digests, block_levels).withColumn("verified", F.col("folded_root") == F.col("root"))

    return settled(build, "manifest")


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: ``-`` for a null, else length in bytes, a colon, and the value."""
    fields = []
    for value in (c.cast("string") for c in columns):
        size = F.octet_length(value).cast("string")
        fields.append(F.when(value.isNull(), "-").otherwise(F.concat(size, F.lit(":"), value)))
    return F.sha2(F.concat(*fields), 256)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents of a folder, checked against a copy with some changed lengths.

    In the copy, one more character is claimed for each document whose id's CRC-32 is
    divisible by 7.
    """
    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = read_documents(spark, data_dir).select(
        F.col("lang").alias("part_of"), F.col("doc_id").alias("item"), digest(F.col("n_chars")).alias("digest"),
        F.when(changed, digest(F.col("n_chars") + 1)).alias("claimed"))
    return (manifest(rows.withColumn("claimed", F.coalesce("claimed", "digest")))
            .withColumnRenamed("item", "doc_id"))
