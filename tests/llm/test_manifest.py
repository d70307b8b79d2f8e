"""The hash tree and its proofs against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from compare import data_dir
from playlens.llm.manifest import document_manifest, manifest

LEAVES = "part_of string, item long, digest string, claimed string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """Root, and for each leaf its siblings from the leaf up: which side the leaf is on, and the sibling."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
    root, above = tree([digest("".join(run)) for run in runs])
    return root, [[(k, "".join(run[:k] + run[k + 1:])), *above[i]]
                  for i, run in enumerate(runs) for k in range(len(run))]


def expected(leaves: list[tuple]) -> list[tuple]:
    parts = sorted({x[0] for x in leaves}, key=lambda p: (p is not None, (p or "").encode()))
    members = [sorted((x for x in leaves if x[0] == part), key=lambda x: (x[1] is not None, x[1] or 0, x[2]))
               for part in parts]
    trees = [tree([x[2] for x in rows]) for rows in members]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for rows, (subroot, paths), top in zip(members, trees, above):
        for row, path in zip(rows, paths):
            folded = row[3]
            for side, sibling in path + top:
                folded = digest(sibling + folded if side else folded + sibling)
            proof = digest("".join(sibling for _, sibling in path + top))
            found.append((row[1], row[2], subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_a_recursive_tree(spark, levels):
    rows = [(part, item, digest(f"{part} {item}"), digest(f"{part} {item}{'!' * (item % 5 == 0)}"))
            for part, size in ((None, 3), ("a", 1), ("é", 37), ("z", 16), ("", 2)) for item in range(size)]
    rows += [("a", None, digest("no id"), digest("no id")), ("z", 3, *rows[-1][2:]), rows[-1], rows[-1]]
    got = manifest(spark.createDataFrame(rows, LEAVES), block_levels=levels).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_single_row_and_no_rows(spark):
    row = ("a", 1, digest("x"), digest("y"))
    assert [tuple(x) for x in manifest(spark.createDataFrame([row], LEAVES)).collect()] == expected([row])
    assert manifest(spark.createDataFrame([], LEAVES)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    def leaf(row, more: int = 0) -> str:
        n_chars = None if row.n_chars is None else row.n_chars + more
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}"
                  for v in (row.doc_id, row.source, row.lang, n_chars, row.text)]
        return digest("".join(values))

    documents = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()
    rows = [(d.lang, d.doc_id, leaf(d), leaf(d, crc32(str(d.doc_id).encode()) % 7 == 0)) for d in documents]
    got = document_manifest(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)
    assert 0 < sum(not row.verified for row in got) < len(got)
