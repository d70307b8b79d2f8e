"""Long repeated passages of many texts: maximal repeats from an enhanced suffix array.

Passages are compared as bytes. Sorting every suffix of a corpus would take many
times its size, so the suffixes are dealt out first:

1. The smallest hash among the short strings of a window of ``least`` bytes is its
   anchor. Equal windows have equal anchors, wherever they stand. Neighbouring windows
   with the same anchor form one piece of text.
2. Pieces are counted by anchor and content. Only those whose anchor occurs again can
   hold a repeat, and equal ones count as one from here on, with their number.
3. All pieces of an anchor meet in one task, so every repeated window does. There the
   suffixes that can start a maximal repeat are sorted, with the lengths of their common
   prefixes. A scan with a stack finds the intervals of suffixes with a common prefix; those
   with different bytes to their left are the maximal repeats, each with all its occurrences.
4. Each document gets its repeats back from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import bound_batches, read_documents, settled, stored
from playlens.llm.words import RUN_BYTES, span_hashes, text_runs

LEAST_BYTES = 200
#: Length of the strings that can be anchors.
ANCHOR_BYTES = 64
#: Text that one suffix array covers; an anchor's pieces stay together.
ARRAY_BYTES = 1 << 20
#: Beyond so many different pieces, an anchor's windows are counted one by one.
MOST_PIECES = 4096

_PIECE = "key long, piece long, doc_id long, text_key long, start long, size int"


def pieces(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """First byte, size and anchor of each piece; none reaches over two texts."""
    short = min(ANCHOR_BYTES, least)
    if len(data) < least:
        return (np.empty(0, dtype=np.int64),) * 3
    at = np.arange(len(data) - short + 1)
    lowest = span_hashes(data, at, at + short) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    span, reach = 1, least - short + 1
    while 2 * span <= reach:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < reach:
        lowest = np.minimum(lowest[:span - reach], lowest[reach - span:])
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    long = np.diff(offsets) >= least
    edges[offsets[:-1][long]] += 1
    edges[offsets[1:][long] - least + 1] -= 1
    inside = np.cumsum(edges[:len(anchor)]) > 0
    new = np.diff(anchor, prepend=-1) != 0
    begins = np.flatnonzero(inside & (new | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    return begins, ends - begins + least, anchor[begins]


def _found_pieces(least: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All pieces of the texts, by the hashes of their anchors and contents."""
        for batch in batches:
            for first, last, data, offsets in text_runs(batch.column("text")):
                for cut in range(0, max(len(data) - least + 1, 1), RUN_BYTES):  # only a long text has several
                    part = data[cut:cut + RUN_BYTES + least - 1]
                    begins, sizes, anchors = pieces(part, np.clip(offsets - cut, 0, len(part)), least)
                    owner = np.searchsorted(offsets - cut, begins, side="right") - 1
                    rows = pa.array(first + owner)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(span_hashes(part, anchors, anchors + min(ANCHOR_BYTES, least)).view(np.int64)),
                        pa.array(span_hashes(part, begins, begins + sizes).view(np.int64)),
                        batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                        pa.array(begins + cut - offsets[owner]), pa.array(sizes.astype(np.int32)),
                    ], names=[field.split(" ")[0] for field in _PIECE.split(", ")])
    return found


@dataclass
class RepeatGroups:
    """Maximal repeats of some pieces of text.

    The suffixes at ``start`` stand in ascending order. Group ``i`` is a string of
    ``length[i]`` bytes, with which those from ``first[i]`` to ``last[i]`` begin.
    """

    start: np.ndarray
    first: np.ndarray
    last: np.ndarray
    length: np.ndarray

    def longest(self) -> np.ndarray:
        """Length of the longest repeat at each suffix."""
        found = np.zeros(len(self.start), dtype=np.int64)
        for i in np.argsort(self.length, kind="stable"):
            found[self.first[i]:self.last[i] + 1] = self.length[i]
        return found


def _starts(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, least: int) -> np.ndarray:
    """Where a maximal repeat can start: at repeated windows with different bytes to their left."""
    windows = np.maximum(np.diff(offsets) - least + 1, 0)
    owner = np.repeat(np.arange(len(copies)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows - offsets[:-1], windows)
    keys = span_hashes(data, at, at + least)
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    left = np.where(at == offsets[owner], -1, data[at - 1].astype(np.int64))[order]
    low, high = np.minimum.reduceat(left, heads), np.maximum.reduceat(left, heads)
    good = (np.add.reduceat(copies[owner][order], heads) > 1) & ((low < 0) | (low < high))
    return at[order[np.repeat(good, np.diff(heads, append=len(order)))]]


def _common(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the next."""
    found = np.minimum(end - start, np.roll(end - start, -1))[:-1]
    reach = np.arange(int(found.max(initial=0)))
    for k in range(0, len(found), 4096):
        rows = start[k:k + 4097]
        text = data[np.minimum(rows[:, None] + reach, len(data) - 1)]
        differ = text[:-1] != text[1:]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), len(reach))
        found[k:k + 4096] = np.minimum(found[k:k + 4096], first)
    return found


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, least: int) -> RepeatGroups:
    """Maximal repeats of at least ``least`` bytes in pieces of text, of which each stands for some copies.

    What is left of a piece counts as different from anything else.
    """
    start = _starts(data, offsets, copies, least) if len(data) else np.empty(0, dtype=np.int64)
    owner = np.searchsorted(offsets, start, side="right") - 1
    end, raw = offsets[owner + 1], data.tobytes()
    order = np.array(sorted(range(len(start)), key=lambda i: raw[start[i]:end[i]]), dtype=np.int64)
    start, owner, end = start[order], owner[order], end[order]
    left = np.where(start == offsets[owner], -1, data[start - 1].astype(np.int64)).tolist() if len(start) else []
    ahead = [*_common(data, start, end).tolist(), 0][:len(start)]
    own = np.where(copies[owner] > 1, end - start, 0).tolist()
    found: list[tuple[int, int, int]] = []
    stack: list[list[int]] = []  # open intervals: length, first suffix, byte to the left (-1: different ones)
    for i, (common, whole, side) in enumerate(zip(ahead, own, left)):
        first = i
        if whole > max(common, stack[-1][0] if stack else 0) and side < 0:
            found.append((i, i, whole))
        while stack and stack[-1][0] > common:
            length, first, other = stack.pop()
            side = side if side == other else -1
            if side < 0:
                found.append((first, i, length))
        if stack and stack[-1][0] == common:
            stack[-1][2] = side if side == stack[-1][2] else -1
        elif common >= least:
            stack.append([common, first, side])
    groups = np.array(found, dtype=np.int64).reshape(-1, 3)
    return RepeatGroups(start, groups[:, 0], groups[:, 1], groups[:, 2])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end; none reaches over two pieces."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    return (np.flatnonzero(inside & (edge[:-1] | ~before[:len(inside)])),
            np.flatnonzero(inside & (edge[1:] | ~after[:len(inside)])) + 1)


def _suffix_arrays(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[
        tuple[pa.RecordBatch, np.ndarray, np.ndarray, RepeatGroups]]:
    """Maximal repeats of pieces that come sorted by anchor; an anchor's pieces share a suffix array."""
    def solved() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, RepeatGroups]:
        rows = pa.concat_batches(kept)
        keys, marks = rows.column("key").to_numpy(), rows.column("piece").to_numpy()
        again = np.concatenate([[False], (keys[1:] == keys[:-1]) & (marks[1:] == marks[:-1])])  # of repeated rows
        rows = rows.filter(pa.array(~again))
        texts = rows.column("content").to_pylist()
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        return rows, data, offsets, maximal_repeats(data, offsets, rows.column("copies").to_numpy(), least)

    kept: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        keys = batch.column("key").to_numpy()
        total = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("content")).to_numpy())])
        begin = 0
        for head in np.flatnonzero(keys != np.concatenate([keys[:1] if last is None else [last], keys[:-1]])).tolist():
            if size + total[head] - total[begin] >= ARRAY_BYTES:
                kept.append(batch.slice(begin, head - begin))
                yield solved()
                kept, size, begin = [], 0, head
        kept.append(batch.slice(begin))
        size, last = size + total[-1] - total[begin], keys[-1]
    if kept:
        yield solved()


def _repeated_parts(least: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each piece that lie in a maximal repeat."""
        for rows, data, offsets, groups in _suffix_arrays(batches, least):
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, groups.start, 1)
            np.add.at(edges, groups.start + groups.longest(), -1)
            begins, ends = runs(np.cumsum(edges)[:-1] > 0, offsets)
            owner = np.searchsorted(offsets, begins, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(owner)), rows.column("piece").take(pa.array(owner)),
                 pa.array(begins - offsets[owner]), pa.array(ends - offsets[owner])],
                names=["key", "piece", "low", "high"])
    return found


def _members(least: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every occurrence of every maximal repeat, group by group."""
        for rows, data, offsets, groups in _suffix_arrays(batches, least):
            begins = groups.start[groups.first]
            names = span_hashes(data, begins, begins + groups.length).view(np.int64)
            for name, first, last, length in zip(names, groups.first, groups.last, groups.length):
                start = groups.start[first:last + 1]
                owner = np.searchsorted(offsets, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), name)), pa.array(np.full(len(start), length)),
                     rows.column("key").take(pa.array(owner)), rows.column("piece").take(pa.array(owner)),
                     pa.array(start - offsets[owner])], names=["repeat", "length", "key", "piece", "low"])
    return found


def _contents(least: int):
    names = ["key", "piece", "copies", "content", "low", "window"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of each wanted piece, or the hash of each of its windows if its anchor is crowded."""
        for batch in batches:
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = text.encode()
                rows = []
                for p in wanted:
                    content = data[p["start"]:p["start"] + p["size"]]
                    if p["crowded"]:
                        at = np.arange(len(content) - least + 1)
                        windows = span_hashes(np.frombuffer(content, dtype=np.uint8), at, at + least).view(np.int64)
                        rows += [(p["key"], p["piece"], p["copies"], None, k, window)
                                 for k, window in enumerate(windows.tolist())]
                    else:
                        rows.append((p["key"], p["piece"], p["copies"], content, None, None))
                kinds = [pa.binary() if name == "content" else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)
    return found


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _same(left: DataFrame, right: DataFrame) -> Column:
    return (left["text_key"] == right["text_key"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def _shared_pieces(documents: DataFrame, least: int, most: int) -> tuple[DataFrame, DataFrame]:
    """All pieces whose anchor occurs again, and the contents of the different ones among them."""
    found = stored(documents.mapInArrow(_found_pieces(least), _PIECE), "pieces")
    # Written first, so that Spark can split the join at a frequent anchor.
    again = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "anchors")
    shared = stored(found.join(again, "key", "left_semi"), "shared-pieces")
    first = F.min(F.struct("doc_id", "text_key", "start", "size")).alias("at")
    different = stored(shared.groupBy("key", "piece").agg(F.count(F.lit(1)).alias("copies"), first), "different-pieces")
    crowded = (different.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
               .select("key", (F.col("n") > most).alias("crowded")).where("crowded"))
    wanted = (different.join(crowded, "key", "left").groupBy("at.doc_id", "at.text_key")
              .agg(F.collect_list(F.struct("key", "piece", "copies", "at.start", "at.size", "crowded"))
                   .alias("wanted")))
    contents = documents.join(wanted, _same(documents, wanted)).select("text", "wanted").mapInArrow(
        _contents(least), "key long, piece long, copies long, content binary, low long, window long")
    return shared, stored(contents, "piece-contents")


def _by_anchor(contents: DataFrame) -> DataFrame:
    return (contents.where("content is not null").select("key", "piece", "copies", "content")
            .repartition("key").sortWithinPartitions("key", "piece"))


def repeat_groups(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Maximal repeats of at least ``least`` bytes, with all their occurrences.

    Returns a row for each occurrence: ``repeat`` (a hash of the repeated bytes), ``length``,
    ``doc_id`` and ``start``, both in bytes. What is longer than a piece of text is given piece by
    piece. Repeats may lie in others that occur less often. Null and short texts have none; rows
    that repeat an id and a text count as one another's copies.
    """
    def build() -> DataFrame:
        keyed = _keyed(documents)
        shared, contents = _shared_pieces(keyed, least, most=1 << 62)
        members = _by_anchor(contents).mapInArrow(
            _members(least), "repeat long, length long, key long, piece long, low long")
        return (shared.join(members, ["key", "piece"])
                .select("repeat", "length", "doc_id", (F.col("start") + F.col("low")).alias("start")))

    bound_batches(documents.sparkSession)
    return settled(build, "repeat-groups")


def _repeated_spans(documents: DataFrame, least: int, most: int) -> DataFrame:
    """The parts of each document that are repeats; they may overlap."""
    shared, contents = _shared_pieces(documents, least, most)
    parts = _by_anchor(contents).mapInArrow(_repeated_parts(least), "key long, piece long, low long, high long")
    windows = contents.where("content is null")
    again = stored(windows.groupBy("key", "window").agg(F.sum("copies").alias("n")).where("n > 1"), "windows")
    parts = parts.union(windows.join(again, ["key", "window"], "left_semi")
                        .select("key", "piece", "low", (F.col("low") + least).alias("high")))
    return (shared.join(parts, ["key", "piece"]).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"),
                                        (F.col("start") + F.col("high")).alias("high"))).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeats, and the runs of bytes that went."""
    for batch in batches:
        sizes, gone, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, merged = (text or "").encode(), []
            for low, high in sorted((span["low"], span["high"]) for span in spans or ()):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            sizes.append(len(data))
            gone.append([{"start": low, "end": high} for low, high in merged])
            kept.append(b"".join(data[a:b] for a, b in zip([0, *(high for _, high in merged)],
                                                           [*(low for low, _ in merged), len(data)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()),
             pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(documents: DataFrame, least: int = LEAST_BYTES, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Texts without all bytes that lie in a string of ``least`` bytes which occurs more than once.

    Texts are taken as UTF-8; an occurrence may overlap another, or stand in the same text, but
    not reach over two. All occurrences go, the first too, as judged on the texts as given. Returns
    for each row ``doc_id``, ``n_bytes`` of the text, ``removed`` (the runs of bytes that went, as
    ``start`` and ``end``) and ``kept``, the other bytes. A null text counts as empty. Rows that repeat
    a text are copies of one another, so nothing is left of a long one. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    keyed = _keyed(documents)
    spans = settled(lambda: _repeated_spans(keyed, least, most_pieces), "repeats")
    return (keyed.join(spans, _same(keyed, spans), "left").select(keyed["doc_id"], "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents of a folder without their repeated passages."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
