"""Token counts that follow edits without encoding whole texts again.

A text's pieces (which its tokenizer encodes one by one) lie in segments, and a
tree above these holds the bytes and tokens of every part of the text. An edit
walks down the tree to its place, encodes anew what it touches, and corrects the
sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playlens.llm.storage import bound_batches, read_documents
from playlens.llm.tokens import PieceEncoder, piece_encoder, pieces, tokenizer_file
from playlens.llm.words import text_runs

#: Pieces in a segment, at first.
SEGMENT = 64
#: A piece can depend on so many characters after it, of up to four bytes each.
_AHEAD = 4 * 4

#: Personal data that texts are cleared of: e-mail addresses, IPv4 addresses and telephone numbers.
PERSONAL = (
    (rb"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", b"<email>"),
    (rb"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])", b"<ip>"),
    (rb"(?<![\w+])\+?\d{1,3}[ -]\(?\d{2,4}\)?(?:[ -]\d{2,4}){2,3}(?!\w)", b"<phone>"),
)

Edit = tuple[int, int, bytes]

_PIECES = ("text", "piece_bytes", "piece_tokens")
_COUNTS = "doc_id long, n_tokens long, n_edits long, n_tokens_after long, bytes_encoded_again long"


class TokenTree:
    """Bytes and tokens of a text's pieces, summed over a binary tree of segments."""

    def __init__(self, sizes: np.ndarray, tokens: np.ndarray):
        cuts = range(SEGMENT, len(sizes), SEGMENT)
        self.segments = list(zip(np.split(sizes, cuts), np.split(tokens, cuts)))
        self.width = 1 << (len(self.segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        for i, (size, token) in enumerate(self.segments):
            self.sums[self.width + i] = size.sum(), token.sum()
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of all pieces, from which the tree can be made again."""
        sizes, tokens = zip(*self.segments)
        return np.concatenate(sizes), np.concatenate(tokens)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, byte: int) -> tuple[int, int]:
        """The segment that holds a byte (or the last one), and the segment's first byte."""
        node, begin = 1, 0
        while node < self.width:
            left = int(self.sums[2 * node, 0])
            more = int(self.sums[2 * node + 1, 0])
            if byte - begin < left or not more:
                node = 2 * node
            else:
                node, begin = 2 * node + 1, begin + left
        return node - self.width, begin

    def replace(self, segment: int, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Put other pieces into a segment and correct all sums above it."""
        self.segments[segment] = sizes, tokens
        node = self.width + segment
        change = np.array([sizes.sum(), tokens.sum()]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def _counted_pieces(encoder: PieceEncoder, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of each piece of one text. An added token is a piece of its own."""
    if any(token in text for token in encoder.added):
        found = []
        for i, part in enumerate(re.split(b"(" + b"|".join(map(re.escape, encoder.added)) + b")", text)):
            found.append((np.array([len(part)]), np.array([1])) if i % 2 else _counted_pieces(encoder, part))
        return np.concatenate([sizes for sizes, _ in found]), np.concatenate([tokens for _, tokens in found])
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    start, strange = pieces(data, offsets)
    if strange.any():
        # The tokenizer itself tells where pieces with other characters end.
        spans = encoder.tokenizer.pre_tokenizer.pre_tokenize_str(text.decode())
        at = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text.decode()])])
        start = at[[span[0] for _, span in spans]]
    end = np.append(start[1:], len(text))
    return end - start, encoder.piece_ids(data, start, end)[0]


def apply_edit(tree: TokenTree, text: bytearray, edit: Edit, encoder: PieceEncoder) -> int:
    """Edit ``text`` and bring its tree up to date; returns how many bytes were encoded anew.

    The new pieces start at an old one that the edit can't reach, and go on until
    one ends where an old one did: from there on nothing has changed.
    """
    begin, end, new = edit
    first, at = tree.find(max(begin - _AHEAD, 0))
    last, last_at = tree.find(min(end + _AHEAD, len(text)))
    grown = len(new) - (end - begin)
    text[begin:end] = new
    while True:
        old = [np.concatenate([tree.segments[i][k] for i in range(first, last + 1)]) for k in (0, 1)]
        stop = at + int(old[0].sum())
        whole = stop + grown == len(text)
        ahead = min(stop + grown + (0 if whole else _AHEAD), len(text))
        while ahead < len(text) and text[ahead] & 0xC0 == 0x80:
            ahead += 1
        sizes, tokens = _counted_pieces(encoder, bytes(text[at:ahead]))
        ends = at + np.cumsum(sizes)
        fits = int(np.searchsorted(ends, stop + grown))
        if whole or (fits < len(ends) and ends[fits] == stop + grown):
            break
        last += 1
    keep = len(ends) if whole else fits + 1
    for i in range(first + 1, last + 1):
        tree.replace(i, sizes[:0], tokens[:0])
    tree.replace(first, sizes[:keep], tokens[:keep])
    return ahead - at


def _with_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(tokenizer)
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            start, strange = pieces(data, offsets)
            strange |= encoder.with_added(data, offsets)
            end = np.append(start[1:], len(data))
            owner = np.searchsorted(offsets, start, side="right") - 1
            plain = ~strange[owner]
            start, end, owner = start[plain], end[plain], owner[plain]
            sizes, tokens = (end - start).astype("<u4"), encoder.piece_ids(data, start, end)[0].astype("<u4")
            at = np.searchsorted(owner, np.arange(len(offsets)))
            out = [[x[a:b].tobytes() for a, b in zip(at, at[1:])] for x in (sizes, tokens)]
            for i in np.flatnonzero(strange):
                whole = _counted_pieces(encoder, data[offsets[i]:offsets[i + 1]].tobytes())
                out[0][i], out[1][i] = (x.astype("<u4").tobytes() for x in whole)
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, out)],
                                             names=[*rows.schema.names, "piece_bytes", "piece_tokens"])


def count_pieces(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` with the bytes and tokens of every piece, the leaves of a text's tree.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's file. A null
    text has no pieces.
    """
    bound_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_with_pieces, tokenizer=tokenizer or tokenizer_file()),
        "doc_id long, text string, piece_bytes binary, piece_tokens binary")


def _replacements(text: bytes, rules: Sequence[tuple[re.Pattern, bytes]]) -> list[Edit]:
    """Edits of a text from its end to its start; of those that overlap, the first rule's."""
    found: list[Edit] = []
    for pattern, new in rules:
        found += [(m.start(), m.end(), new) for m in pattern.finditer(text)
                  if all(m.end() <= a or b <= m.start() for a, b, _ in found)]
    return sorted(found, reverse=True)


def _edited(batches: Iterator[pa.RecordBatch], tokenizer: str,
            rules: Sequence[tuple[bytes, bytes]], keep: bool = False) -> Iterator[pa.RecordBatch]:
    encoder, compiled = piece_encoder(tokenizer), [(re.compile(pattern), new) for pattern, new in rules]
    for batch in batches:
        counts, kept = [], []
        for text, sizes, tokens in zip(*(batch.column(k) for k in _PIECES)):
            kept.append((text.as_py(), sizes.as_py(), tokens.as_py()) if keep else ())
            tokens = np.frombuffer(tokens.as_buffer(), "<u4").astype(np.int64)
            before, again = int(tokens.sum()), 0
            edits = _replacements(raw := text.as_buffer().to_pybytes(), compiled) if text.is_valid else []
            after = before
            if edits:
                tree, now = TokenTree(np.frombuffer(sizes.as_buffer(), "<u4").astype(np.int64), tokens), bytearray(raw)
                again = sum(apply_edit(tree, now, edit, encoder) for edit in edits)
                after = tree.tokens
                kept[-1] = (now.decode(), *(x.astype("<u4").tobytes() for x in tree.leaves())) if keep else ()
            counts.append((before, len(edits), after, again))
        columns = np.array(counts, dtype=np.int64).reshape(-1, 4).T
        kinds = (pa.string(), pa.binary(), pa.binary())
        more = [pa.array([row[k] for row in kept], kind) for k, kind in enumerate(kinds)] if keep else []
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns), *more],
            names=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "bytes_encoded_again", *_PIECES[:len(more)]])


def count_after_replacing(counted: DataFrame, rules: Sequence[tuple[bytes, bytes]] = PERSONAL,
                          tokenizer: str | None = None, keep: bool = False) -> DataFrame:
    """Token counts of texts before and after replacing what matches ``rules``.

    ``counted`` comes from ``count_pieces``. Rules are pairs of a byte pattern and
    its replacement. Also returns the number of edits and how many bytes had to be
    encoded again for them. With ``keep``, the edited texts and their pieces come along,
    so that the next edits can start from these instead of whole texts.
    """
    return counted.mapInArrow(
        partial(_edited, tokenizer=tokenizer or tokenizer_file(), rules=tuple(rules), keep=keep),
        _COUNTS + (", text string, piece_bytes binary, piece_tokens binary" if keep else ""))


def _counted_and_edited(batches: Iterator[pa.RecordBatch], tokenizer: str,
                        rules: Sequence[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    return _edited(_with_pieces(batches, tokenizer), tokenizer, rules)


def count_texts(documents: DataFrame, rules: Sequence[tuple[bytes, bytes]] = PERSONAL,
                tokenizer: str | None = None) -> DataFrame:
    """``count_pieces`` and ``count_after_replacing`` in one step, whose trees never leave their task."""
    bound_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_counted_and_edited, tokenizer=tokenizer or tokenizer_file(), rules=tuple(rules)), _COUNTS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents of a folder, as they are and without personal data."""
    return count_texts(read_documents(spark, data_dir))
