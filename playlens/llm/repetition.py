"""Repetition coverage: how much of a text lies in phrases and lines that it repeats."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playlens.llm.storage import bound_batches, read_documents
from playlens.llm.words import NOT_SPACE, Words, mixed, span_hashes, split_words, text_runs

#: Largest share (percent) of a text's word characters inside repeated phrases of so many words.
PHRASE_LIMITS: Mapping[int, int] = {5: 16, 6: 15, 8: 13, 10: 12}
#: Largest share (percent) of a text's word characters inside lines that it repeats.
LINE_LIMIT = 20
#: One line of up to so many words may occur twice, as a heading or a refrain does: it counts towards no limit.
SPARED_LINE_WORDS = 12
#: A text with fewer words fails, as does one with a larger percentage of words in repeated five-word phrases.
LEAST_WORDS, REPEATED_WORDS_PERCENT = 10, 20

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries occur twice or more within their text."""
    keys = mixed(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _in_repeated_phrase(words: Words, owner: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a phrase of ``length`` words that occurs twice or more in their text."""
    n = len(owner)
    covered = np.zeros(n, dtype=bool)
    if n < length:
        return covered
    total = np.zeros(n - length + 1, dtype=np.uint64)
    for k in range(length):
        total += words.keys[k:n - length + 1 + k] * np.uint64(2 * k + 3)
    whole = np.flatnonzero(owner[:n - length + 1] == owner[length - 1:])
    found = np.zeros(n + 1, dtype=np.int64)
    starts = whole[_repeated(owner[whole], total[whole])]
    np.add.at(found, starts, 1)
    np.add.at(found, starts + length, -1)
    return np.cumsum(found[:-1]) > 0


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every line of a run of texts."""
    breaks = np.flatnonzero(data == 10)
    start = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    end = np.append(start[1:] - 1, 0)
    last = np.append(owner[1:] != owner[:-1], True)
    end[last] = offsets[1:][owner[last]]
    return owner, start, end


def _measured(data: np.ndarray, offsets: np.ndarray, limits: Mapping[int, int]) -> dict[str, np.ndarray]:
    words = split_words(data, offsets, NOT_SPACE, fold_case=False)
    owner, texts = words.owner, len(offsets) - 1
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[words.end] - letters[words.start]

    def per_text(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, values, minlength=texts).astype(np.int64)

    line_of, start, end = _lines(data, offsets)
    first, after = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    some = after > first
    line_of, start, end, first, after = (x[some] for x in (line_of, start, end, first, after))
    hashes = span_hashes(data, start, end)
    again = _repeated(line_of, hashes)
    distinct = np.unique(mixed(hashes[again] + line_of[again].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                         return_index=True)[1]
    upto = np.concatenate([[0], np.cumsum(chars)])
    line_chars = upto[after] - upto[first]
    spared = again & (per_text(line_of[again]) == 2)[line_of] & (after - first <= SPARED_LINE_WORDS)
    edges = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(edges, first[spared], 1)
    np.add.at(edges, after[spared], -1)
    judged = np.cumsum(edges[:-1]) == 0
    out = {
        "n_words": words.counts,
        "word_chars": per_text(owner, chars),
        "n_symbols": per_text(np.searchsorted(offsets, np.flatnonzero(_SYMBOLS[data]), side="right") - 1),
        "n_dup_lines": per_text(line_of[again]) - per_text(line_of[again][distinct]),
        "repeated_line_chars": per_text(line_of[again], line_chars[again]),
        "judged_line_chars": per_text(line_of[again & ~spared], line_chars[again & ~spared]),
    }
    for length in {5, *limits}:
        covered = _in_repeated_phrase(words, owner, length)
        out[f"repeated_{length}_word_chars"] = per_text(owner[covered], chars[covered])
        out[f"judged_{length}_word_chars"] = per_text(owner[covered & judged], chars[covered & judged])
        if length == 5:
            out["n_repeat_words"] = per_text(owner[covered])
    return out


def _judged(batches: Iterator[pa.RecordBatch], limits: Mapping[int, int],
            names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text")):
            x = _measured(data, offsets, limits)
            x["base_failed"] = ((x["n_words"] < LEAST_WORDS)
                                | (100 * x["n_repeat_words"] > REPEATED_WORDS_PERCENT * x["n_words"]))
            failed = x["base_failed"] | (100 * x["judged_line_chars"] > LINE_LIMIT * x["word_chars"])
            for length, percent in limits.items():
                failed |= 100 * x[f"judged_{length}_word_chars"] > percent * x["word_chars"]
            x["kept"] = ~failed
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), *(pa.array(x[name]) for name in names[1:])],
                names=names)


def repetition_quality(documents: DataFrame, limits: Mapping[int, int] = PHRASE_LIMITS) -> DataFrame:
    """Measure each text's repetition and decide whether it is kept.

    Words end at white space and keep their case. Counts per row of
    ``documents``: words, their characters, symbols typical of markup, lines
    equal to an earlier one, words in repeated five-word phrases, and characters
    inside repeated lines and repeated phrases of each length in ``limits``.
    ``base_failed`` marks very short or heavily repeating texts; ``kept`` asks
    also that no coverage passes its limit, leaving out a single short line that
    occurs twice. A null text has no words and fails.
    """
    bound_batches(documents.sparkSession)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = ["repeated_line_chars", *(f"repeated_{length}_word_chars" for length in limits)]
    names = ["doc_id", *counts, "base_failed", "kept", *more]
    schema = ", ".join(f"{name} {'boolean' if name in ('base_failed', 'kept') else 'long'}" for name in names)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_judged, limits=dict(limits), names=names), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict of all documents of a folder."""
    return repetition_quality(read_documents(spark, data_dir))
