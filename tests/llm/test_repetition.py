"""Repetition counts against a plain version, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from compare import data_dir
from playlens.llm.repetition import PHRASE_LIMITS, repetition_quality
from playlens.llm.storage import read_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_line_chars",
         *(f"repeated_{n}_word_chars" for n in PHRASE_LIMITS)]


def covered(words, length):
    windows = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
    seen = Counter(windows)
    return {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(length)}


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    times = Counter(lines)
    chars = {n: sum(len(words[i]) for i in covered(words, n)) for n in PHRASE_LIMITS}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(times),
            len(covered(words, 5)), sum(len("".join(WORD.findall(line))) for line in lines if times[line] > 1),
            *(chars[n] for n in PHRASE_LIMITS))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_equal_a_plain_version(spark, scale):
    documents = read_documents(spark, data_dir(scale))
    want = sorted((r.doc_id, *plain(r.text)) for r in documents.collect() if r.doc_id is not None)
    got = repetition_quality(documents).where("doc_id is not null").select("doc_id", *NAMES)
    assert sorted(map(tuple, got.collect())) == want


def test_odd_texts_and_verdicts(spark):
    # Texts made up for the test.
    rng = random.Random(1)
    prose = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(300))
    texts = {1: None, 2: "", 3: "\n \n", 4: "a b c", 5: prose, 6: "buy it now or never " * 30,
             7: prose + "\n" + "\n".join(["the same long line again and again"] * 9), 8: "é# ü|\r\né# ü|\n\té# ü|",
             9: prose, 10: "x" * 3_000_000 + " " + prose}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as n_words")
    rows = {r.doc_id: r for r in repetition_quality(df).collect()}
    for doc_id, text in texts.items():
        assert tuple(rows[doc_id][name] for name in NAMES) == plain(text), doc_id
    assert {i for i, r in rows.items() if r.kept} == {5, 7, 9, 10}
    assert {i for i, r in rows.items() if r.base_failed} == {1, 2, 3, 4, 6, 8}
    assert repetition_quality(df.where("false")).collect() == []


def test_repeated_passages_and_lines_fail_below_the_base_limit(spark):
    # Texts made up for the test.
    rng = random.Random(2)

    def some(n):
        return " ".join(f"w{rng.randrange(10 ** 5, 10 ** 6)}" for _ in range(n))

    passage, line, other, menu = some(30), some(9), some(9), [some(3) for _ in range(10)]
    texts = {
        1: f"{some(150)} {passage} {some(130)} {passage}",  # 18 % in repeated phrases of ten words
        2: f"{some(150)} {passage[:191]} {some(150)} {passage[:191]}",  # 14 %
        3: "\n".join(f"{x}\n{some(7)}" for x in menu * 2),  # 30 % in repeated lines, no long phrase twice
        4: f"{line}\n{some(80)}\n{line}",  # 18 % in one short line
        5: f"{line}\n{other}\n{some(160)}\n{line}\n{some(5)}\n{other}",  # 18 % in two short lines
        6: f"{line}\n{some(150)} {passage[:191]}\n{some(150)} {passage[:191]}\n{line}",  # the line is spared, the passage isn't
        7: f"{some(300)} {passage[:79]} {some(100)} {passage[:79]}",  # 5 %
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repetition_quality(df).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {4, 7}
