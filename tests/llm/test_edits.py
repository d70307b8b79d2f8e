"""Token counts after edits equal those of the edited texts, encoded whole."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from compare import data_dir
from playlens.llm import edits
from playlens.llm.storage import read_documents
from playlens.llm.tokens import PieceEncoder, tokenizer_file

PARTS = ["'", "s", "re", "ll", " ", "   ", "\n", "\n\n", "word", " other", "É", "12", "!?", "'ve", "漢", "\xa0", "<|endoftext|>", "<|endof",
         "text|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_file())


@pytest.mark.parametrize("segment", [2, 64])
def test_random_edits(tokenizer, segment, monkeypatch):
    monkeypatch.setattr(edits, "SEGMENT", segment)
    rng, encoder = random.Random(segment), PieceEncoder(tokenizer_file())
    make = lambda n: "".join(rng.choice(PARTS) for _ in range(rng.randrange(n)))
    for _ in range(150):
        text = make(200)
        tree = edits.TokenTree(*edits._counted_pieces(encoder, text.encode()))
        raw = bytearray(text.encode())
        for _ in range(6):
            begin, end = sorted(rng.randrange(len(text) + 1) for _ in range(2))
            end, new = min(end, begin + 30), make(8)
            edit = len(text[:begin].encode()), len(text[:end].encode()), new.encode()
            edits.apply_edit(tree, raw, edit, encoder)
            text = text[:begin] + new + text[end:]
            assert raw.decode() == text
            assert tree.tokens == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
            assert tree.sums[1, 0] == len(raw)


def test_personal_data_of_a_table(spark, tokenizer):
    folder = data_dir("sf0.01")
    rows = {r.doc_id: r for r in edits.document_token_counts(spark, folder).collect()}
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    changed = 0
    for r in read_documents(spark, folder).collect():
        got = rows.pop(r.doc_id)
        if r.doc_id % 5 == 0 or got.n_edits:
            text = r.text.encode()
            for begin, end, new in edits._replacements(text, [(re.compile(p), new) for p, new in edits.PERSONAL]):
                text = text[:begin] + new + text[end:]
            assert (got.n_tokens, got.n_tokens_after) == (count(r.text), count(text.decode()))
            changed += got.n_edits > 0
    assert not rows and changed > 10


def test_odd_rows(spark, tokenizer):
    # Addresses and numbers made up for the test.
    texts = [(1, None), (2, ""), (3, "a@b.example"), (None, "call +49 30 1234 5678 or 10.0.0.1"), (4, "漢字 x@y.example 漢字"),
             (5, "word " * 200_000 + "me@home.example"), (3, "a@b.example")]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "0 as piece_bytes")
    counted = edits.count_pieces(df)
    got = edits.count_after_replacing(counted).collect()
    assert sorted(r.n_edits for r in got) == [0, 0, 1, 1, 1, 1, 2]
    assert next(r for r in got if r.doc_id == 5).bytes_encoded_again < 2000
    assert sum(r.n_tokens for r in got) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in texts)
    assert edits.count_after_replacing(edits.count_pieces(df.where("false"))).collect() == []
    assert isinstance(got[0].n_tokens, int) and np.all([r.n_tokens_after >= 0 for r in got])


def test_a_second_round_starts_from_stored_pieces(spark, tokenizer):
    # Made-up texts, with an address and an added token.
    texts = {1: "one<|endoftext|>two a@b.example " * 40, 2: None, 3: "ask a@b.example", 4: "nothing to do"}
    counted = edits.count_pieces(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rounds = [((rb"a@b.example", b"<|endof"),), ((rb"<\|endof ", b"<|endoftext|>"), (rb"two", b"2"))]
    for rules in rounds:
        counted = edits.count_after_replacing(counted, rules, keep=True).cache()
        for r in counted.collect():
            for pattern, new in rules:
                texts[r.doc_id] = texts[r.doc_id] and re.sub(pattern.decode(), new.decode(), texts[r.doc_id])
            assert r.text == texts[r.doc_id]
            assert r.n_tokens_after == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    again = {r.doc_id: r.bytes_encoded_again for r in counted.collect()}
    assert again[4] == 0
