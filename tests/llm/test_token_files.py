"""Token files: the ids equal the tokenizer's own, and every document reads back."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from compare import data_dir
from playlens.llm.grammar import LEAST_COUNT, compress
from playlens.llm.storage import new_folder, read_documents
from playlens.llm.token_files import read_token_ids, token_file_contents, write_token_files
from playlens.llm.tokens import PieceEncoder, tokenizer_file
from playlens.llm.words import text_runs

SIGNS = ["'", "s", "t", "re", "ve", "m", "ll", "d", " ", "  ", "\n", "\t", "a", "Z", "é", "ß", "1", "²", "!", '"',
         "\xa0", "\x85", "漢", "😀", "’", "\x1c", "_", "я", "́", "\r\n", "<|endoftext|>", "͸"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_file())


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(2)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(25))) for _ in range(5000)]
    encoder = PieceEncoder(tokenizer_file())
    for first, last, data, offsets in text_runs(pa.array(texts)):
        ids, counts = encoder.encode(data, offsets)
        for text, own in zip(texts[first:last], np.split(ids, np.cumsum(counts)[:-1])):
            assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size", [0, 1, 2, 40, 3000, 100_000])
def test_grammar_gives_back_its_ids(size):
    rng = np.random.default_rng(size)
    ids, last = (rng.zipf(1.3, size) % 300).astype(np.uint32), rng.random(size) < 0.01
    last[-1:] = True
    symbols, ends, grammar = compress(ids, last, 300)
    assert np.array_equal(grammar.expand(symbols), ids)
    assert np.array_equal(np.cumsum(grammar.symbol_sizes(symbols))[ends], np.flatnonzero(last) + 1)
    assert size < 3000 or len(symbols) < 0.9 * size


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 50_000, 200)
    ids = np.concatenate([np.append(passage, rng.integers(0, 50_000, 9)) for _ in range(60)]).astype(np.uint32)
    last = np.arange(1, len(ids) + 1) % 209 == 0
    symbols, ends, grammar = compress(ids, last, 50_000)
    assert np.array_equal(grammar.expand(symbols), ids) and grammar.sizes.max() == 200
    pairs = np.stack([symbols[:-1], symbols[1:]])[:, ~ends[:-1]]
    assert np.unique(pairs, axis=1, return_counts=True)[1].max() < LEAST_COUNT


def expected(rows, tokenizer):
    start = 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_contents_of_a_table(spark, tokenizer):
    documents = read_documents(spark, data_dir("sf0.01"))
    path = new_folder(spark, "token-files")
    write_token_files(documents, path)
    files = spark.read.parquet(path)
    rows = sorted((r.doc_id, r.text) for r in documents.collect())
    assert sorted(map(tuple, token_file_contents(files).collect())) == list(expected(rows, tokenizer))
    some = read_token_ids(files).where("doc_id = 7").first()
    assert some.ids == tokenizer.encode(dict(rows)[7], add_special_tokens=False).ids + [0]


def test_odd_rows(spark, tokenizer):
    # Texts made up for the test.
    rows = [(None, "no id"), (1, None), (2, ""), (3, "same"), (3, "same"), (4, "long " * 300_000), (5, "漢字 text"),
            (6, "one<|endoftext|>two <|endoftext|>"), (7, "after")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as part", "0 as shard")
    path = new_folder(spark, "token-files")
    write_token_files(df, path)
    got = sorted(map(tuple, token_file_contents(spark.read.parquet(path)).collect()), key=lambda r: r[1])
    assert got == list(expected(rows, tokenizer))
    path = new_folder(spark, "token-files")
    write_token_files(df.where("false"), path)
    assert token_file_contents(spark.read.parquet(path)).collect() == []


def test_single_documents_are_read_by_themselves(spark):
    path = new_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir("sf0.001")), path)
    files = spark.read.parquet(path)
    everything = {r.doc_id: r.ids for r in read_token_ids(files).collect()}
    wanted = [*sorted(everything)[::37], -5]
    assert {r.doc_id: r.ids for r in read_token_ids(files, wanted).collect()} == {
        i: everything[i] for i in wanted if i in everything}
