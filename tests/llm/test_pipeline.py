"""The corpus pipeline: every stage takes effect on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from compare import data_dir
from playlens.llm.storage import read_documents, stored


def test_stages_in_order(spark):
    folder = data_dir("sf0.001")
    documents = read_documents(spark, folder)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    # Rows made up for the test: no letters, copies of one text, a benchmark passage, a clean text.
    clean = " ".join(f"clean{i}" for i in range(80))
    rows = [(9001, "123 !?", "en", "src0", 6), (9002, clean, None, "src0", 1), (9003, clean + " end", "en", "src1", 1),
            (9003, clean + " end", "en", "src1", 1), (9004, f"before {item} after", "en", "src0", 1), (9005, None, None, None, 0)]
    docs = stored(documents.union(spark.createDataFrame(rows, documents.schema)), "test")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.columns == documents.columns
        kept.append([r.doc_id for r in docs.select("doc_id").collect() if r.doc_id > 9000])
    assert sorted(kept[0]) == [9002, 9003, 9003, 9004]
    assert sorted(kept[1]) == [9002, 9004]
    assert kept[2] == [9002]
    assert set(kept[3]) <= {9002} and docs.count() > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()


def test_no_documents(spark):
    folder = data_dir("sf0.001")
    docs = read_documents(spark, folder).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test")
    assert docs.collect() == []


def test_token_files_keep_the_training_order(spark):
    """The sources' shares of the token files change over time as those of the mixture do."""
    documents = read_documents(spark, data_dir("sf0.01"))
    mixed = stored(corpus_pipeline.source_mixing(spark, documents, ""), "test")
    order = [r.doc_id for part in sorted(mixed.inputFiles()) for r in spark.read.parquet(part).collect()]
    got = corpus_pipeline.token_output(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in got] == order and order != sorted(order)
