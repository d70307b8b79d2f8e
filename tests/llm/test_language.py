"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

from compare import data_dir
from playlens.llm import language
from playlens.llm.storage import read_documents


def test_accuracy_on_texts_not_learned_from(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in read_documents(spark, folder).select("doc_id", "lang").collect()}
    rows = language.document_languages(spark, folder).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(unseen) > 250
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)


def test_odd_texts_and_columns(spark):
    documents = read_documents(spark, data_dir("sf0.001"))
    model = language.fit_languages(documents)
    # Texts made up for the test.
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 34 !", 5), (None, "x", 5), (4, "漢字", 5), (4, "漢字", 5)],
                                "doc_id long, text string, score int")
    rows = language.identify_languages(odd, model).collect()
    assert sorted(r.lang_pred == "und" for r in rows) == [False] * 3 + [True] * 3
    assert {r.score for r in rows if r.lang_pred == "und"} == {0.0}
    assert language.identify_languages(odd.where("false"), model).collect() == []

    unlabelled = documents.withColumn("lang", documents["lang"].substr(9, 1)).where("lang is null or lang <> ''")
    assert language.fit_languages(unlabelled.where("lang is not null")) is None
    assert {r.lang_pred for r in language.identify_languages(odd, None).collect()} == {"und"}

    one = language.fit_languages(documents.where("lang = 'en'"))
    assert {r.lang_pred for r in language.identify_languages(odd, one).collect()} == {"und", "en"}


def test_rows_without_a_language_go_and_others_stay_whole(spark):
    documents = read_documents(spark, data_dir("sf0.001"))
    extra = spark.createDataFrame([(-1, "... 123", None, "s", 7), (-2, None, "en", "s", 0)], documents.schema)
    kept = language.keep_known_languages(documents.union(extra))
    assert kept.columns == documents.columns
    assert kept.drop("lang").exceptAll(documents.drop("lang")).count() == 0 and kept.count() == documents.count()
