"""From raw documents to token files: the stages of a training corpus.

Each stage takes what the one before it kept. Its result is written as a
Parquet table in the shared work folder and read again, so a stage never
computes an earlier one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import duplicates, language, leakage, mixing, token_files
from playlens.llm.storage import new_folder, read_documents, stored
from playlens.session import join_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each text's language; texts without one go."""
    return language.keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return leakage.drop_leaked(docs, spark.read.parquet(join_path(sf_dir, "benchmark.parquet")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources have the wanted shares."""
    return mixing.mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of training; returns where each document stands in them.

    ``docs`` is the table that source mixing has written, whose rows stand in that order.
    """
    path = new_folder(spark, "token-files")
    token_files.write_token_files(docs, path, order=token_files.stored_order())
    return token_files.token_file_contents(spark.read.parquet(path))


STAGES = [
    ("language ID", language_id),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
