"""Language of a text by hierarchical discrimination.

A first set of linear support vector machines tells language families apart;
within a family, one machine for each pair of its languages votes. Related
languages are thus told apart by what differs between them alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playlens.llm.storage import bound_batches, read_documents
from playlens.llm.words import text_runs

#: Families of languages; any other language forms a family alone.
FAMILIES: Mapping[str, Sequence[str]] = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: Texts of each language that the machines are fitted on, about; chosen by a hash of their ids.
TEXTS_PER_LANGUAGE = 1500
#: Hash buckets of the letter sequences that serve as features.
FEATURES = 4096
UNKNOWN = "und"
_TEXTS_AT_ONCE = 256

# A-Z as a-z; digits, punctuation and white space all as a space.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)],
                   dtype=np.uint32)


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte sequences, one row for each text."""
    texts, letters = len(offsets) - 1, _LETTER[data]
    counts = np.zeros(texts * FEATURES)
    owner = np.repeat(np.arange(texts, dtype=np.int64) * FEATURES, np.diff(offsets))
    for length in (2, 3):
        n = len(letters) - length + 1
        if n <= 0:
            continue
        code = letters[:n].copy()
        for k in range(1, length):
            code = code * np.uint32(263) + letters[k:n + k]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        inside = owner[:n] == owner[length - 1:]
        counts += np.bincount((owner[:n] + code)[inside], minlength=len(counts))
    counts = counts.reshape(texts, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text"), _TEXTS_AT_ONCE):
            x = _features(data, offsets)
            at = np.arange(0, x.size + 1, FEATURES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(first, last - first), pa.ListArray.from_arrays(at, x.reshape(-1))],
                names=["lang", "x"])


@dataclass
class Vote:
    """Machines for every pair of some classes."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the class that wins most pairs, and how surely (0.5 to 1) it won the closest."""
        votes = np.zeros((len(x), len(self.classes)))
        least = np.full(votes.shape, np.inf)
        margins = x @ self.weights + self.bias
        for k, (a, b) in enumerate(itertools.combinations(range(len(self.classes)), 2)):
            for one, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                votes[:, one] += (margin > 0) + np.tanh(margin) * 1e-3
                least[:, one] = np.minimum(least[:, one], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * np.maximum(least[np.arange(len(x)), best], 0)))


@dataclass
class LanguageModel:
    families: Vote
    languages: list[Vote]


def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, for signs ``y``.

    Both classes weigh the same. Accelerated gradient steps on centred features.
    The last column of ``x`` is free for the bias; ``x`` is changed in place.
    """
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    centre = share @ x
    x -= centre
    x[:, -1] = 0.1
    way = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):
        way = x.T @ (share * (x @ way))
        largest = np.linalg.norm(way)
        way /= largest
    rate = np.float32(1 / (2.1 * largest + penalty))
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        short = np.maximum(np.float32(0), 1 - y * (x @ ahead))
        new = ahead - rate * (np.float32(penalty) * ahead - 2 * (x.T @ (share * y * short)))
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w[:-1].astype(np.float32), float(0.1 * w[-1] - centre[:-1] @ w[:-1])


def _fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
    """The machine that tells the first from the second class of one pair."""
    first = rows[["one", "other"]].iloc[0]
    x = np.zeros((len(rows), FEATURES + 1), dtype=np.float32)
    for i, features in enumerate(rows["x"]):
        x[i, :-1] = features
    weights, bias = _machine(x, np.where(rows["class"] == first["one"], 1.0, -1.0))
    return pd.DataFrame({"level": [rows["level"].iloc[0]], **first.to_frame().T.reset_index(drop=True),
                         "weights": [weights], "bias": [bias]})


def _fit_votes(rows: DataFrame, levels: Mapping[str, Sequence[str]]) -> dict[str, Vote]:
    """The vote of each level, from rows with ``lang``, ``family`` and features ``x``.

    Each pair of classes is fitted in a task of its own.
    """
    spark = rows.sparkSession
    pairs = [(level, one, other, name) for level, classes in levels.items()
             for one, other in itertools.combinations(sorted(classes), 2) for name in (one, other)]
    fitted = {}
    if pairs:
        # A row for each pair of languages: far smaller than one text's features.
        wanted = F.broadcast(spark.createDataFrame(pairs, "level string, one string, other string, class string"))
        level = F.when(F.col("level") == "", F.col("family")).otherwise(F.col("lang"))
        machines = (rows.join(wanted, level == F.col("class")).select("level", "one", "other", "class", "x")
                    .groupBy("level", "one", "other").applyInPandas(
                        _fit_pair, "level string, one string, other string, weights array<float>, bias double"))
        fitted = {(r.level, r.one, r.other): r for r in machines.collect()}
    votes = {}
    for level, classes in levels.items():
        own = [fitted[level, one, other] for one, other in itertools.combinations(sorted(classes), 2)]
        weights = np.array([r.weights for r in own], dtype=np.float32).reshape(len(own), FEATURES)
        votes[level] = Vote(sorted(classes), weights.T, np.array([r.bias for r in own], dtype=np.float32))
    return votes


def fit_languages(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit the machines on rows of ``documents`` with a ``lang``; None if there are none.

    About ``per_language`` texts of each language are used, chosen by a hash of
    ``doc_id``, so the choice depends on nothing but the ids.
    """
    bound_batches(documents.sparkSession)
    labelled = documents.where("lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    family_of = {lang: family_of.get(lang, lang) for lang in counts}

    def by_language(values: Mapping[str, object]) -> Column:
        return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")]

    share = by_language({lang: min(1.0, per_language / n) for lang, n in counts.items()})
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (sample.select("lang", "text").mapInArrow(_featured, "lang string, x array<float>")
            .select("lang", by_language(family_of).alias("family"), "x"))
    families: dict[str, list[str]] = {}
    for lang, family in family_of.items():
        families.setdefault(family, []).append(lang)
    votes = _fit_votes(rows, {"": list(families), **families})
    return LanguageModel(votes[""], [votes[family] for family in votes[""].classes])


def _told(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_runs(batch.column("text"), _TEXTS_AT_ONCE):
            x = _features(data, offsets)
            family, score = model.families.decide(x)
            lang = np.empty(len(x), dtype=object)
            for k, vote in enumerate(model.languages):
                own = np.flatnonzero(family == k)
                if len(own):
                    best, sure = vote.decide(x[own])
                    lang[own] = np.array(vote.classes, dtype=object)[best]
                    score[own] *= sure
            rest = batch.slice(first, last - first).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(lang, pa.string()),
                                              pa.array(score, pa.float64())],
                                             names=[*rest.schema.names, "lang_pred", "score"])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, from its whole text alone.

    Columns of these names are replaced. A text that is null or has no letter
    gets ``und`` and 0, as do all texts without a model.
    """
    bound_batches(documents.sparkSession)
    rows = documents.drop("lang_pred", "score")
    if model is None:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    nested = rows.select(F.struct("*").alias("row"), "text")
    schema = StructType([nested.schema["row"], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (nested.mapInArrow(partial(_told, model=model), schema).select("row.*", "lang_pred", "score")
            .withColumns({"lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
                          "score": F.when(has_letter, F.col("score")).otherwise(0.0)}))


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """``documents`` without the texts that have no language, and with ``lang`` as found in the text.

    Learns from the rows that have a ``lang``; if none has, all stay as they are.
    """
    model = fit_languages(documents)
    if model is None:
        return documents
    told = identify_languages(documents, model).where(F.col("lang_pred") != UNKNOWN)
    return told.withColumn("lang", F.col("lang_pred")).select(*documents.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the third of all ids that never serves for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents of a folder, learned from two thirds of those with a label."""
    documents = read_documents(spark, data_dir)
    model = fit_languages(documents.where(~held_out()))
    told = identify_languages(documents.select("doc_id", "text"), model)
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
