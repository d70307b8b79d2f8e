"""Log-likelihood of whole documents under a recurrent model and under word counts.

1. Words of all training documents are counted; a text's end counts as a word.
2. The most frequent words form the vocabulary of a recurrent model. All others
   fall into open classes by their last letters; the model predicts the class,
   and a word's share of the counts of its class does the rest.
3. The model is trained on every word of every training document, in parallel
   copies that are averaged after each round.
4. Every text is scored whole. Counts of frequent words are sent to the
   executors; those of rare ones are joined to the texts that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.recurrent import OPEN_CLASSES, VOCABULARY, Recurrent
from playlens.llm.storage import bound_batches, read_documents, settled, stored
from playlens.llm.words import Words, split_words, text_runs

#: Rounds of training; copies are averaged after each.
ROUNDS = 3
#: A word with at least this share of all training words is frequent, so there are no more than its inverse.
FREQUENT = 1 / (1 << 18)

#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0x5851F42D4C957F2D)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.int64)


def _with_ends(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and open classes of all words with an end after each text, and where each text begins."""
    last, previous = data[words.end - 1], data[np.maximum(words.end - 2, words.start)]
    kind = (_LOWER[last] * 31 + _LOWER[previous]) % OPEN_CLASSES
    keys = np.insert(words.keys, words.first[1:], _END)
    return keys, np.insert(kind, words.first[1:], 0), words.first + np.arange(len(words.first))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_runs(batch.column("text")):
            keys, kind, _ = _with_ends(data, split_words(data, offsets))
            distinct, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(kind[at], pa.int32()), pa.array(n, pa.int64())],
                names=["word", "kind", "n"])


@dataclass
class WordModel:
    """Counts of frequent words, totals of all, and the recurrent model."""

    vocabulary: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    open_totals: np.ndarray
    recurrent: Recurrent | None = None

    def symbols(self, keys: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """The recurrent model's symbol of each word."""
        order = np.argsort(self.vocabulary)
        ordered = self.vocabulary[order]
        if not len(ordered):
            return VOCABULARY + kind
        at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
        return np.where(ordered[at] == keys, order[at], VOCABULARY + kind)


def _as_symbols(batches: Iterator[pa.RecordBatch], model: WordModel) -> Iterator[pa.RecordBatch]:
    """Each whole text as 16-bit symbols."""
    for batch in batches:
        for _, _, data, offsets in text_runs(batch.column("text")):
            keys, kind, first = _with_ends(data, split_words(data, offsets))
            symbols = model.symbols(keys, kind).astype(np.int16)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(first) - 1, [
                None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(symbols)])], names=["symbols"])


def _trained(batches: Iterator[pa.RecordBatch], model: Recurrent) -> Iterator[pa.RecordBatch]:
    """The weights after a pass over a task's texts, and how many symbols these have."""
    n = 0
    for batch in batches:
        texts = batch.column("symbols").to_pylist()
        if texts:
            symbols = np.frombuffer(b"".join(texts), np.int16)
            model.train(symbols, np.cumsum([0, *map(len, texts)]) // 2)
            n += len(symbols)
    if n:
        flat = np.concatenate([x.reshape(-1) for x in model.arrays()])
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([flat.tobytes()])], names=["n", "weights"])


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of several weights, each as heavy as its number of symbols."""
    total, n = 0.0, 0
    for batch in batches:
        for one, weights in zip(batch.column("n").to_pylist(), batch.column("weights")):
            total, n = total + one * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64), n + one
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([(total / n).astype(np.float32).tobytes()])],
                                         names=["n", "weights"])


def _averaged(texts: DataFrame, model: Recurrent) -> Recurrent:
    """The mean of the weights of all tasks; the driver gets one row, however many there are."""
    schema = "n long, weights binary"
    trained = texts.mapInArrow(partial(_trained, model=model), schema)
    mean = trained.repartition(16).mapInArrow(_mean, schema).coalesce(1).mapInArrow(_mean, schema).first()
    if mean is None:
        return model
    ends = np.cumsum([x.size for x in model.arrays()])
    return Recurrent(*(x.reshape(old.shape) for x, old in zip(
        np.split(np.frombuffer(mean.weights, np.float32).copy(), ends[:-1]), model.arrays())))


def fit_word_model(training: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of the texts in ``training``, and the counts of all their words."""
    bound_batches(training.sparkSession)
    training = training.select("text")
    counts = stored(training.mapInArrow(_counted, "word long, kind int, n long")
                    .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.col("n").desc(), "word").limit(VOCABULARY).toPandas()
    frequent = counts.where(F.col("n") >= total * FREQUENT).select("word", "n").toPandas()
    frequent = pd.concat([frequent, top[["word", "n"]]]).drop_duplicates("word")
    by_kind = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()

    def of_kinds(rows: pd.DataFrame, values: pd.Series) -> np.ndarray:
        return np.bincount(rows["kind"], values, minlength=OPEN_CLASSES)

    open_counts = of_kinds(by_kind, by_kind["n"]) - of_kinds(top, top["n"])
    open_words = of_kinds(by_kind, by_kind["words"]) - np.bincount(top["kind"], minlength=OPEN_CLASSES)
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = WordModel(top["word"].to_numpy(np.int64).view(np.uint64), words[order],
                      frequent["n"].to_numpy(np.int64)[order], total, distinct, open_counts + open_words + 1)
    texts = stored(training.mapInArrow(partial(_as_symbols, model=model), "symbols binary"), "symbols")
    closed = np.zeros(VOCABULARY)
    closed[:len(top)] = top["n"]
    model.recurrent = Recurrent.from_counts(np.concatenate([closed, open_counts]))
    for _ in range(ROUNDS):
        model.recurrent = _averaged(texts, model.recurrent)
    return model, counts


def _looked_up(data: np.ndarray, offsets: np.ndarray, model: WordModel) -> tuple[np.ndarray, ...]:
    """What counts say of a run of texts: sizes, known words and scores of each text, then symbols and rare words."""
    keys, kind, first = _with_ends(data, split_words(data, offsets))
    texts, size = len(first) - 1, np.diff(first)
    owner, symbols = np.repeat(np.arange(texts), size), model.symbols(keys, kind)
    at = np.minimum(np.searchsorted(model.words, keys), max(len(model.words) - 1, 0))
    known = model.words[at] == keys if len(model.words) else np.zeros(len(keys), dtype=bool)
    count = np.zeros(len(keys))
    count[known] = np.log10(model.counts[at[known]] + 1)
    base = np.bincount(owner, count - np.log10(model.total + model.distinct + 1), minlength=texts)
    outside = np.flatnonzero(symbols >= VOCABULARY)
    share = count[outside] - np.log10(model.open_totals)[symbols[outside] - VOCABULARY]
    return (size, np.bincount(owner[known], minlength=texts), base,
            np.bincount(owner[outside], share, minlength=texts),
            np.bincount(owner[~known], minlength=texts), symbols.astype(np.int32), keys[~known].view(np.int64))


def _scored(batches: Iterator[pa.RecordBatch], model: WordModel) -> Iterator[pa.RecordBatch]:
    """Scores of whole texts but for the counts of their rare words, which are listed."""
    for batch in batches:
        runs = [_looked_up(data, offsets, model) for _, _, data, offsets in text_runs(batch.column("text"))]
        if not runs:
            continue
        size, known, base, share, rare, symbols, words = (np.concatenate(x) for x in zip(*runs))
        first, rare_first = (np.concatenate([[0], np.cumsum(x)]) for x in (size, rare))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("held_out"), pa.array(size, pa.int64()), pa.array(known, pa.int64()),
            pa.array(base), pa.array(share + model.recurrent.score(symbols, first) / np.log(10)),
            pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()), pa.array(words)),
        ], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10-probability of every whole text, learned from the rows that ``held_out`` doesn't mark.

    Words end at white space, A-Z equals a-z, and each text has an end as its
    last token; a null text has nothing else. ``base_score`` rates each token by
    its training count plus one, ``score`` by the recurrent model. ``n_known``
    counts the tokens that occur in training, ``train_tokens`` all those of training.
    """
    bound_batches(documents.sparkSession)
    return settled(lambda: _scores(documents.select("doc_id", "text", held_out.alias("held_out"))), "likelihoods")


def _scores(documents: DataFrame) -> DataFrame:
    model, counts = fit_word_model(documents.where("not held_out"))
    scored = stored(documents.mapInArrow(
        partial(_scored, model=model), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "base_score double, score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents of a folder; a seventh of them, by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_documents(read_documents(spark, data_dir), held_out)
