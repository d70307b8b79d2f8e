"""Predict the genre of tracks that come without one.

A naive Bayes model learns from what the catalogue says about tracks whose genre is
known: artist, tags, decade and audio features. It needs one pass over them, and
a track that lacks some of these still gets a prediction from the rest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import decade_label, split_bucket

UNKNOWN = "unknown"
#: Properties are hashed into so many numbers.
PROPERTIES = 1 << 16

_FEATURES = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence")


def _properties() -> Column:
    """What is known about a track, as words: its artist, decade and tags, and each feature in tenths."""
    tags = F.transform(F.split(F.lower("tags"), ","), lambda tag: F.concat(F.lit("tag "), F.trim(tag)))
    tenths = [F.concat(F.lit(f"{name} "), F.floor(F.col(name) * 10).cast("string")) for name in _FEATURES]
    single = F.array(F.concat(F.lit("artist "), "artist"), F.concat(F.lit("decade "), decade_label(F.col("year"))), *tenths)
    return F.array_compact(F.concat(single, F.coalesce(tags, F.array().cast("array<string>"))))


def split_known(m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tracks of the clean catalogue with a known genre: those to learn from, and a fifth to measure with.

    A track's part depends on its id alone. If that leaves nothing to learn from, all are learned from.
    """
    known = m.where(F.col("genre") != UNKNOWN)
    held_out = split_bucket(F.col("track_id"), buckets=5) == 0
    learned = known.where(~held_out)
    return (known, known.limit(0)) if learned.isEmpty() else (learned, known.where(held_out))


def train_genre_model(learned: DataFrame) -> PipelineModel | None:
    """A model that adds ``predicted_genre`` and ``probability`` to tracks; None without any to learn from."""
    if learned.isEmpty():
        return None
    rows = learned.select("genre", _properties().alias("properties"))
    labels = StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    hashing = HashingTF(inputCol="properties", outputCol="counts", numFeatures=PROPERTIES)
    bayes = NaiveBayes(featuresCol="counts", smoothing=0.1).fit(hashing.transform(labels.transform(rows)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=labels.labels)
    return PipelineModel([hashing, bayes, names])


def predict_genres(model: PipelineModel, tracks: DataFrame) -> DataFrame:
    """``track_id``, ``genre``, ``predicted_genre`` and ``confidence``, the model's probability for it."""
    found = model.transform(tracks.select("track_id", "genre", _properties().alias("properties")))
    return found.select("track_id", "genre", "predicted_genre",
                        F.array_max(vector_to_array("probability")).alias("confidence"))


def genre_accuracy(predicted: DataFrame, learned: DataFrame) -> DataFrame:
    """Shares of held-out tracks that the model gets right, and that the most frequent genre gets right."""
    most = learned.groupBy("genre").count().orderBy(F.desc("count"), "genre").first()
    one = predicted.agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg((F.col("genre") == F.col("predicted_genre")).cast("double")).alias("model"),
        F.avg((F.col("genre") == F.lit(most and most["genre"])).cast("double")).alias("most_frequent"))
    return one.unpivot(["tracks"], ["model", "most_frequent"], "method", "accuracy")
