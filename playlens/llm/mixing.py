"""Training mixtures whose source weights change over time.

Each source's weight moves in a straight line from the start of training to its
end. The area below it is the source's share of all words, and the part of the
area up to a moment is what training has asked of the source by then. A document
stands at the moment when the demand reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.ordering import in_order
from playlens.llm.storage import read_documents, settled, stored

#: Weights at the start and the end of training, given to the sources in turn.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Words of the mixture, as a share of those of all documents.
BUDGET = 1.5
#: No source is read more often.
MOST_PASSES = 2

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Words to take from each source, for ``source`` and ``source_size``.

    Sources in the order of their names' code points, null last, take the
    schedules in turn. They share the budget by mean weight; what a source can't
    give within ``MOST_PASSES`` passes is shared among the others the same way.
    ``trend`` is the relative change of the weight over time, from -1 to 1.
    """
    # One row for each source.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(SCHEDULES)
    start, end = (F.element_at(F.array(*(F.lit(x[k]) for x in SCHEDULES)), turn + 1) for k in (0, 1))
    sources = stored(sizes.select("source", "source_size", start.alias("start"), end.alias("end"))
                     .select("source", "source_size", ((F.col("start") + F.col("end")) / 2).alias("weight"),
                             ((F.col("end") - F.col("start")) / (F.col("end") + F.col("start"))).alias("trend"),
                             (F.col("source_size") * MOST_PASSES).cast("double").alias("most")), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * level
        taken, weight, n = sources.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)), F.count(F.when(above, 1))).first()
        if n == full or not weight:
            break
        level, full = (budget * total - taken) / weight, n
    return sources.select("source", "source_size", "trend",
                          F.least(F.col("most"), F.col("weight") * level).alias("target"))


def _moment(share: Column, trend: Column) -> Column:
    """When demand has reached ``share`` of a source's target, from 0 to 1.

    Solves ``trend * t ** 2 + (1 - trend) * t = share`` in a form that holds for a trend of 0.
    """
    return 2 * share / (1 - trend + F.sqrt(F.greatest(F.lit(0.0), (1 - trend) * (1 - trend) + 4 * trend * share)))


def training_moments(rows: DataFrame) -> DataFrame:
    """When training meets each row of ``rows`` (``row``, ``doc_id``, ``source``, ``size``).

    Adds ``source_size``, ``target``, ``at``, which differs for all rows, and ``moments``,
    which has an entry for each time that the row is taken. The documents of a source follow each other
    in an order that only their ids and ``row`` decide.
    """
    rows = in_order(rows.withColumn("turn", F.xxhash64("doc_id")), "source", "turn", "row", name="by-source")
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "source-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("n").alias("source_size")))
    of_part = (parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
               .select("p.source", "part", "earlier", "source_size", "target", "trend"))
    upto = Window.partitionBy("part", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(upto), F.lit(0)))
    joined = rows.alias("r").join(of_part.alias("q"), (F.col("r.part") == F.col("q.part"))
                                  & F.col("r.source").eqNullSafe(F.col("q.source")))
    middle = F.col("earlier") + F.col("ahead") + F.col("size") / 2
    shares = F.array(*((middle + k * F.col("source_size")) / F.col("target") for k in range(MOST_PASSES)))
    return joined.select(
        "row", "doc_id", "size", "source_size", "target", F.struct("r.part", "r.place").alias("at"),
        F.when(F.col("target") > 0, F.transform(F.filter(shares, lambda x: x < 1), lambda x: _moment(x, F.col("trend"))))
        .otherwise(F.array().cast("array<double>")).alias("moments"))


def count_words(text: str | Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` in training order, repeated or left out as the mixture asks.

    Rows with the same id, source and text are taken together.
    """
    row = F.xxhash64("doc_id", "source", "text").alias("row")
    sizes = (documents.select(row, "doc_id", "source", count_words("text").alias("size"))
             .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("source").alias("source"),
                                 F.sum("size").alias("size")))
    moments = settled(lambda: training_moments(sizes).select("row", F.explode("moments").alias("moment")), "moments")
    return (documents.select(row, F.struct("*").alias("document")).join(moments, "row")
            .orderBy("moment", "row").select("document.*"))


def training_positions(timed: DataFrame) -> DataFrame:
    """Sort every reading of the rows of ``training_moments`` into training order.

    Returns those rows with ``positions``, the numbers of their readings in that order from 0.
    """
    kept = ["doc_id", "size", "source_size", "target", "at"]
    readings = in_order(timed.select("row", *kept, F.explode_outer("moments").alias("moment")),
                        "moment", "row", "at", name="training-order")
    # Rows that are never read have no moment and come first; one row for each range of the order.
    parts = readings.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count("moment").alias("read"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    unread = F.sum(F.col("n") - F.col("read")).over(Window.partitionBy())
    parts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - unread).alias("first"))
    position = F.when(F.col("moment").isNotNull(), F.col("first") + F.col("place"))
    return (readings.join(F.broadcast(parts), "part").groupBy("at")
            .agg(*[F.first(c).alias(c) for c in kept[:-1]], F.sort_array(F.collect_list("moment")).alias("moments"),
                 F.sort_array(F.collect_list(position)).alias("positions")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes from each document of a folder, and when and where training meets it."""
    sizes = stored(read_documents(spark, data_dir).select("doc_id", "source", count_words("text").alias("size")), "sizes")
    taken = training_positions(training_moments(sizes.withColumn("row", F.xxhash64("doc_id", "size"))))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("positions")).alias("taken"), "moments", "positions")
