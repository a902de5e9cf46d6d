"""Mix sources to target weights: take documents in random order up to each source's exact budget.

A document's place in its source's order is a hash of its id and text, so reruns agree.  The
budget's edge is found by range: words are summed per source and hash range, then only in the
range that the budget ends in.  Running totals never see more than one range of a source at a
time, and what comes back to the documents is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import checkpoint_dir

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
RANGE_BITS = 12
#: One row per source comes back to the documents; up to so many rows are sent to every task.
BROADCAST_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column = "text") -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from every source, given (source, source_size).

    Sources in code-point order, null last, have the given weights in turn and share all words
    by weight.  None gives more than ``max_epochs`` times its size; what it can't give the
    others share by weight in the same way.
    """
    ranked = sizes.withColumn("_weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1))
    ranked = ranked.withColumn("_most", F.col("source_size") * max_epochs)
    # Sources reach their most in the order of most / weight.  The words left to the others, per
    # weight, rise with each source that is full and fall after that, so the highest is the share.
    full_first = Window.orderBy(F.col("_most") / F.col("_weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = left / F.sum("_weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("_share", share)
            .withColumn("target", F.least(F.col("_most").cast("double"), F.col("_weight") * F.max("_share").over(everything)))
            .select("source", "source_size", "target"))


def budgets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where each source's budget ends, given the (source, key, size) of every document.

    Returns per source its size, target, whole epochs, the key at which the last, partial epoch
    ends, the words taken there and the words there in all (rows with one key are cut alike).
    The few rows are marked for broadcasting, so that a large source isn't joined in one task.
    """
    part = F.shiftright("key", 64 - RANGE_BITS)
    ranges = docs.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    sources = (sources.withColumn("_budget", F.round("target").cast("long"))
               .withColumn("epochs", F.coalesce(F.try_divide("_budget", "source_size").cast("long"), F.lit(0)))
               .withColumn("_rest", F.col("_budget") - F.col("epochs") * F.col("source_size")).drop("_budget")).checkpoint()
    edge = _edge(ranges, "part", sources.select("source", "_rest"))
    inside = docs.withColumn("part", part).join(
        edge.select(F.col("source").alias("_s"), F.col("part").alias("_p"), "_rest"),
        F.col("source").eqNullSafe(F.col("_s")) & (F.col("part") == F.col("_p")))
    wanted = edge.select("source", "_rest")
    last = (_edge(inside.groupBy("source", "key").agg(F.sum("size").alias("size")), "key", wanted)
            .select(F.col("source").alias("_s"), F.col("key").alias("last_key"), F.col("_rest").alias("last_words"), F.col("size").alias("last_size")))
    ends = (sources.join(last, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select("source", "source_size", "target", "epochs", "last_key", "last_words", "last_size")).checkpoint()
    return F.broadcast(ends) if ends.count() <= BROADCAST_SOURCES else ends


def _edge(sums: DataFrame, place: str, rest: DataFrame) -> DataFrame:
    """The row per source in which the running total of ``size`` reaches ``_rest``, with what is left to take there."""
    before = F.sum("size").over(Window.partitionBy("source").orderBy(place)) - F.col("size")
    wanted = rest.select(F.col("source").alias("_s"), "_rest")
    return (sums.withColumn("_before", before).join(wanted, F.col("source").eqNullSafe(F.col("_s")))
            .filter((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("size")))
            .select("source", place, "size", (F.col("_rest") - F.col("_before")).alias("_rest")))


def _placed(docs: DataFrame) -> DataFrame:
    """Source, place in the source's random order and words of every document, written once."""
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", _key().alias("key"), words().alias("size")).checkpoint()


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def taken_words(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that the mix takes of every document, repeats counted.

    The document at the edge of a budget gives just the words that are missing.  A null text
    has no words, null sources form a source, and repeated rows are taken alike.  Returns
    doc_id, size, source_size, target (of the source) and taken, a row per row of ``docs``.
    """
    placed = _placed(docs)
    ends = budgets(placed, weights, max_epochs).withColumnRenamed("source", "_s")
    part = (F.when(F.col("key") < F.col("last_key"), F.col("size"))
            .when(F.col("key") == F.col("last_key"), F.floor(F.col("size") * F.col("last_words") / F.col("last_size")))
            .otherwise(0))
    return (placed.join(ends, F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs") + part).cast("long").alias("taken")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: each document as often as its source's budget takes it, columns unchanged.

    Documents stay whole; the one at the edge of a budget is taken if half of it fits.
    """
    ends = budgets(_placed(docs), weights, max_epochs).select(F.col("source").alias("_s"), "epochs", "last_key", "last_words", "last_size")
    within = (F.col("_key") < F.col("last_key")) | (F.col("_key") == F.col("last_key")) & (2 * F.col("last_words") >= F.col("last_size"))
    copies = F.col("epochs") + F.when(within, 1).otherwise(0)
    return (docs.select(_key().alias("_key"), F.col("source").alias("_source"), F.struct("*").alias("row"))
            .join(ends, F.col("_source").eqNullSafe(F.col("_s")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*"))
