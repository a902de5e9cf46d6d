"""Neighbourhoods and top-N selection.

Top-N uses ``row_number() <= n`` over a window; Spark plans a partial group limit before
the shuffle, so a user with many candidates sends only its best few rows.  Ties break by
the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.pairs import fewest_apart
from footfall.operators.similarity import axis_columns, nearest, symmetric
from footfall.operators.ties import comparable


def top_n(df: DataFrame, group: str, item: str, score: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` best rows per ``group`` by ``score`` descending, then ``item`` ascending."""
    w = Window.partitionBy(group).orderBy(F.desc(comparable(score)), F.asc(item))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def nearest_neighbours(sims: DataFrame, n: int = 2) -> DataFrame:
    """(user_id, rank, neighbour_id, similarity): each user's ``n`` most similar others,
    from a table of pairs ``a < b``."""
    both = symmetric(sims.select("a", "b", "similarity"))
    return top_n(both, "a", "b", "similarity", n).select(
        F.col("a").alias("user_id"), "rank", F.col("b").alias("neighbour_id"), "similarity")


def threshold_neighbours(sims: DataFrame, threshold: float) -> DataFrame:
    """(user_id, neighbour_id, similarity) in both directions for pairs at or above ``threshold``."""
    kept = sims.filter(F.col("similarity") >= threshold).select("a", "b", "similarity")
    return symmetric(kept).select(F.col("a").alias("user_id"), F.col("b").alias("neighbour_id"), "similarity")


def most_similar(prefs: DataFrame, method: str, n: int = 2) -> DataFrame:
    """``nearest_neighbours`` by a similarity, of which only each user's best few are ever shuffled."""
    return top_n(nearest(prefs, method, n), "a", "b", "similarity", n).select(
        F.col("a").alias("user_id"), "rank", F.col("b").alias("neighbour_id"), "similarity")


def cityblock_nearest(prefs: DataFrame, n: int = 2, axis: str = "user") -> DataFrame:
    """Exact top-``n`` city-block neighbours by ``s = 1 / (1 + na + nb - 2k)``, including entities with nothing in common."""
    near = fewest_apart(prefs, *axis_columns(axis), n).withColumn("similarity", 1.0 / (1.0 + F.col("apart")))
    return top_n(near, "a", "b", "similarity", n).select(F.col("a").alias("user_id"), "rank", F.col("b").alias("neighbour_id"), "similarity")
