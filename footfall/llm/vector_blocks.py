"""Vectors in blocks of bounded size, and queries met with candidates block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with double components, without null ids, null vectors and null or non-finite components.

    Repeated rows count once; of different vectors with one id the least counts.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return whole.filter(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def in_blocks(vectors: DataFrame, rows: int, name: str, make: Callable[[np.ndarray, np.ndarray], dict[str, bytes]]) -> tuple[DataFrame, int]:
    """Deal vectors out to blocks of about ``rows`` by a hash of their id; each block becomes one row.

    ``make`` gets a block's ids in ascending order and its vectors, shorter ones padded with
    zeros, and returns the binary columns to keep.  Returns the blocks and their number.
    """
    blocks = max(1, math.ceil(vectors.count() / rows))
    columns = make(np.empty(0, np.int64), np.empty((0, 1)))

    def build(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        wide = max(map(len, block["embedding"]))
        matrix = np.array([np.pad(x, (0, wide - len(x))) if len(x) < wide else x for x in block["embedding"]], np.float64)
        return pd.DataFrame([{name: key[0], **make(block["vec_id"].to_numpy(np.int64), matrix)}])

    schema = ", ".join([f"{name} int", *(f"{c} binary" for c in columns)])
    return vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(name)).applyInPandas(build, schema), blocks


def meet(queries: tuple[DataFrame, int], candidates: tuple[DataFrame, int], search: Callable[[pd.Series, pd.Series], pd.DataFrame], score: str) -> DataFrame:
    """Run ``search`` on every block of queries with every block of candidates.

    A task holds one pair of blocks at a time.  ``search`` gets both rows and returns query_id,
    vec_id and score, the best few of the pair for each query.
    """
    (asked, n_asked), (given, n_given) = queries, candidates
    asked = asked.withColumn("candidates", F.explode(F.sequence(F.lit(0), F.lit(n_given - 1))))
    given = given.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))

    def run(_: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(left.iloc[0], right.iloc[0])

    return (asked.groupBy("queries", "candidates").cogroup(given.groupBy("queries", "candidates"))
            .applyInPandas(run, f"query_id long, vec_id long, score {score}"))


def ranked(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The first ``k`` of each query in the given order, ties to the smaller vec_id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def padded(matrix: np.ndarray, width: int) -> np.ndarray:
    """The matrix with zero columns up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix
