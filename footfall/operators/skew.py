"""Joins that stay balanced when one key makes a large share of the pairs.

An equi-join sends every row of a key to one task, which then makes as many pairs as the
product of the key's rows on both sides.  ``salted_join`` counts both sides per key and cuts
the square of every heavy key's pairs into tiles of bounded size: each left row gets a place
in one direction and is copied along the other, each right row the opposite way, so every
pair is made exactly once.  When no key is heavy the join is an ordinary one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import checkpoint_dir

# Pairs that one task may make of a single key.
TILE_PAIRS = 4_000_000
# Heavy keys up to this number are broadcast; more are joined like any table.
BROADCAST_KEYS = 100_000


def row_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key, as ``rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def heavy_keys(left: DataFrame, right: DataFrame | Column, keys: list[str], tile_pairs: int | None = None) -> DataFrame:
    """Keys that make over ``tile_pairs`` pairs, with their cuts ``_lcuts`` and ``_rcuts`` of each side.

    ``left`` and ``right`` hold ``row_counts``; ``right`` may be an upper bound instead.
    """
    pairs = tile_pairs or TILE_PAIRS
    side = math.sqrt(pairs)
    n = left.withColumnRenamed("rows", "_l").filter(F.col("_l").isNotNull())
    n = n.withColumn("_r", right) if isinstance(right, Column) else n.join(right.withColumnRenamed("rows", "_r"), keys)
    shorter = F.least(F.col("_l"), F.col("_r"))
    even = F.least(shorter.cast("double"), F.lit(side))
    # the shorter side is cut only once it is longer than a square tile's side
    l_tile = F.when(F.col("_l") <= F.col("_r"), F.lit(side)).otherwise(pairs / even)
    r_tile = F.when(F.col("_l") <= F.col("_r"), pairs / even).otherwise(F.lit(side))
    return (n.filter(F.col("_l").cast("double") * F.col("_r") > pairs)
            .select(*keys, F.ceil(F.col("_l") / l_tile).cast("int").alias("_lcuts"), F.ceil(F.col("_r") / r_tile).cast("int").alias("_rcuts")))


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], spread: list[str],
                left_rows: DataFrame | None = None, right_rows: DataFrame | Column | None = None,
                tile_pairs: int | None = None) -> DataFrame:
    """Inner equi-join on ``keys`` in which no task makes much more than ``tile_pairs`` pairs of a key.

    ``spread`` names left columns whose hash places a row; right rows are placed by all their
    other columns.  ``left_rows`` and ``right_rows`` give the ``row_counts`` where they can be
    had more cheaply than from the tables; for the right an upper bound will do.
    """
    checkpoint_dir(left.sparkSession)
    heavy = heavy_keys(row_counts(left, keys) if left_rows is None else left_rows,
                       row_counts(right, keys) if right_rows is None else right_rows, keys, tile_pairs).checkpoint()
    found = heavy.count()
    if not found:
        return left.join(right, keys)
    if found <= BROADCAST_KEYS:
        heavy = F.broadcast(heavy)

    def placed(df: DataFrame, by: list[str], own: str, other: str) -> DataFrame:
        cuts = {c: F.coalesce(F.col(c), F.lit(1)) for c in ("_lcuts", "_rcuts")}
        return (df.join(heavy, keys, "left")
                .withColumn(own, F.pmod(F.xxhash64(*by), cuts[f"{own}cuts"]).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), cuts[f"{other}cuts"] - 1)))
                .drop("_lcuts", "_rcuts"))

    others = [c for c in right.columns if c not in keys]
    return placed(left, spread, "_l", "_r").join(placed(right, others, "_r", "_l"), [*keys, "_l", "_r"]).drop("_l", "_r")
