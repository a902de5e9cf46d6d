"""Suggestions on a follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.neighbours import top_n
from footfall.operators.skew import salted_join


def follow_suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, suggested_id, common): accounts that most of those a user follows also follow.

    ``edges`` (src, dst) may hold repeats and self-follows; they add nothing.  Accounts already
    followed are left out before ranking, and ties go to the smaller id.
    """
    follows = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    through = salted_join(follows.select(F.col("dst").alias("w"), F.col("src").alias("user_id")),
                          follows.select(F.col("src").alias("w"), F.col("dst").alias("suggested_id")), ["w"], spread=["user_id"])
    common = (through.filter(F.col("user_id") != F.col("suggested_id")).groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("common"))
              .join(follows.select(F.col("src").alias("user_id"), F.col("dst").alias("suggested_id")), ["user_id", "suggested_id"], "left_anti"))
    return top_n(common, "user_id", "suggested_id", "common", n).select("user_id", F.col("rank").cast("int").alias("rank"), "suggested_id", "common")
