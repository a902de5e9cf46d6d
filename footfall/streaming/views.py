"""Streaming job-view counters per posting."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.streaming.common import latest_versions, run_available, table_stream, write_versions


def pair_counters_stream(views: DataFrame, out: str, checkpoint: str):
    """Stateful counts per (item_id, user_id): views and last view time.

    Distinct viewers are not a streaming aggregate, so state is kept per pair and the
    per-posting counters are rolled up from the pair table when read.
    """
    pairs = (views.filter(F.col("item_id").isNotNull())
             .groupBy("item_id", "user_id")
             .agg(F.count(F.lit(1)).alias("views"), F.max("viewed_at").alias("last_viewed_at")))
    return run_available(pairs.writeStream.outputMode("update").foreachBatch(write_versions(out, ["item_id", "user_id"])), checkpoint)


def item_counters(spark: SparkSession, out: str) -> DataFrame:
    """(item_id, views, viewers, last_viewed_at) from the current pair counters."""
    pairs = latest_versions(spark, out, ["item_id", "user_id"],
                            "item_id bigint, user_id bigint, views bigint, last_viewed_at timestamp_ntz")
    return pairs.groupBy("item_id").agg(
        F.sum("views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("viewers"),
        F.max("last_viewed_at").alias("last_viewed_at"))


def streaming_item_view_counts_table(spark: SparkSession, root: str, work: str) -> DataFrame:
    out = os.path.join(work, "pairs")
    pair_counters_stream(table_stream(spark, root, "job_views"), out, os.path.join(work, "progress"))
    return item_counters(spark, out)
