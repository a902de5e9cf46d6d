"""Streaming access-log jobs: ingest, running page views and event-time hourly views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import logline as L
from footfall.sources.access_log import parse_access_log, valid_requests
from footfall.streaming.common import _is_dir, latest_versions, run_available, table_stream, write_versions

INGEST_COLUMNS = ("file_path", "byte_offset", "remote_addr", "remote_user", "time_local", "request", "status",
                  "body_bytes_sent", "http_referer", "http_user_agent", "reject_reason")

# Stated so that days are never taken for numbers: a file without a date has the day ``unknown``.
INGEST_SCHEMA = ", ".join(f"{c} {({'byte_offset': 'bigint', 'status': 'int', 'body_bytes_sent': 'bigint'}).get(c, 'string')}"
                          for c in (*INGEST_COLUMNS, "log_day"))


def log_day(file_path):
    """The ``yyyyMMdd`` suffix of a log file name, the ingest table's partition."""
    return F.coalesce(F.nullif(F.regexp_extract(file_path, r"(\d{8})$", 1), F.lit("")), F.lit("unknown"))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed request table, also while it is empty or holds nothing but a stopped write."""
    return spark.read.schema(INGEST_SCHEMA).parquet(table)


def append_new_lines(batch: DataFrame, table: str) -> None:
    """Parse a batch of raw lines and append those whose (file_path, byte_offset) the
    table lacks.  Only the table's partitions for the batch's days are read, so the check
    stays proportional to the batch.  Replaying a batch appends nothing twice."""
    spark = batch.sparkSession
    parsed = (parse_access_log(batch.dropDuplicates(["file_path", "byte_offset"]))
              .select(*INGEST_COLUMNS).withColumn("log_day", log_day(F.col("file_path"))))
    if _is_dir(spark, table):
        days = [r[0] for r in parsed.select("log_day").distinct().collect()]
        existing = (read_ingested(spark, table).filter(F.col("log_day").isin(days))
                    .select("log_day", "file_path", "byte_offset"))
        parsed = parsed.join(existing, ["log_day", "file_path", "byte_offset"], "left_anti")
    parsed.write.mode("append").partitionBy("log_day").parquet(table)


def ingest_log_stream(lines: DataFrame, table: str, checkpoint: str):
    """Continuously parse raw lines into the typed request table at ``table``."""
    writer = lines.writeStream.foreachBatch(lambda b, _: append_new_lines(b, table))
    return run_available(writer, checkpoint)


def running_page_views(lines: DataFrame, out: str, checkpoint: str):
    """Keep per-page view counts current; every arriving valid row counts."""
    counts = (valid_requests(parse_access_log(lines)).select(L.page(F.col("request")).alias("page"))
              .groupBy("page").agg(F.count(F.lit(1)).alias("views")))
    return run_available(counts.writeStream.outputMode("update").foreachBatch(write_versions(out, ["page"])), checkpoint)


def hourly_views_stream(lines: DataFrame, out: str, checkpoint: str):
    """Per event-time hour counts.  No watermark: a late line still lands in its own hour,
    and the state holds one row per hour."""
    hour = F.date_trunc("hour", L.local_time(F.col("time_local"))).cast("timestamp_ntz")
    counts = (valid_requests(parse_access_log(lines)).select(hour.alias("hour_start"))
              .filter(F.col("hour_start").isNotNull())
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("views")))
    return run_available(counts.writeStream.outputMode("update").foreachBatch(write_versions(out, ["hour_start"])), checkpoint)


def streaming_log_ingest_table(spark: SparkSession, root: str, work: str) -> DataFrame:
    table = os.path.join(work, "requests")
    ingest_log_stream(table_stream(spark, root, "access_log"), table, os.path.join(work, "progress"))
    return read_ingested(spark, table).select(*[c for c in INGEST_COLUMNS if c != "remote_user"])


def streaming_page_views_table(spark: SparkSession, root: str, work: str) -> DataFrame:
    out = os.path.join(work, "views")
    running_page_views(table_stream(spark, root, "access_log"), out, os.path.join(work, "progress"))
    return latest_versions(spark, out, ["page"], "page string, views bigint")


def streaming_hourly_views_table(spark: SparkSession, root: str, work: str) -> DataFrame:
    out = os.path.join(work, "hours")
    hourly_views_stream(table_stream(spark, root, "access_log"), out, os.path.join(work, "progress"))
    return latest_versions(spark, out, ["hour_start"], "hour_start timestamp_ntz, views bigint")
