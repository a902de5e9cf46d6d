"""Streaming jobs run to completion over a table folder.

Each function streams its table from ``root`` with an ``availableNow`` trigger, keeping
progress and output in a fresh folder under the cluster's shared checkpoint root, and
returns the job's current result.  The streaming modules themselves take explicit folders,
so a long-running deployment resumes from its own progress after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.mobility import CUTS, DATE
from footfall.session import work_dir
from footfall.streaming import dwell, views, weblog


def streaming_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed request table built from the access log read as a stream."""
    return weblog.streaming_log_ingest_table(spark, root, work_dir(spark, "log-ingest"))


def streaming_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Running page views from the access log read as a stream."""
    return weblog.streaming_page_views_table(spark, root, work_dir(spark, "page-views"))


def streaming_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Event-time views per hour from the access log read as a stream."""
    return weblog.streaming_hourly_views_table(spark, root, work_dir(spark, "hourly-views"))


def streaming_item_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live view counters per posting from job views read as a stream."""
    return views.streaming_item_view_counts_table(spark, root, work_dir(spark, "item-views"))


def streaming_dwell(spark: SparkSession, root: str, date: str = DATE, cuts: str = CUTS) -> DataFrame:
    """Dwell minutes kept current as sighting files stream in."""
    return dwell.streaming_dwell_table(spark, root, work_dir(spark, "dwell"), date, cuts)
