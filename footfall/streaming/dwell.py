"""Streaming dwell time: revise affected stays as sighting files (late ones included) arrive.

The stream's state holds the day's kept sightings of each (imsi, slot).  A micro-batch looks up
only the groups that it brings sightings for and computes their dwell minutes anew, so a late
record that splits an earlier stay replaces that group's old result.  Nothing else that is stored
is read.  Replaying a batch overwrites its own output, so restarts neither lose nor double-count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import dwell as D
from footfall.sources.cell_records import parse_cell_records
from footfall.streaming.common import latest_versions, run_available, table_stream, write_versions

GROUP = ["imsi", "slot"]


def group_dwell(groups: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """(imsi, slot, cells): minutes per cell of each group, null for a cell without a stay that counts.

    ``groups`` has imsi, slot, slot_end and all of the group's sightings (ts, cell).
    """
    kept = (groups.select(*GROUP, "slot_end", F.inline("sightings")).groupBy(*GROUP, "ts")
            .agg(F.max("cell").alias("cell"), F.max("slot_end").alias("slot_end")))
    counts = F.when(F.col("stay_seconds") <= max_gap_minutes * 60, F.col("stay_seconds"))
    return (D.stay_intervals(kept).groupBy(*GROUP, "cell").agg((F.sum(counts) / 60.0).alias("minutes"))
            .groupBy(*GROUP).agg(F.collect_list(F.struct("cell", "minutes")).alias("cells")))


def dwell_stream(records: DataFrame, work: str, date: str, cuts: str, max_gap_minutes: int = 60):
    """Run the dwell stream over ``records`` (file_name, line), keeping progress and results under ``work``."""
    kept = D.classify_sightings(parse_cell_records(records), date, cuts).filter(F.col("reason") == "KEPT")
    groups = kept.groupBy(*GROUP).agg(F.max("slot_end").alias("slot_end"), F.collect_set(F.struct("ts", "cell")).alias("sightings"))
    write = write_versions(os.path.join(work, "dwell"), GROUP)
    writer = groups.writeStream.outputMode("update").foreachBatch(lambda batch, i: write(group_dwell(batch, max_gap_minutes), i))
    return run_available(writer, os.path.join(work, "progress"))


def current_dwell(spark: SparkSession, work: str) -> DataFrame:
    """(imsi, cell, slot, minutes) from each group's latest result."""
    groups = latest_versions(spark, os.path.join(work, "dwell"), GROUP,
                             "imsi string, slot string, cells array<struct<cell: string, minutes: double>>")
    return (groups.select(*GROUP, F.inline("cells")).filter(F.col("minutes").isNotNull())
            .select("imsi", "cell", "slot", "minutes"))


def streaming_dwell_table(spark: SparkSession, root: str, work: str, date: str, cuts: str) -> DataFrame:
    dwell_stream(table_stream(spark, root, "cell_records"), work, date, cuts)
    return current_dwell(spark, work)
