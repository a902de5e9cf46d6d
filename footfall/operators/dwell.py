"""Subscriber dwell time from cell sightings.

The day is cut into half-open hour slots by a cut list such as ``07-09-17-24`` (slots
``00-07``, ``07-09``, ``09-17`` and ``17-24``).  Within each (subscriber, slot) one sighting
is kept per second, and each stay runs from a sighting to the next one, or for the last to
the slot's end.  Stays are credited to the cell where they start.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

OUTCOMES = ("KEPT", "LINESKIP", "OUTOFTIMESKIP", "TIMESKIP")


def parse_cuts(cuts: str) -> list[int]:
    """``'07-09-17-24'`` -> ``[7, 9, 17, 24]``; cuts must rise strictly within 1..24."""
    values = [int(c) for c in cuts.split("-")]
    if not values or any(b <= a for a, b in zip(values, values[1:])) or values[0] < 1 or values[-1] > 24:
        raise ValueError(f"cuts must rise strictly within 1..24: {cuts!r}")
    return values


def slot_labels(cuts: str) -> list[tuple[int, int, str]]:
    """(start hour, end hour, label) per slot."""
    bounds = [0] + parse_cuts(cuts)
    return [(a, b, f"{a:02d}-{b:02d}") for a, b in zip(bounds, bounds[1:])]


def _slot_of(hour: Column, cuts: str) -> tuple[Column, Column]:
    label, end = None, None
    for _, b, name in slot_labels(cuts):
        cond = hour < b
        label = F.when(cond, name) if label is None else label.when(cond, name)
        end = F.when(cond, F.lit(b)) if end is None else end.when(cond, F.lit(b))
    return label, end


def classify_sightings(sightings: DataFrame, date: str, cuts: str) -> DataFrame:
    """Add ``reason`` (LINESKIP, OUTOFTIMESKIP, TIMESKIP or KEPT), ``slot`` and ``slot_end``
    to parsed sightings (see :func:`footfall.sources.cell_records.parse_cell_records`).

    The date prefix is tested before the time is parsed, so a garbled time of another day
    is out of time; a kept time must be exactly ``date H:mm:ss``; hours at or past the last
    cut are out of time.
    """
    _dt.date.fromisoformat(date)
    raw = F.col("time_raw")
    ts = F.col("ts")
    hour = F.hour(ts)
    slot, end_hour = _slot_of(hour, cuts)
    reason = (F.when(raw.isNull(), "LINESKIP")
              .when(~raw.startswith(date), "OUTOFTIMESKIP")
              .when(ts.isNull(), "TIMESKIP")
              .when(slot.isNull(), "OUTOFTIMESKIP")
              .otherwise("KEPT"))
    midnight = F.lit(date).cast("date").cast("timestamp_ntz")
    return sightings.withColumns({
        "reason": reason,
        "slot": slot,
        "slot_end": F.timestamp_add("HOUR", end_hour, midnight),
    })


def daily_sightings(sightings: DataFrame, cuts: str) -> DataFrame:
    """Kept sightings of every date: as :func:`kept_sightings`, with ``slot`` a (day, slot) pair."""
    slot, end_hour = _slot_of(F.hour("ts"), cuts)
    day = F.to_date("ts")
    kept = sightings.filter(F.col("ts").isNotNull() & slot.isNotNull()).select(
        "imsi", "ts", "cell", F.struct(day.alias("day"), slot.alias("slot")).alias("slot"),
        F.timestamp_add("HOUR", end_hour, day.cast("timestamp_ntz")).alias("slot_end"))
    return kept.groupBy("imsi", "slot", "ts").agg(F.max("cell").alias("cell"), F.max("slot_end").alias("slot_end"))


def commuter_flows(sightings: DataFrame, cuts: str, home: str, work: str) -> DataFrame:
    """Subscribers per (home_area, work_area): the areas of their longest-used cells in two slots over all days."""
    cells = (dwell_seconds(stay_intervals(daily_sightings(sightings, cuts)))
             .groupBy("imsi", F.col("slot.slot").alias("slot"), "cell").agg(F.sum("seconds").alias("seconds")))
    main = cells.filter(F.col("slot").isin(home, work)).groupBy("imsi", "slot").agg(
        F.min_by("cell", F.struct(-F.col("seconds"), F.col("cell"))).alias("cell"))
    place = lambda slot: F.max(F.when(F.col("slot") == slot, F.substring_index("cell", "-", 1)))
    return (main.groupBy("imsi").agg(place(home).alias("home_area"), place(work).alias("work_area")).dropna(subset=["home_area", "work_area"])
            .groupBy("home_area", "work_area").agg(F.count(F.lit(1)).alias("subscribers")))


def peak_load(sightings: DataFrame, cuts: str, max_gap_minutes: int = 60) -> DataFrame:
    """(day, cell, peak_subscribers, peak_at): the most subscribers at a cell at once, and the first moment with that many.

    A subscriber is at one cell at a time, so a stay adds one to its cell's load when it starts and takes one off
    when it ends.  Changes are summed per second before they are ordered: a busy cell's day has at most 86,401.
    """
    stays = stay_intervals(daily_sightings(sightings, cuts)).filter(F.col("stay_seconds") <= max_gap_minutes * 60)
    start = F.struct(F.col("ts").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.timestamp_add("SECOND", F.col("stay_seconds"), F.col("ts")).alias("at"), F.lit(-1).alias("change"))
    changes = (stays.select(F.col("slot.day").alias("day"), "cell", F.inline(F.array(start, end)))
               .groupBy("day", "cell", "at").agg(F.sum("change").alias("change")))
    load = changes.withColumn("load", F.sum("change").over(Window.partitionBy("day", "cell").orderBy("at")))
    return load.groupBy("day", "cell").agg(F.max("load").alias("peak_subscribers"), F.min_by("at", F.struct(-F.col("load"), F.col("at"))).alias("peak_at"))


def kept_sightings(sightings: DataFrame, date: str, cuts: str, outcomes: Observation | None = None) -> DataFrame:
    """Kept sightings, one per (imsi, slot, second): the greatest cell in code-point order.

    ``outcomes`` observes the lines per outcome while they pass.
    """
    lines = classify_sightings(sightings, date, cuts)
    if outcomes is not None:
        lines = lines.observe(outcomes, *[F.count_if(F.col("reason") == r).alias(r) for r in OUTCOMES])
    kept = lines.filter(F.col("reason") == "KEPT")
    return (kept.groupBy("imsi", "slot", "ts")
            .agg(F.max("cell").alias("cell"), F.max("slot_end").alias("slot_end")))


def stay_intervals(kept: DataFrame) -> DataFrame:
    """Each kept sighting with ``stay_seconds`` up to the next one in its (imsi, slot).

    The window groups one subscriber's slot, which holds at most one row per second.
    """
    w = Window.partitionBy("imsi", "slot").orderBy("ts")
    nxt = F.coalesce(F.lead("ts").over(w), F.col("slot_end"))
    return kept.withColumn("stay_seconds", F.timestamp_diff("SECOND", F.col("ts"), nxt))


def dwell_seconds(stays: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Summed stay seconds per (imsi, cell, slot); stays over the gap are dropped."""
    return (stays.filter(F.col("stay_seconds") <= max_gap_minutes * 60)
            .groupBy("imsi", "cell", "slot").agg(F.sum("stay_seconds").alias("seconds")))


def dwell_time(sightings: DataFrame, date: str, cuts: str, max_gap_minutes: int = 60,
               outcomes: Observation | None = None) -> DataFrame:
    """Minutes per (imsi, cell, slot) for one day; ``outcomes`` observes the lines per outcome."""
    secs = dwell_seconds(stay_intervals(kept_sightings(sightings, date, cuts, outcomes)), max_gap_minutes)
    return secs.select("imsi", "cell", "slot", (F.col("seconds") / 60.0).alias("minutes"))


def reject_counts(sightings: DataFrame, date: str, cuts: str) -> DataFrame:
    """Lines per outcome for one date and cut list; repeated lines count each time."""
    return (classify_sightings(sightings, date, cuts).groupBy(F.col("reason"))
            .agg(F.count(F.lit(1)).alias("n")))


def anchor_cells(dwell: DataFrame) -> DataFrame:
    """Each (imsi, slot)'s cell with the most minutes (ties to the smaller cell) and its share."""
    return (dwell.groupBy("imsi", "slot").agg(
        F.min_by(F.struct("cell", "minutes"), F.struct(-F.col("minutes"), F.col("cell"))).alias("best"),
        F.sum("minutes").alias("total"))
        .select("imsi", "slot", F.col("best.cell").alias("cell"), F.col("best.minutes").alias("minutes"),
                (F.col("best.minutes") / F.col("total")).alias("share")))


def cell_occupancy(dwell: DataFrame) -> DataFrame:
    """Subscribers and total minutes per (cell, slot); ``dwell`` has one row per subscriber, cell and slot."""
    return dwell.groupBy("cell", "slot").agg(
        F.count("imsi").alias("subscribers"), F.sum("minutes").alias("minutes"))
