"""Mobility jobs over the raw ``cell_records`` table: typed sightings, reject counts, stays,
dwell minutes per subscriber, cell and slot, and the reports built on them.

The dwell job takes a date and a cut list as arguments; the defaults are the day and the
``07-09-17-24`` slots the network-planning reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators import dwell as D
from footfall.session import read_table, spread
from footfall.sources import sinks
from footfall.sources.cell_records import parse_cell_records

DATE = "2013-01-09"
CUTS = "07-09-17-24"


def sightings(spark: SparkSession, root: str) -> DataFrame:
    return parse_cell_records(spread(read_table(spark, root, "cell_records").select("file_name", "line")))


def cell_records_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as one typed table with a reject reason per line."""
    return sightings(spark, root).select("file_name", "feed", "imsi", "imei", "cell", "time_raw", "ts",
                                          "reject_reason")


def run_cell_records_ingest(spark: SparkSession, root: str, table: str) -> None:
    """Write both feeds as one typed table, split by feed; fails if ``table`` exists."""
    cell_records_ingest(spark, root).write.partitionBy("feed").parquet(table)


def sighting_rejects(spark: SparkSession, root: str, date: str = DATE, cuts: str = CUTS) -> DataFrame:
    """Lines per outcome of the dwell job's checks for one date and cut list."""
    return D.reject_counts(sightings(spark, root), date, cuts)


def subscriber_stays(spark: SparkSession, root: str, date: str = DATE, cuts: str = CUTS) -> DataFrame:
    """Each kept sighting with its stay up to the subscriber's next sighting in the slot."""
    stays = D.stay_intervals(D.kept_sightings(sightings(spark, root), date, cuts))
    return stays.select("imsi", "slot", "ts", "cell", "stay_seconds")


def cell_dwell_report(spark: SparkSession, root: str, date: str = DATE, cuts: str = CUTS) -> DataFrame:
    """Minutes per subscriber, cell and slot for one day."""
    return D.dwell_time(sightings(spark, root), date, cuts)


def subscriber_anchor_cells(spark: SparkSession, root: str, date: str = DATE, cuts: str = CUTS) -> DataFrame:
    """Each subscriber's main cell per slot and its share of the slot's minutes."""
    return D.anchor_cells(cell_dwell_report(spark, root, date, cuts))


def cell_slot_occupancy(spark: SparkSession, root: str, date: str = DATE, cuts: str = CUTS) -> DataFrame:
    """Subscribers present and minutes spent per cell and slot."""
    return D.cell_occupancy(cell_dwell_report(spark, root, date, cuts))


def commuter_flows(spark: SparkSession, root: str, cuts: str = CUTS, home: str = "00-07", work: str = "09-17") -> DataFrame:
    """Home-to-work flows between location areas over all recorded days."""
    return D.commuter_flows(sightings(spark, root), cuts, home, work)


def cell_peak_load(spark: SparkSession, root: str, cuts: str = CUTS) -> DataFrame:
    """The busiest moment of every cell and day, for capacity planning."""
    return D.peak_load(sightings(spark, root), cuts)


def run_dwell(spark: SparkSession, root: str, out: str, date: str, cuts: str) -> DataFrame:
    """Write ``imsi|cell|slot|minutes`` lines (failing on existing output) and return the lines
    per outcome, counted while they were written."""
    outcomes = Observation("outcomes")
    dwell = D.dwell_time(sightings(spark, root), date, cuts, outcomes=outcomes)
    sinks.write_lines(sinks.joined_lines(dwell, ["imsi", "cell", "slot", "minutes"], "|"), out)
    return spark.createDataFrame([(reason, n) for reason, n in outcomes.get.items() if n], "reason string, n bigint")


# Expected-result SQL (DuckDB) for the dwell family; SIGHTINGS_SQL parses and classifies lines.
SIGHTINGS_SQL = r"""
with raw as (
  select file_name, line, case when starts_with(file_name, 'POS') then 'POS' else 'NET' end as feed,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) as f
  from cell_records
), typed as (
  select file_name, feed,
         case when len(f) > (case when feed = 'POS' then 4 else 3 end) then f[1] end as imsi,
         case when len(f) > (case when feed = 'POS' then 4 else 3 end) then f[2] end as imei,
         case when len(f) > (case when feed = 'POS' then 4 else 3 end) then (case when feed = 'POS' then f[4] else f[3] end) end as cell,
         case when len(f) > (case when feed = 'POS' then 4 else 3 end) then (case when feed = 'POS' then f[5] else f[4] end) end as time_raw
  from raw
), parsed as (
  select *, case when regexp_full_match(time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 then try_strptime(time_raw, '%Y-%m-%d %H:%M:%S') end as ts
  from typed
), classified as (
  select *, case when time_raw is null then 'LINESKIP'
                 when not starts_with(time_raw, '2013-01-09') then 'OUTOFTIMESKIP'
                 when ts is null then 'TIMESKIP'
                 when hour(ts) >= 24 then 'OUTOFTIMESKIP'
                 else 'KEPT' end as reason,
            case when hour(ts) < 7 then '00-07' when hour(ts) < 9 then '07-09'
                 when hour(ts) < 17 then '09-17' when hour(ts) < 24 then '17-24' end as slot,
            timestamp '2013-01-09 00:00:00' + to_hours(case when hour(ts) < 7 then 7 when hour(ts) < 9 then 9
                 when hour(ts) < 17 then 17 else 24 end) as slot_end
  from parsed
), kept as (
  select imsi, slot, ts, max(cell) as cell, max(slot_end) as slot_end
  from classified where reason = 'KEPT' group by imsi, slot, ts
), stays as (
  select imsi, slot, ts, cell,
         cast(epoch(coalesce(lead(ts) over (partition by imsi, slot order by ts), slot_end)) - epoch(ts) as bigint) as stay_seconds
  from kept
), dwell as (
  select imsi, cell, slot, sum(stay_seconds) / 60.0 as minutes from stays where stay_seconds <= 3600
  group by imsi, cell, slot
)
"""

_DAILY_STAYS_SQL = SIGHTINGS_SQL.split("), classified as (")[0] + r"""
), once as (
  select imsi, ts, max(cell) as cell, case when hour(ts) < 7 then 0 when hour(ts) < 9 then 7 when hour(ts) < 17 then 9 else 17 end as slot
  from parsed where ts is not null group by imsi, ts
), stays as (
  select imsi, slot, cell, ts, epoch(coalesce(lead(ts) over (partition by imsi, date_trunc('day', ts), slot order by ts),
         date_trunc('day', ts) + to_hours(case slot when 0 then 7 when 7 then 9 when 9 then 17 else 24 end))) - epoch(ts) as seconds
  from once
"""

COMMUTER_FLOWS_SQL = _DAILY_STAYS_SQL + r"""
), main as (
  select imsi, slot, cell, row_number() over (partition by imsi, slot order by sum(seconds) desc, cell) as place
  from stays where seconds <= 3600 group by 1, 2, 3
)
select split_part(h.cell, '-', 1) as home_area, split_part(w.cell, '-', 1) as work_area, count(*) as subscribers
from main h join main w on h.imsi = w.imsi and h.slot = 0 and w.slot = 9 and h.place = 1 and w.place = 1 group by 1, 2
"""

CELL_PEAK_LOAD_SQL = _DAILY_STAYS_SQL + r"""
), kept as (select cast(ts as date) as day, cell, imsi, ts, ts + to_seconds(cast(seconds as bigint)) as until from stays where seconds <= 3600
), loads as (
  select m.day, m.cell, m.ts, count(distinct k.imsi) as load
  from (select distinct day, cell, ts from kept) m join kept k on k.day = m.day and k.cell = m.cell and k.ts <= m.ts and k.until > m.ts group by 1, 2, 3
)
select day, cell, max(load) as peak_subscribers, arg_max(ts, (load, -epoch(ts))) as peak_at from loads group by 1, 2
"""

SIGHTING_REJECTS_SQL = SIGHTINGS_SQL + "select reason, count(*) as n from classified group by reason"

SUBSCRIBER_STAYS_SQL = SIGHTINGS_SQL + "select imsi, slot, ts, cell, stay_seconds from stays"

CELL_DWELL_SQL = SIGHTINGS_SQL + "select imsi, cell, slot, minutes from dwell"

ANCHOR_CELLS_SQL = SIGHTINGS_SQL + r"""
select imsi, slot, cell, minutes, minutes / total as share from (
  select imsi, slot, cell, minutes, sum(minutes) over (partition by imsi, slot) as total,
         row_number() over (partition by imsi, slot order by minutes desc, cell) as rn
  from dwell) where rn = 1
"""

CELL_OCCUPANCY_SQL = SIGHTINGS_SQL + (
    "select cell, slot, count(distinct imsi) as subscribers, sum(minutes) as minutes from dwell group by cell, slot")

CELL_RECORDS_INGEST_SQL = SIGHTINGS_SQL + r"""
select file_name, feed, imsi, imei, cell, time_raw, ts,
       case when time_raw is null then 'LINESKIP' when ts is null then 'TIMESKIP' end as reject_reason
from parsed
"""
