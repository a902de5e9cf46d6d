import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.plans import streams
from footfall.plans import weblog as W
from footfall.sources.access_log import parse_access_log
from footfall.streaming import dwell as SD
from footfall.streaming import weblog as SW
from footfall.streaming.common import latest_versions, table_stream, write_versions
from tests.oracle import assert_same


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("query,sql,keys", [
    (streams.streaming_log_ingest, W.STREAMING_LOG_INGEST_SQL, ["file_path", "byte_offset"]),
    (streams.streaming_page_views, W.PAGE_VIEWS_SQL, ["page"]),
    (streams.streaming_hourly_views, W.STREAMING_HOURLY_VIEWS_SQL, ["hour_start"]),
    (streams.streaming_item_view_counts, W.STREAMING_ITEM_VIEW_COUNTS_SQL, ["item_id"]),
])
def test_stream_final_result_matches_sql(spark, sf0001, query, sql, keys):
    assert_same(query(spark, sf0001), sql, sf0001, keys=keys)


def test_ingest_and_page_views_survive_restart(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/access_log.parquet").select("file_path", "byte_offset", "line")
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "access_log")
    work = tempfile.mkdtemp(prefix="stream-state-")
    first.write.mode("append").parquet(src)
    SW.ingest_log_stream(table_stream(spark, root, "access_log"), f"{work}/table", f"{work}/ck-ingest")
    SW.running_page_views(table_stream(spark, root, "access_log"), f"{work}/views", f"{work}/ck-views")
    # More files arrive, one a re-shipped copy of earlier lines; the jobs restart from their progress.
    second.write.mode("append").parquet(src)
    first.limit(20).write.mode("append").parquet(src)
    SW.ingest_log_stream(table_stream(spark, root, "access_log"), f"{work}/table", f"{work}/ck-ingest")
    SW.running_page_views(table_stream(spark, root, "access_log"), f"{work}/views", f"{work}/ck-views")
    # A rerun with nothing new changes nothing.
    SW.ingest_log_stream(table_stream(spark, root, "access_log"), f"{work}/table", f"{work}/ck-ingest")
    everything = spark.read.parquet(src)
    want = parse_access_log(everything.dropDuplicates(["file_path", "byte_offset"])).select(*SW.INGEST_COLUMNS)
    got = spark.read.parquet(f"{work}/table").select(*SW.INGEST_COLUMNS)
    assert got.count() == want.count()
    assert rows(got) == rows(want)
    from footfall.operators.weblog import page_views
    assert rows(latest_versions(spark, f"{work}/views", ["page"])) == rows(page_views(parse_access_log(everything)))


def test_ingest_restarts_from_any_state(spark, tmp_path):
    """Made-up log lines; each state is one that a stopped run can leave."""
    line = '192.0.2.1 - - [17/Mar/2014:05:41:09 +0800] "GET /a HTTP/1.1" 200 10 "-" "Mozilla/5.0 Firefox/9.0"'
    schema = "file_path string, byte_offset bigint, line string"
    dated = spark.createDataFrame([("/logs/t/access.log.20140317", i, line) for i in range(100)], schema)
    undated = spark.createDataFrame([("/logs/t/access.log", i, line) for i in range(3)], schema)
    root, table = str(tmp_path / "in"), str(tmp_path / "table")
    dated.write.parquet(f"{root}/access_log.parquet")
    SW.append_new_lines(dated.limit(0), table)  # an empty first batch
    assert SW.read_ingested(spark, table).count() == 0
    os.makedirs(f"{table}/_temporary/0")  # a write that stopped before it published anything
    SW.append_new_lines(dated.filter("byte_offset < 50"), table)  # half of a file
    for _ in range(2):
        W.run_access_log_ingest(spark, root, table)
        assert SW.read_ingested(spark, table).count() == 100
    SW.append_new_lines(undated, table)
    SW.append_new_lines(undated, table)
    assert {(r.log_day, r["count"]) for r in SW.read_ingested(spark, table).groupBy("log_day").count().collect()} == {("20140317", 100), ("unknown", 3)}


def test_dwell_revises_stays_for_late_records(spark):
    root = tempfile.mkdtemp(prefix="dwell-test-")
    src = os.path.join(root, "cell_records")
    work = tempfile.mkdtemp(prefix="dwell-state-")
    schema = "file_name string, line string"
    t = "\t"
    day1 = [("POS_20120912_000.txt", t.join(["u1", "e", "1", "A", "2012-09-12 08:00:00"])),
            ("POS_20120912_000.txt", t.join(["u1", "e", "1", "A", "2012-09-12 08:50:00"])),
            ("NET_20120912_000.txt", t.join(["u2", "e", "C", "2012-09-12 23:30:00", "apn", "1", "2", "url"]))]
    # A late record in the next day's file splits u1's first stay.
    late = [("POS_20120913_000.txt", t.join(["u1", "e", "1", "B", "2012-09-12 08:20:00"]))]
    spark.createDataFrame(day1, schema).write.mode("append").parquet(src)
    SD.dwell_stream(table_stream(spark, root, "cell_records"), work, "2012-09-12", "09-17-24")
    before = {(r.imsi, r.cell, r.slot): r.minutes for r in SD.current_dwell(spark, work).collect()}
    assert before == {("u1", "A", "00-09"): 60.0, ("u2", "C", "17-24"): 30.0}
    spark.createDataFrame(late, schema).write.mode("append").parquet(src)
    SD.dwell_stream(table_stream(spark, root, "cell_records"), work, "2012-09-12", "09-17-24")
    after = {(r.imsi, r.cell, r.slot): r.minutes for r in SD.current_dwell(spark, work).collect()}
    assert after == {("u1", "A", "00-09"): 30.0, ("u1", "B", "00-09"): 30.0, ("u2", "C", "17-24"): 30.0}


def test_streaming_dwell_matches_batch(spark, sf001):
    from footfall.plans import mobility
    got = streams.streaming_dwell(spark, sf001)
    assert rows(got) == rows(mobility.cell_dwell_report(spark, sf001))


def test_batches_are_folded_once_they_outweigh_the_table(spark, tmp_path):
    out = str(tmp_path / "counts")
    write = write_versions(out, ["page"], fold_after=3)
    want = {}
    for batch in range(8):
        changed = {"/home": batch, f"/{batch}": batch}
        want |= changed
        frame = spark.createDataFrame(list(changed.items()), "page string, views bigint")
        write(frame, batch)
        write(frame, batch)  # replayed after a failure
        assert dict(map(tuple, latest_versions(spark, out, ["page"]).collect())) == want
    folds = sorted(os.listdir(f"{out}/folded"))
    assert folds[0] == "batch_id=2" and len(folds) > 1
    # folded batches aren't read any more
    spark.createDataFrame([("/0", -1)], "page string, views bigint").write.mode("overwrite").parquet(f"{out}/versions/batch_id=0")
    assert dict(map(tuple, latest_versions(spark, out, ["page"]).collect())) == want


def test_dwell_drops_a_cell_that_a_late_record_hides(spark, tmp_path):
    """Made-up sightings: the greater cell of the same second replaces the one known before."""
    root, work, t = str(tmp_path / "in"), str(tmp_path / "work"), "\t"
    for cell, want in (("A", {("A", 30.0)}), ("B", {("B", 30.0)})):
        line = t.join(["u1", "e", "1", cell, "2012-09-12 08:30:00"])
        spark.createDataFrame([("POS_20120912_000.txt", line)], "file_name string, line string").write.mode("append").parquet(f"{root}/cell_records")
        SD.dwell_stream(table_stream(spark, root, "cell_records"), work, "2012-09-12", "09-17-24")
        assert {(r.cell, r.minutes) for r in SD.current_dwell(spark, work).collect()} == want
