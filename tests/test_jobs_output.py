"""Jobs that write text or tables: layouts, refusal to overwrite, and reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.plans import mobility, recommend, text, weblog
from footfall.sources.preferences import read_preferences


def test_page_views_text_round_trip_and_no_overwrite(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "pv")
    weblog.run_page_views(spark, sf0001, out)
    lines = spark.read.text(out).select(F.split("value", "\t").alias("f"))
    got = {r.f[0]: int(r.f[1]) for r in lines.collect()}
    want = {r.page: r.views for r in weblog.page_views_report(spark, sf0001).collect()}
    assert got == want
    with pytest.raises(Exception):
        weblog.run_page_views(spark, sf0001, out)


def test_dwell_lines_and_rejects(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "dwell")
    rejects = mobility.run_dwell(spark, sf0001, out, "2013-01-09", "07-09-17-24")
    parts = [r.value.split("|") for r in spark.read.text(out).collect()]
    assert all(len(p) == 4 for p in parts)
    assert len(parts) == mobility.cell_dwell_report(spark, sf0001).count()
    assert sorted(rejects.collect()) == sorted(mobility.sighting_rejects(spark, sf0001).collect())


def test_cooccurrence_output_replaces(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "scores")
    recommend.run_cooccurrence(spark, sf0001, out)
    recommend.run_cooccurrence(spark, sf0001, out)
    n = spark.read.text(out).count()
    assert n == recommend.cooccurrence_recommendation_scores(spark, sf0001).count()


def test_tokenize_text_and_failed_count(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "tok")
    failed = text.run_tokenize(spark, sf0001, out).first()[0]
    assert failed == text.corpus_tokenize(spark, sf0001).filter("failed").count()
    assert spark.read.text(out).count() == text.corpus_tokenize(spark, sf0001).count()


def test_batch_ingest_appends_only_new_files(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "requests")
    weblog.run_access_log_ingest(spark, sf0001, table)
    first = spark.read.parquet(table).count()
    weblog.run_access_log_ingest(spark, sf0001, table)
    assert spark.read.parquet(table).count() == first == weblog.access_log_ingest(spark, sf0001).count()


def test_read_preferences_tab_or_comma(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="prefs-"), "p.txt")
    with open(path, "w") as fh:
        fh.write("1,101,5.0\n1\t102\t3\n2,101\nbad,line,x\n")
    rated = {(r.user_id, r.item_id): r.rating for r in read_preferences(spark, path).collect()}
    assert rated == {(1, 101): 5.0, (1, 102): 3.0}
    boolean = {(r.user_id, r.item_id) for r in read_preferences(spark, path, boolean=True).collect()}
    assert boolean == {(1, 101), (1, 102), (2, 101)}
