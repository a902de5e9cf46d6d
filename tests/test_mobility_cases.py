"""Hand-worked sightings: slots, the 60-minute rule, slot ends and rejects."""

import pytest

from footfall.operators import dwell as D
from footfall.sources.cell_records import parse_cell_records

T = "\t"


def pos(imsi, cell, time, day="20120912"):
    return (f"POS_{day}_000.txt", T.join([imsi, "imei", "1", cell, time]))


def net(imsi, cell, time, day="20120912"):
    return (f"NET_{day}_000.txt", T.join([imsi, "imei", cell, time, "apn", "1", "2", "http://x.example/"]))


def records(spark, rows):
    return parse_cell_records(spark.createDataFrame(rows, "file_name string, line string"))


def test_worked_case(spark):
    rows = [pos("u1", "A", "2012-09-12 08:00:00"), pos("u1", "B", "2012-09-12 08:20:00"),
            net("u1", "A", "2012-09-12 08:50:00"), pos("u1", "A", "2012-09-12 09:00:00"),
            pos("u1", "B", "2012-09-12 10:00:00"), net("u1", "C", "2012-09-12 11:01:00"),
            pos("u2", "C", "2012-09-12 23:30:00"),
            # A one-digit hour is accepted; its lone stay runs to 17:00, over 60 minutes, so it drops.
            pos("u3", "A", "2012-09-12 9:05:00"),
            # Rejects: short line, other day, garbage, bad time, trailing carriage return.
            ("POS_20120912_000.txt", "u4\timei"), pos("u4", "A", "2012-09-13 08:00:00"),
            pos("u4", "A", "garbage"), pos("u4", "A", "2012-09-12 xx"),
            pos("u4", "A", "2012-09-12 08:00:00\r")]
    got = {(r.imsi, r.cell, r.slot): r.minutes for r in D.dwell_time(records(spark, rows), "2012-09-12", "09-17-24").collect()}
    assert got == {("u1", "A", "00-09"): 30.0, ("u1", "B", "00-09"): 30.0, ("u1", "A", "09-17"): 60.0,
                   ("u2", "C", "17-24"): 30.0}
    rejects = {r.reason: r.n for r in D.reject_counts(records(spark, rows), "2012-09-12", "09-17-24").collect()}
    assert rejects == {"KEPT": 8, "LINESKIP": 1, "OUTOFTIMESKIP": 2, "TIMESKIP": 2}


def test_same_second_keeps_greatest_cell(spark):
    rows = [pos("u1", "A", "2012-09-12 08:00:00"), net("u1", "B", "2012-09-12 08:00:00"),
            pos("u1", "A", "2012-09-12 08:30:00"), pos("u1", "A", "2012-09-12 08:30:00")]
    got = {(r.cell, r.slot): r.minutes for r in D.dwell_time(records(spark, rows), "2012-09-12", "09-17-24").collect()}
    assert got == {("B", "00-09"): 30.0, ("A", "00-09"): 30.0}


def test_hours_past_last_cut_are_out_of_time(spark):
    rows = [pos("u1", "A", "2012-09-12 18:00:00")]
    rejects = {r.reason: r.n for r in D.reject_counts(records(spark, rows), "2012-09-12", "07-09-17").collect()}
    assert rejects == {"OUTOFTIMESKIP": 1}


def test_bad_cuts_raise():
    with pytest.raises(ValueError):
        D.parse_cuts("09-07-24")


def test_unknown_feed_raises(spark):
    with pytest.raises(Exception):
        records(spark, [("OTHER_1.txt", "a\tb\tc\td\te")]).collect()


def test_peak_load_ends_stays_before_new_ones_begin(spark):
    rows = [pos("u1", "A", "2012-09-12 10:00:00"), pos("u1", "B", "2012-09-12 10:30:00"),
            pos("u2", "A", "2012-09-12 10:30:00"), pos("u2", "B", "2012-09-12 11:00:00"),  # u1 leaves A as u2 comes
            pos("u1", "C", "2012-09-12 11:10:00"), net("", "C", "2012-09-12 23:30:00"), pos("u3", "C", "2012-09-12 23:45:00"),
            pos("u3", "C", "2012-09-12 23:45:00"), pos("u4", "D", "2012-09-12 12:00:00")]  # u4's only stay is too long
    got = {(str(r.day), r.cell): (r.peak_subscribers, str(r.peak_at)) for r in D.peak_load(records(spark, rows), "07-09-17-24").collect()}
    assert got == {("2012-09-12", "A"): (1, "2012-09-12 10:00:00"), ("2012-09-12", "B"): (1, "2012-09-12 10:30:00"),
                   ("2012-09-12", "C"): (2, "2012-09-12 23:45:00")}
