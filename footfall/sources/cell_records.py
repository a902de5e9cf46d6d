"""Cell-record source: two tab-separated sighting feeds unified into one typed table.

``POS*`` files carry ``imsi, imei, update_type, cell, time``; ``NET*`` files carry
``imsi, imei, cell, time, apn, up, down, url``.  The feed is told apart by file name and
any other prefix is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Position (0-based) of imsi, imei, cell and time per feed.
FEED_LAYOUT = {
    "POS": {"imsi": 0, "imei": 1, "cell": 3, "time": 4},
    "NET": {"imsi": 0, "imei": 1, "cell": 2, "time": 3},
}

# Exactly ``yyyy-MM-dd H:mm:ss`` with a one- or two-digit hour; \z so that a trailing
# carriage return does not pass as a line end.
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def feed_of(file_name: Column) -> Column:
    """``POS`` or ``NET`` from the file name's prefix; any other name raises."""
    return (F.when(file_name.startswith("POS"), F.lit("POS"))
            .when(file_name.startswith("NET"), F.lit("NET"))
            .otherwise(F.raise_error(F.concat(F.lit("unknown sighting feed: "), file_name))))


def tab_fields(line: Column) -> Column:
    """Split on tabs, dropping trailing empty fields."""
    return F.split(F.regexp_replace(line, "\t+\\z", ""), "\t")


def parse_sighting_time(text: Column) -> Column:
    """The time when it is exactly ``yyyy-MM-dd H:mm:ss`` with a real date and hour 0-23."""
    return F.when(text.rlike(_TIME_SHAPE),
                  text.try_cast("timestamp_ntz"))


def parse_cell_records(records: DataFrame) -> DataFrame:
    """One typed row per input row: feed, imsi, imei, cell, time_raw, ts, reject_reason.

    A line too short to hold its feed's time field is ``LINESKIP`` with every parsed field
    NULL; a time that is not exactly ``yyyy-MM-dd H:mm:ss`` is ``TIMESKIP``.  The fields are
    produced by a one-row ``inline`` so later filters cannot re-split or re-parse each line.
    """
    pos = F.col("feed") == "POS"
    f = F.col("_f")

    def pick(name):
        return F.when(pos, F.get(f, FEED_LAYOUT["POS"][name])).otherwise(F.get(f, FEED_LAYOUT["NET"][name]))

    time_pos = F.when(pos, F.lit(FEED_LAYOUT["POS"]["time"])).otherwise(F.lit(FEED_LAYOUT["NET"]["time"]))
    long_enough = F.size(f) > time_pos

    def keep(c, name):
        return F.when(long_enough, c).alias(name)

    fields = F.struct(keep(pick("imsi"), "imsi"), keep(pick("imei"), "imei"), keep(pick("cell"), "cell"),
                      keep(pick("time"), "time_raw"), long_enough.alias("_long"))
    split = (records.withColumn("feed", feed_of(F.col("file_name"))).withColumn("_f", tab_fields(F.col("line")))
             .select(*records.columns, "feed", F.inline(F.array(fields))))
    timed = split.select(*split.columns, F.inline(F.array(F.struct(parse_sighting_time(F.col("time_raw")).alias("ts")))))
    return (timed.withColumn("reject_reason", F.when(~F.col("_long"), "LINESKIP").when(F.col("ts").isNull(), "TIMESKIP"))
            .drop("_long"))
