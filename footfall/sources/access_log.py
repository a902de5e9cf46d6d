"""Access-log source: raw lines to a typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import logline as L

REQUEST_COLUMNS = (
    "remote_addr", "remote_user", "time_local", "request", "status",
    "body_bytes_sent", "http_referer", "http_user_agent",
)


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed request fields and ``reject_reason`` to a table of raw lines.

    Lines with fewer than 12 fields are ``SHORT`` and keep every parsed field NULL.
    Otherwise ``STATUS`` marks a status that is not a 32-bit integer, is -1 or is at least
    400, and ``CRAWLER`` an agent carrying a crawler marker; valid rows have NULL.
    Other columns of ``lines`` pass through.

    The fields come out of a one-row ``inline`` over the split line.  Filters on them (every
    report filters on ``reject_reason``) cannot be pushed below the generator, so each line
    is split once instead of once per field the filter mentions.
    """
    f = F.col("_f")
    long_enough = F.size(f) >= L.MIN_FIELDS

    def keep(c, name):
        return F.when(long_enough, c).alias(name)

    fields = F.struct(
        keep(F.get(f, 0), "remote_addr"),
        keep(F.get(f, 1), "remote_user"),
        keep(F.substring(F.get(f, 3), 2, 1 << 30), "time_local"),
        keep(F.get(f, 6), "request"),
        keep(L.parse_int32(F.get(f, 8)), "status"),
        keep(L.parse_int64(F.get(f, 9)), "body_bytes_sent"),
        keep(F.get(f, 10), "http_referer"),
        keep(L.user_agent(f), "http_user_agent"),
        long_enough.alias("_long"),
    )
    parsed = (lines.withColumn("_f", L.fields(F.col(line_col)))
              .select(*lines.columns, F.inline(F.array(fields))))
    reason = (
        F.when(~F.col("_long"), "SHORT")
        .when(~L.status_ok(F.col("status")), "STATUS")
        .when(L.is_crawler(F.col("http_user_agent")), "CRAWLER")
    )
    return parsed.withColumn("reject_reason", reason).drop("_long")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Rows that pass the status and crawler rules (what every log report counts)."""
    return requests.filter(F.col("reject_reason").isNull())


def crawler_requests(requests: DataFrame) -> DataFrame:
    """Well-formed, successful rows whose agent is a crawler."""
    return requests.filter(F.col("reject_reason") == "CRAWLER")


def distinct_lines(access_log: DataFrame) -> DataFrame:
    """One row per (file_path, byte_offset): a re-shipped block adds nothing."""
    return access_log.dropDuplicates(["file_path", "byte_offset"])


def enrich_requests(requests: DataFrame) -> DataFrame:
    """Add the reporting dimensions: page, referrer domain, local time and hour key."""
    return requests.withColumns({
        "page": L.page(F.col("request")),
        "referer_domain": L.referer_domain(F.col("http_referer")),
        "ts": L.local_time(F.col("time_local")),
    }).withColumn("hour", F.date_format("ts", "yyyyMMddHH"))
