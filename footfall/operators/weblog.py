"""Access-log reports.

Each report takes the parsed request table (see :mod:`footfall.sources.access_log`) and
is one aggregation: partial aggregates run before the shuffle, so a hot page, domain or
address never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions import logline as L
from footfall.session import stored
from footfall.sources.access_log import enrich_requests, valid_requests


def _with_client(df: DataFrame) -> DataFrame:
    """Rows with a non-empty client address."""
    return df.filter(F.length("remote_addr") > 0)


def page_views(requests: DataFrame) -> DataFrame:
    """Valid requests per page (query string removed); repeated rows count each time."""
    return (valid_requests(requests).select(L.page(F.col("request")).alias("page"))
            .groupBy("page").agg(F.count(F.lit(1)).alias("views")))


def unique_ips(requests: DataFrame) -> DataFrame:
    """Exact number of distinct non-empty client addresses among valid requests."""
    return (_with_client(valid_requests(requests)).select("remote_addr").distinct()
            .agg(F.count(F.lit(1)).alias("unique_ips")))


def total_bytes(requests: DataFrame) -> DataFrame:
    """64-bit sum of response bytes over valid requests with an address; 0 when none."""
    return (_with_client(valid_requests(requests))
            .agg(F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("total_bytes")))


def referer_unique_ips(requests: DataFrame) -> DataFrame:
    """Distinct client addresses (not hits) per referring domain."""
    return (_with_client(valid_requests(requests))
            .select(L.referer_domain(F.col("http_referer")).alias("referer_domain"), "remote_addr")
            .distinct()
            .groupBy("referer_domain").agg(F.count(F.lit(1)).alias("unique_ips")))


def referer_views(requests: DataFrame) -> DataFrame:
    """Valid requests per referring domain, repeated rows counted."""
    return (valid_requests(requests)
            .select(L.referer_domain(F.col("http_referer")).alias("referer_domain"))
            .groupBy("referer_domain").agg(F.count(F.lit(1)).alias("views")))


def browser_views(requests: DataFrame) -> DataFrame:
    """Valid requests per browser family, by the tests and precedence of ``BROWSER_TESTS``."""
    return (valid_requests(requests).select(L.browser(F.col("http_user_agent")).alias("browser"))
            .groupBy("browser").agg(F.count(F.lit(1)).alias("views")))


def user_agent_hits(requests: DataFrame, crawlers: bool = False) -> DataFrame:
    """Requests per raw agent string: valid rows, or crawler rows when ``crawlers``."""
    kept = (requests.filter(F.col("reject_reason") == "CRAWLER") if crawlers
            else valid_requests(requests))
    return (kept.select(F.col("http_user_agent").alias("user_agent"))
            .groupBy("user_agent").agg(F.count(F.lit(1)).alias("hits")))


def hourly_views(requests: DataFrame) -> DataFrame:
    """Valid requests per local clock hour, keyed ``yyyyMMddHH``; unparseable times drop."""
    ts = L.local_time(F.col("time_local"))
    return (valid_requests(requests).select(F.date_format(ts, "yyyyMMddHH").alias("hour"))
            .filter(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("views")))


def daily_summary(requests: DataFrame) -> DataFrame:
    """Per local day: views, distinct non-empty addresses and bytes of rows with an address.

    Views and bytes are summed once per (day, address) first, so a proxy that sends a
    large share of all lines is pre-aggregated before the per-day shuffle.
    """
    per_client = (valid_requests(requests)
                  .select(F.to_date(L.local_time(F.col("time_local"))).alias("day"),
                          "remote_addr", "body_bytes_sent")
                  .filter(F.col("day").isNotNull())
                  .groupBy("day", "remote_addr")
                  .agg(F.count(F.lit(1)).alias("views"), F.sum("body_bytes_sent").alias("bytes")))
    has_client = F.length("remote_addr") > 0
    return per_client.groupBy("day").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.when(has_client, 1)).alias("unique_ips"),
        F.coalesce(F.sum(F.when(has_client, F.col("bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def approx_unique_ips(requests: DataFrame, sketch_bits: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-empty addresses among valid requests."""
    return (_with_client(valid_requests(requests))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("remote_addr", sketch_bits)).cast("double").alias("estimated_unique_ips")))


def approx_referer_unique_ips(requests: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per referring domain."""
    return (_with_client(valid_requests(requests))
            .select(L.referer_domain(F.col("http_referer")).alias("referer_domain"), "remote_addr")
            .groupBy("referer_domain")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("remote_addr", sketch_bits)).cast("double").alias("estimated_unique_ips")))


VISITOR = ("remote_addr", "http_user_agent")


def page_requests(requests: DataFrame) -> DataFrame:
    """(remote_addr, http_user_agent, ts, page, body_bytes_sent, line) of valid requests with an address and a readable time."""
    return (_with_client(valid_requests(requests))
            .select(*VISITOR, L.local_time(F.col("time_local")).alias("ts"), L.page(F.col("request")).alias("page"),
                    "body_bytes_sent", F.struct("file_path", "byte_offset").alias("line")).filter(F.col("ts").isNotNull()))


def visit_pages(asked: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each (address, agent): a request over ``gap_minutes`` after the last one starts a new visit.

    ``asked`` holds the ``page_requests`` of every line once.  The result has one or more rows for each page of
    a visit, with its requests, bytes and first and last times.  A busy proxy's requests are never ordered in one
    task: visits are first found within each hour, and what is then ordered for a visitor is a few such parts an
    hour, which go on into the next where the gap between them is short enough.
    """
    most = gap_minutes * 60
    seconds = asked.groupBy(*VISITOR, "ts", "page").agg(
        F.count(F.lit(1)).alias("n"), F.sum("body_bytes_sent").alias("bytes"), F.min("line").alias("first"), F.max("line").alias("last"))

    def begin(start: str, end: str, within: WindowSpec) -> Column:
        """The row's start if it comes too long after the row before it, or is the first."""
        near = F.timestamp_diff("SECOND", F.lag(end).over(within), F.col(start)) <= most
        return F.when(~F.coalesce(near, F.lit(False)), F.col(start))

    hour = Window.partitionBy(*VISITOR, F.to_date("ts"), F.hour("ts")).orderBy("ts")
    parts = stored(seconds.withColumn("_begin", begin("ts", "ts", hour)).withColumn("part", F.max("_begin").over(hour))
                   .groupBy(*VISITOR, "part", "page").agg(
                       F.max("ts").alias("end"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"),
                       F.min(F.struct("ts", "first")).alias("first"), F.max(F.struct("ts", "last")).alias("last")), "visit-parts")
    whole = Window.partitionBy(*VISITOR).orderBy("part")
    visits = (parts.groupBy(*VISITOR, "part").agg(F.max("end").alias("end")).withColumn("_begin", begin("part", "end", whole))
              .select(*VISITOR, "part", F.max("_begin").over(whole).alias("session_start")))
    return parts.join(visits, [*VISITOR, "part"])


def visitor_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit (see :func:`visit_pages`): length, depth, bytes, entry and exit page."""
    return visit_pages(page_requests(requests), gap_minutes).groupBy(*VISITOR, "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("requests"), F.count_distinct("page").alias("pages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min_by("page", "first").alias("entry_page"), F.max_by("page", "last").alias("exit_page"))


def page_steps(asked: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(page, next_page, steps): how often another page was requested directly after a page, within a visit.

    A visitor's requests are ordered within each minute; only the first and last of every minute are ordered
    over the whole time, to find the steps from one minute into the next.
    """
    at = F.struct("ts", "line", "page")
    minute = [*VISITOR, F.date_trunc("minute", "ts").alias("minute")]
    rows = asked.select(*minute, at.alias("at"))
    inside = rows.select(F.col("at.page").alias("page"),
                         F.lead("at").over(Window.partitionBy(*VISITOR, "minute").orderBy("at"))["page"].alias("next_page"))
    ends = rows.groupBy(*VISITOR, "minute").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy(*VISITOR).orderBy("minute"))
    across = (ends.select("last", following.alias("next"))
              .filter(F.timestamp_diff("SECOND", F.col("last.ts"), F.col("next.ts")) <= gap_minutes * 60)
              .select(F.col("last.page").alias("page"), F.col("next.page").alias("next_page")))
    return (inside.unionByName(across).filter(F.col("page") != F.col("next_page"))
            .groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("steps")))


def page_flow(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per page: visits, entries, exits, bounces (visits of that page alone) and the page most often opened next.

    Ties go to the smaller next page; it is null, with 0 steps, where no other page ever follows.
    """
    asked = stored(page_requests(requests), "page-requests")
    visited = (visit_pages(asked, gap_minutes).groupBy(*VISITOR, "session_start", "page")
               .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    visits = visited.groupBy("page").agg(F.count(F.lit(1)).alias("visits"))
    ends = visited.groupBy(*VISITOR, "session_start").agg(
        F.min_by("page", "first").alias("entry"), F.max_by("page", "last").alias("exit"), F.count(F.lit(1)).alias("pages"))
    is_bounce = (F.col("pages") == 1).cast("bigint")
    roles = F.inline(F.array(F.struct(F.col("entry").alias("page"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), is_bounce.alias("bounce")),
                             F.struct(F.col("exit").alias("page"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).cast("bigint").alias("bounce"))))
    counts = ends.select(roles).groupBy("page").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces"))
    nexts = page_steps(asked, gap_minutes).groupBy("page").agg(
        F.min(F.struct((-F.col("steps")).alias("steps"), "next_page")).alias("next"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (visits.join(counts, "page", "left").join(nexts, "page", "left")
            .select("page", "visits", count("entries"), count("exits"), count("bounces"), F.col("next.next_page").alias("next_page"),
                    F.coalesce(-F.col("next.steps"), F.lit(0)).cast("bigint").alias("next_steps")))


NO_REFERER = ('"-"', '""', "-", "")


def failed_requests(requests: DataFrame) -> DataFrame:
    """Requests, visitors and the commonest referrer per page and status of 400 or more."""
    failed = (requests.filter(F.col("status") >= 400)
              .select(L.page(F.col("request")).alias("page"), "status", "http_referer", "remote_addr")
              .groupBy("page", "status", "http_referer", "remote_addr").agg(F.count(F.lit(1)).alias("n")))
    known = F.col("http_referer").isNotNull() & ~F.col("http_referer").isin(*NO_REFERER)
    by_referer = failed.groupBy("page", "status", "http_referer").agg(F.sum("n").alias("n"))
    total = by_referer.groupBy("page", "status").agg(
        F.sum("n").alias("requests"), F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "http_referer")))["http_referer"].alias("top_referer"))
    visitors = (failed.filter(F.length("remote_addr") > 0).groupBy("page", "status", "remote_addr").agg(F.lit(1))
                .groupBy("page", "status").agg(F.count(F.lit(1)).alias("visitors")))
    return (total.join(visitors, ["page", "status"], "left")
            .select("page", "status", "requests", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"), "top_referer"))


def reject_counts(requests: DataFrame) -> DataFrame:
    """Lines per outcome: SHORT, STATUS, CRAWLER or VALID."""
    return (requests.select(F.coalesce("reject_reason", F.lit("VALID")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))


__all__ = [
    "page_views", "unique_ips", "total_bytes", "referer_unique_ips", "referer_views",
    "browser_views", "user_agent_hits", "hourly_views", "daily_summary", "approx_unique_ips",
    "approx_referer_unique_ips", "reject_counts", "enrich_requests",
]


def enrich_devices(requests: DataFrame, agent_col: str = "http_user_agent", accept_col: str | None = None) -> DataFrame:
    """Add the 42 device flags of :mod:`footfall.functions.devices` as boolean columns."""
    from footfall.functions.devices import device_flags
    accept = F.col(accept_col) if accept_col else None
    return requests.withColumns(device_flags(F.col(agent_col), accept))


def device_tier_views(requests: DataFrame) -> DataFrame:
    """Valid requests per device tier: iphone, smartphone, other_phone or desktop."""
    from footfall.functions.devices import device_tier
    return (valid_requests(requests).select(device_tier(F.col("http_user_agent")).alias("tier"))
            .groupBy("tier").agg(F.count(F.lit(1)).alias("views")))
