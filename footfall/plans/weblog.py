"""Access-log jobs: each function reads the raw ``access_log`` table under a data folder and
returns one report.  ``run_*`` functions also write the report as text.

Every report parses lines the same way (see :func:`footfall.sources.access_log.parse_access_log`):
a line with under 12 space-separated fields is short; a status that is not a 32-bit integer,
is -1 or is at least 400 fails; an agent with a crawler marker is a crawler.  The rest are
valid requests, and repeated rows count each time unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import weblog as W
from footfall.session import read_table, spread
from footfall.sources import sinks
from footfall.sources.access_log import distinct_lines, parse_access_log, valid_requests


# Columns of the typed request table, after (file_path, byte_offset) and before reject_reason.
REQUEST_OUTPUT = ("remote_addr", "remote_user", "time_local", "request", "status",
                  "body_bytes_sent", "http_referer", "http_user_agent")


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests of every raw line (repeated rows kept)."""
    return parse_access_log(spread(read_table(spark, root, "access_log").select("file_path", "byte_offset", "line")))


def page_views_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests per page after dropping failed requests and crawlers."""
    return W.page_views(requests(spark, root))


def unique_visitors_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct client addresses among valid requests."""
    return W.unique_ips(requests(spark, root))


def traffic_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Total response bytes served to valid requests."""
    return W.total_bytes(requests(spark, root))


def referrer_visitors_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses per referring domain."""
    return W.referer_unique_ips(requests(spark, root))


def referrer_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests (hits) per referring domain."""
    return W.referer_views(requests(spark, root))


def browser_views_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per browser family."""
    return W.browser_views(requests(spark, root))


def agent_hits_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per raw agent string (crawlers are already excluded)."""
    return W.user_agent_hits(requests(spark, root))


def crawler_agent_hits(spark: SparkSession, root: str) -> DataFrame:
    """Requests per agent string for crawler traffic only."""
    return W.user_agent_hits(requests(spark, root), crawlers=True)


def hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per local clock hour, keyed yyyyMMddHH."""
    return W.hourly_views(requests(spark, root))


def daily_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Views, distinct visitors and bytes per local day."""
    return W.daily_summary(requests(spark, root))


def approx_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct client addresses, for very large logs."""
    return W.approx_unique_ips(requests(spark, root))


def approx_referrer_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct client addresses per referring domain."""
    return W.approx_referer_unique_ips(requests(spark, root))


def access_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines per outcome (SHORT, STATUS, CRAWLER, VALID)."""
    outcome = F.coalesce("reject_reason", F.lit("VALID")).alias("reject_reason")
    return W.reject_counts(requests(spark, root).select("file_path", "byte_offset", outcome).distinct())


def access_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed request table: one row per distinct (file_path, byte_offset)."""
    lines = distinct_lines(read_table(spark, root, "access_log").select("file_path", "byte_offset", "line"))
    return parse_access_log(lines).select("file_path", "byte_offset", *REQUEST_OUTPUT, "reject_reason")


def device_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each valid request line (once per file_path, byte_offset) with its 42 device flags."""
    valid = valid_requests(requests(spark, root)).select("file_path", "byte_offset", "http_user_agent")
    return W.enrich_devices(valid.distinct())


def device_tier_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per device tier."""
    return W.device_tier_views(requests(spark, root))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's visits with their length, depth, entry and exit page."""
    return W.visitor_sessions(_lines_once(spark, root))


def page_flow_report(spark: SparkSession, root: str) -> DataFrame:
    """How visitors move through the site: visits, entries, exits, bounces and the commonest next page of every page."""
    return W.page_flow(_lines_once(spark, root))


def failed_requests_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken pages and server errors per page and status, with the referrer that leads there most often."""
    return W.failed_requests(_lines_once(spark, root))


def _lines_once(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests without lines shipped again; equal keys are copies, so only parsed fields are compared."""
    return requests(spark, root).select("file_path", "byte_offset", "remote_addr", "time_local", "request", "status", "body_bytes_sent",
                                        "http_referer", "http_user_agent", "reject_reason").distinct()


# Text outputs of the report jobs: key<TAB>value lines, failing on an existing folder.

def run_page_views(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_lines(sinks.key_value_lines(page_views_report(spark, root), "page", "views"), out)


def run_unique_visitors(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_lines(unique_visitors_report(spark, root).select(F.col("unique_ips").cast("string").alias("value")), out)


def run_traffic_bytes(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_lines(traffic_bytes_report(spark, root).select(F.col("total_bytes").cast("string").alias("value")), out)


def run_referrer_visitors(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_lines(sinks.key_value_lines(referrer_visitors_report(spark, root), "referer_domain", "unique_ips"), out)


def run_browser_views(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_lines(sinks.key_value_lines(browser_views_report(spark, root), "browser", "views"), out)


def run_agent_hits(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_lines(sinks.key_value_lines(agent_hits_report(spark, root), "user_agent", "hits"), out)


# Expected-result SQL (DuckDB dialect) over the raw ``access_log`` table, stating what each
# report returns; tests compare the Spark reports with it.  PARSED_ACCESS_LOG_SQL is the
# shared parsing step: one row per raw line with its fields and outcome.
PARSED_ACCESS_LOG_SQL = r"""
with split_lines as (
  select file_path, byte_offset, string_split(rtrim(line, ' '), ' ') as f from access_log
), fields as (
  select file_path, byte_offset, len(f) >= 12 as ok,
         case when len(f) >= 12 then f[1] end as remote_addr,
         case when len(f) >= 12 then substr(f[4], 2) end as time_local,
         case when len(f) >= 12 then f[7] end as request,
         case when len(f) >= 12 and regexp_matches(f[9], '^[+-]?[0-9]+$') then try_cast(f[9] as integer) end as status,
         case when len(f) >= 12 and regexp_matches(f[10], '^[+-]?[0-9]+$') then try_cast(f[10] as bigint) end as body_bytes_sent,
         case when len(f) >= 12 then f[11] end as http_referer,
         case when len(f) = 12 then f[12] when len(f) > 12 then array_to_string(f[12:], ' ') || ' ' end as http_user_agent
  from split_lines
), parsed as (
  select *,
    case when not ok then 'SHORT'
         when status is null or status = -1 or status >= 400 then 'STATUS'
         when regexp_matches(http_user_agent, 'spider|Spider|bot|Bot|crawler|Crawler|Yahoo! Slurp|Mediapartners|ia_archiver') then 'CRAWLER'
    end as reject_reason,
    case when instr(request, '?') > 1 then split_part(request, '?', 1) else request end as page,
    case when length(http_referer) < 8 then http_referer
         else (case when instr(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/') > 1
                    then split_part(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/', 1)
                    else replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') end) end as referer_domain,
    try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') as ts
  from fields
), valid as (select * from parsed where reject_reason is null)
"""

PAGE_VIEWS_SQL = PARSED_ACCESS_LOG_SQL + "select page, count(*) as views from valid group by page"

UNIQUE_VISITORS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select count(distinct remote_addr) as unique_ips from valid where length(remote_addr) > 0")

TRAFFIC_BYTES_SQL = PARSED_ACCESS_LOG_SQL + (
    "select cast(coalesce(sum(body_bytes_sent), 0) as bigint) as total_bytes from valid where length(remote_addr) > 0")

REFERRER_VISITORS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select referer_domain, count(distinct remote_addr) as unique_ips from valid "
    "where length(remote_addr) > 0 group by referer_domain")

REFERRER_VIEWS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select referer_domain, count(*) as views from valid group by referer_domain")

BROWSER_VIEWS_SQL = PARSED_ACCESS_LOG_SQL + r"""
select browser, count(*) as views from (
  select case when contains(lower(http_user_agent), 'apple') then 'Safari'
              when contains(lower(http_user_agent), 'presto') then 'Opera'
              when contains(lower(http_user_agent), 'chrome') then 'Chrome'
              when contains(lower(http_user_agent), 'firefox') then 'FireFox'
              when contains(lower(http_user_agent), 'msie 10.0') then 'IE10'
              when contains(lower(http_user_agent), 'msie 9.0') then 'IE9'
              when contains(lower(http_user_agent), 'msie 8.0') then 'IE8'
              when contains(lower(http_user_agent), 'msie 7.0') then 'IE7'
              when contains(lower(http_user_agent), 'msie 6.0') or contains(lower(http_user_agent), 'msie 6.1') then 'IE6'
              else 'Other' end as browser
  from valid) group by browser
"""

AGENT_HITS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select http_user_agent as user_agent, count(*) as hits from valid group by http_user_agent")

CRAWLER_AGENT_HITS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select http_user_agent as user_agent, count(*) as hits from parsed "
    "where reject_reason = 'CRAWLER' group by http_user_agent")

HOURLY_PAGE_VIEWS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select strftime(ts, '%Y%m%d%H') as hour, count(*) as views from valid where ts is not null group by 1")

DAILY_TRAFFIC_SQL = PARSED_ACCESS_LOG_SQL + r"""
select cast(ts as date) as day, count(*) as views,
       count(distinct case when length(remote_addr) > 0 then remote_addr end) as unique_ips,
       cast(coalesce(sum(case when length(remote_addr) > 0 then body_bytes_sent end), 0) as bigint) as total_bytes
from valid where ts is not null group by 1
"""

_VISITS_SQL = PARSED_ACCESS_LOG_SQL + r"""
, once as (select distinct on (file_path, byte_offset) * from valid where length(remote_addr) > 0 and ts is not null)
, flagged as (select *, case when ts - lag(ts) over w <= interval 30 minutes then 0 else 1 end as is_new
              from once window w as (partition by remote_addr, http_user_agent order by ts, file_path, byte_offset))
, visits as (select *, sum(is_new) over (partition by remote_addr, http_user_agent order by ts, file_path, byte_offset) as visit from flagged)
"""

VISITOR_SESSIONS_SQL = _VISITS_SQL + r"""
select remote_addr, http_user_agent, min(ts) as session_start, max(ts) as session_end, count(*) as requests, count(distinct page) as pages,
       cast(coalesce(sum(body_bytes_sent), 0) as bigint) as total_bytes,
       first(page order by ts, file_path, byte_offset) as entry_page, last(page order by ts, file_path, byte_offset) as exit_page
from visits group by remote_addr, http_user_agent, visit
"""

PAGE_FLOW_SQL = _VISITS_SQL + r"""
, placed as (select *, lead(page) over w as following, row_number() over w as place, count(*) over (partition by remote_addr, http_user_agent, visit) as n
             from visits window w as (partition by remote_addr, http_user_agent, visit order by ts, file_path, byte_offset))
, per_visit as (select remote_addr, http_user_agent, visit, count(distinct page) as pages from visits group by 1, 2, 3)
, steps as (select page, following, count(*) as steps, row_number() over (partition by page order by count(*) desc, following) as best
            from placed where following <> page group by 1, 2)
, pages as (select page, count(distinct (remote_addr, http_user_agent, visit)) as visits, count(*) filter (place = 1) as entries,
                   count(*) filter (place = n) as exits, count(*) filter (place = 1 and pages = 1) as bounces
            from placed join per_visit using (remote_addr, http_user_agent, visit) group by 1)
select p.page, visits, entries, exits, bounces, s.following as next_page, coalesce(s.steps, 0) as next_steps
from pages p left join steps s on s.page = p.page and s.best = 1
"""

FAILED_REQUESTS_SQL = PARSED_ACCESS_LOG_SQL + r"""
, failed as (select distinct on (file_path, byte_offset) * from parsed where status >= 400)
, referers as (select page, status, http_referer, row_number() over (partition by page, status order by count(*) desc, http_referer) as place
               from failed where http_referer not in ('"-"', '""', '-', '') group by 1, 2, 3)
select f.page, f.status, count(*) as requests, count(distinct case when length(remote_addr) > 0 then remote_addr end) as visitors,
       any_value(r.http_referer) as top_referer
from failed f left join referers r on r.page = f.page and r.status = f.status and r.place = 1 group by 1, 2
"""

ACCESS_LOG_REJECTS_SQL = PARSED_ACCESS_LOG_SQL + r"""
select reason, count(*) as n from (
  select distinct file_path, byte_offset, coalesce(reject_reason, 'VALID') as reason from parsed)
group by reason
"""

DEVICE_TIER_VIEWS_SQL = PARSED_ACCESS_LOG_SQL + r"""
select tier, count(*) as views from (
  select case
    when a like '%iphone%' or a like '%ipod%' or a like '%webos%' or a like '%android%' then 'iphone'
    when a like '%symbian%' or a like '%series60%' or a like '%series70%' or a like '%series80%'
         or a like '%series90%' or a like '%windows ce%' or a like '%iemobile%' or a like '%wm5 pie%'
         or a like '%blackberry%' or a like '%palm%' or a like '%blazer%' or a like '%xiino%' then 'smartphone'
    when a like '%brew%' or (a like '%opera%' and (a like '%mini%' or a like '%mobi%')) or a like '%danger%'
         or a like '%hiptop%' or a like '%midp%' or a like '%up.browser%' or a like '%openweb%'
         or a like '%pda%' or a like '%mobile%' or a like '%up.link%' or a like '%ericsson%'
         or a like '%sec-sgh%' or a like '%docomo%' or a like '%kddi%' or a like '%vodafone%' then 'other_phone'
    else 'desktop' end as tier
  from (select lower(http_user_agent) as a from valid)) group by tier
"""

ACCESS_LOG_INGEST_SQL = PARSED_ACCESS_LOG_SQL.replace(
    "case when len(f) >= 12 then f[1] end as remote_addr,",
    "case when len(f) >= 12 then f[1] end as remote_addr,\n         case when len(f) >= 12 then f[2] end as remote_user,") + r"""
select distinct on (file_path, byte_offset) file_path, byte_offset, remote_addr, remote_user, time_local, request,
       status, body_bytes_sent, http_referer, http_user_agent, reject_reason
from parsed
"""

STREAMING_LOG_INGEST_SQL = PARSED_ACCESS_LOG_SQL + r"""
select distinct on (file_path, byte_offset) file_path, byte_offset, remote_addr, time_local, request,
       status, body_bytes_sent, http_referer, http_user_agent, reject_reason
from parsed
"""

STREAMING_HOURLY_VIEWS_SQL = PARSED_ACCESS_LOG_SQL + (
    "select date_trunc('hour', ts) as hour_start, count(*) as views from valid where ts is not null group by 1")

STREAMING_ITEM_VIEW_COUNTS_SQL = r"""
select item_id, count(*) as views, count(distinct user_id) as viewers, max(viewed_at) as last_viewed_at
from job_views where item_id is not null group by item_id
"""


def run_access_log_ingest(spark: SparkSession, root: str, table: str) -> None:
    """Append the log lines that the typed table at ``table`` lacks.

    Each (file_path, byte_offset) is written once, also after a run that stopped midway: what
    it had published stays, and the rest of its files follows.
    """
    from footfall.streaming.weblog import append_new_lines
    append_new_lines(read_table(spark, root, "access_log").select("file_path", "byte_offset", "line"), table)
