"""Hand-worked log lines: each variant of one base line and what the reports make of it."""

from pyspark.sql import functions as F

from footfall.functions import devices as D
from footfall.functions import logline as L
from footfall.operators import weblog as W
from footfall.sources.access_log import parse_access_log

BASE = ('192.0.2.1 - - [17/Mar/2014:05:41:09 +0800] "GET /a?x=1 HTTP/1.1" 200 100 '
        '"http://example.com/p" "Mozilla/5.0 Firefox/9.0"')


def parsed(spark, lines):
    df = spark.createDataFrame([(f"/logs/t/access.log.20140317", i, x) for i, x in enumerate(lines)],
                               "file_path string, byte_offset bigint, line string")
    return parse_access_log(df)


def one(spark, line, col):
    return parsed(spark, [line]).select(col).first()[0]


def test_base_line(spark):
    r = parsed(spark, [BASE]).select(
        "reject_reason", L.page(F.col("request")).alias("page"), L.referer_domain(F.col("http_referer")).alias("dom"),
        F.date_format(L.local_time(F.col("time_local")), "yyyyMMddHH").alias("hour"),
        L.browser(F.col("http_user_agent")).alias("browser"), "body_bytes_sent", "http_user_agent").first()
    assert r.reject_reason is None and r.page == "/a" and r.dom == "example.com" and r.hour == "2014031705"
    assert r.browser == "FireFox" and r.body_bytes_sent == 100
    assert r.http_user_agent == '"Mozilla/5.0 Firefox/9.0" '


def test_status_rules(spark):
    assert one(spark, BASE.replace(" 200 ", " 399 "), "reject_reason") is None
    assert one(spark, BASE.replace(" 200 ", " 400 "), "reject_reason") == "STATUS"
    assert one(spark, BASE.replace(" 200 ", " abc "), "reject_reason") == "STATUS"
    assert one(spark, BASE.replace(" 200 ", " -1 "), "reject_reason") == "STATUS"
    assert one(spark, BASE.replace(" 200 ", " 99999999999 "), "reject_reason") == "STATUS"


def test_bytes_dash_counts_view_not_bytes(spark):
    df = parsed(spark, [BASE, BASE.replace(" 100 ", " - ")])
    assert W.total_bytes(df).first()[0] == 100
    assert W.page_views(df).first().views == 2


def test_page_and_domain_rules(spark):
    assert one(spark, BASE.replace("/a?x=1", "?x=1"), "request") == "?x=1"
    p = parsed(spark, [BASE.replace("/a?x=1", "?x=1")]).select(L.page(F.col("request"))).first()[0]
    assert p == "?x=1"
    dom = lambda line: parsed(spark, [line]).select(L.referer_domain(F.col("http_referer"))).first()[0]
    assert dom(BASE.replace('"http://example.com/p"', '"-"')) == '"-"'
    assert dom(BASE.replace('"http://example.com/p"', '"https://Example.com:81/p"')) == "Example.com:81"


def test_crawler_case_sensitive(spark):
    bot = BASE.replace('"Mozilla/5.0 Firefox/9.0"', '"ExampleBot/1.0"')
    shout = BASE.replace('"Mozilla/5.0 Firefox/9.0"', '"EXAMPLEBOT/1.0"')
    assert one(spark, bot, "reject_reason") == "CRAWLER"
    assert one(spark, shout, "reject_reason") is None
    assert parsed(spark, [shout]).select(L.browser(F.col("http_user_agent"))).first()[0] == "Other"


def test_chrome_counts_as_safari(spark):
    line = BASE.replace('"Mozilla/5.0 Firefox/9.0"', '"Mozilla/5.0 AppleWebKit/535 Chrome/16"')
    assert parsed(spark, [line]).select(L.browser(F.col("http_user_agent"))).first()[0] == "Safari"


def test_missing_address_and_short_lines(spark):
    no_addr = BASE.replace("192.0.2.1", "", 1)
    short = BASE.split(' "http')[0]
    # Made-up junk line with a tab and non-UTF-8-looking text; it is short, so rejected.
    junk = "\x00\x01 \t garbage"
    df = parsed(spark, [BASE, no_addr, short, junk, ""])
    assert {r.reject_reason for r in df.collect()} == {None, "SHORT"}
    assert W.page_views(df).first().views == 2
    assert W.unique_ips(df).first()[0] == 1
    assert W.total_bytes(df).first()[0] == 100
    assert W.reject_counts(df).filter("reason = 'SHORT'").first().n == 3


def test_trailing_spaces_and_multiword_agent(spark):
    twelve = BASE.replace('"Mozilla/5.0 Firefox/9.0"', '"Firefox/9.0"') + "   "
    assert one(spark, twelve, "http_user_agent") == '"Firefox/9.0"'


def test_device_flags_examples(spark):
    df = spark.createDataFrame([("Mozilla/5.0 (iPod; U; CPU iPhone OS 5_1)",), ("BlackBerry9500/5.0",),
                                ("Opera/9.80 (J2ME/MIDP; Opera Mini/9.80)",), ("Mozilla/5.0 (Windows NT 6.1)",),
                                (None,)], "ua string")
    rows = df.select(*[c.alias(n) for n, c in D.device_flags(F.col("ua")).items()]).collect()
    ipod, bb, mini, desk, none = rows
    assert ipod.ipod and not ipod.iphone and ipod.iphone_or_ipod and ipod.tier_iphone
    assert bb.blackberry and bb.blackberry_touch and bb.smartphone and bb.tier_smartphones
    assert mini.opera_mobile and mini.midp and mini.mobile_quick and mini.tier_other_phones
    assert desk.windows and not desk.mobile_quick and not desk.tier_iphone
    assert len(D.FLAG_NAMES) == 42 and not any(none[n] for n in D.FLAG_NAMES)


def test_visits_go_on_across_hours_and_midnight(spark):
    """Made-up requests: 23:40, 00:05 and 00:35 are one visit, 01:05:01 starts another."""
    times = ["17/Mar/2014:23:40:00", "18/Mar/2014:00:05:00", "18/Mar/2014:00:35:00", "18/Mar/2014:01:05:01"]
    lines = [BASE.replace("17/Mar/2014:05:41:09", t).replace("/a?x=1", page) for t, page in zip(times, ["/in", "/b", "/in", "/c"])]
    got = {(r.session_start.strftime("%H:%M:%S"), r.session_end.strftime("%H:%M:%S"), r.requests, r.pages, r.total_bytes, r.entry_page, r.exit_page)
           for r in W.visitor_sessions(parsed(spark, lines)).collect()}
    assert got == {("23:40:00", "00:35:00", 3, 2, 300, "/in", "/in"), ("01:05:01", "01:05:01", 1, 1, 100, "/c", "/c")}


def test_page_flow_follows_visits_across_minutes_and_hours(spark):
    def line(time, page):
        return BASE.replace("17/Mar/2014:05:41:09", f"17/Mar/2014:{time}").replace("/a?x=1", page)

    rows = W.page_flow(parsed(spark, [
        line("05:59:50", "/a"), line("05:59:50", "/b?y=2"), line("06:20:00", "/b"), line("06:50:00", "/a"),  # one visit: the gaps are 30 minutes at most
        line("07:20:01", "/c"), line("07:20:01", "/c?z=3"),  # a bounce of two requests
        line("08:00:00", "/a"), line("08:00:10", "/c")])).collect()
    assert {tuple(r) for r in rows} == {("/a", 2, 2, 1, 0, "/b", 1), ("/b", 1, 0, 0, 0, "/a", 1), ("/c", 2, 1, 2, 1, None, 0)}
    assert W.page_flow(parsed(spark, [BASE]).limit(0)).count() == 0
