import pytest

from footfall.plans import weblog as P
from tests.oracle import assert_same

CASES = [
    (P.page_views_report, P.PAGE_VIEWS_SQL, ["page"]),
    (P.unique_visitors_report, P.UNIQUE_VISITORS_SQL, None),
    (P.traffic_bytes_report, P.TRAFFIC_BYTES_SQL, None),
    (P.referrer_visitors_report, P.REFERRER_VISITORS_SQL, ["referer_domain"]),
    (P.referrer_views, P.REFERRER_VIEWS_SQL, ["referer_domain"]),
    (P.browser_views_report, P.BROWSER_VIEWS_SQL, ["browser"]),
    (P.agent_hits_report, P.AGENT_HITS_SQL, ["user_agent"]),
    (P.crawler_agent_hits, P.CRAWLER_AGENT_HITS_SQL, ["user_agent"]),
    (P.hourly_page_views, P.HOURLY_PAGE_VIEWS_SQL, ["hour"]),
    (P.daily_traffic_summary, P.DAILY_TRAFFIC_SQL, ["day"]),
    (P.access_log_rejects, P.ACCESS_LOG_REJECTS_SQL, ["reason"]),
    (P.device_tier_views, P.DEVICE_TIER_VIEWS_SQL, ["tier"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), sql, sf001, keys=keys)


def test_sketch_of_no_requests_is_zero(spark, sf001):
    from footfall.operators.weblog import approx_unique_ips
    assert approx_unique_ips(P.requests(spark, sf001).limit(0)).first()[0] == 0.0


def test_sketch_estimates_close(spark, sf001):
    est = P.approx_unique_visitors(spark, sf001).first()[0]
    exact = P.unique_visitors_report(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    per = {r[0]: r[1] for r in P.approx_referrer_visitors(spark, sf001).collect()}
    exact_per = {r[0]: r[1] for r in P.referrer_visitors_report(spark, sf001).collect()}
    assert set(per) == set(exact_per)
    assert all(abs(per[k] - exact_per[k]) <= 0.05 * exact_per[k] for k in per)
