"""Zone-less timestamps must not shift when the session's zone is not UTC."""

import pytest

from footfall.plans import mobility, weblog
from tests.oracle import assert_same


@pytest.fixture
def pacific(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_hourly_views_in_other_zone(pacific, sf001):
    assert_same(weblog.hourly_page_views(pacific, sf001), weblog.HOURLY_PAGE_VIEWS_SQL, sf001, keys=["hour"])


def test_stays_in_other_zone(pacific, sf001):
    assert_same(mobility.subscriber_stays(pacific, sf001), mobility.SUBSCRIBER_STAYS_SQL, sf001, keys=["imsi", "ts"])
