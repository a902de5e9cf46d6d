"""User profiles and the backtest on a few made-up rows."""

import datetime as dt
from footfall.operators.profiles import activity_profiles


def tables(spark):
    at = lambda day: dt.datetime(2013, 1, day)
    views = spark.createDataFrame([(1, 10, at(1)), (1, 10, at(1)), (1, 11, at(2)), (1, None, at(3)), (2, 99, at(4))],
                                  "user_id bigint, item_id bigint, viewed_at timestamp_ntz")
    ratings = spark.createDataFrame([(1, 10, 2.0, at(1)), (1, 10, 4.0, at(2)), (1, 11, None, at(9)), (3, 10, None, at(5))],
                                    "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz")
    edges = spark.createDataFrame([(1, 2, at(1)), (1, 2, at(2)), (4, 4, at(6)), (1, 5, at(1))], "src bigint, dst bigint, followed_at timestamp_ntz")
    catalog = spark.createDataFrame([(10, "Ulm"), (11, "Bonn")], "item_id bigint, city string")
    return views, ratings, edges, catalog


def test_every_user_of_any_table_has_one_profile(spark):
    got = {r.user_id: (*r[1:7], r.last_active and r.last_active.day, r.top_city) for r in activity_profiles(*tables(spark)).collect()}
    assert got == {1: (4, 2, 1, 4.0, 2, 0, 9, "Bonn"), 2: (1, 1, 0, None, 0, 1, 4, None), 3: (0, 0, 0, None, 0, 0, 5, None),
                   4: (0, 0, 0, None, 0, 0, 6, None), 5: (0, 0, 0, None, 0, 1, None, None)}


def test_no_rows_give_no_profiles(spark):
    assert activity_profiles(*[t.limit(0) for t in tables(spark)]).count() == 0
