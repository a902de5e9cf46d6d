"""The salted join must give exactly the plain join's rows, hot keys included."""

from pyspark.sql import functions as F

from footfall.operators import skew


def test_salted_join_equals_plain_join(spark):
    # One key holds a third of the rows on both sides.
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"),
                                    F.col("id").alias("x"))
    right = spark.range(900).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"),
                                    F.col("id").alias("y"))
    heavy = skew.heavy_keys(skew.row_counts(left, ["k"]), skew.row_counts(right, ["k"]), ["k"], 10_000)
    assert [r.k for r in heavy.collect()] == [0]
    plain = sorted(left.join(right, "k").select("k", "x", "y").collect())
    for more in ({}, {"right_rows": F.lit(900)}):
        salted = skew.salted_join(left, right, ["k"], spread=["x"], tile_pairs=10_000, **more)
        assert sorted(salted.select("k", "x", "y").collect()) == plain


def test_a_key_heavy_on_both_sides_is_spread(spark):
    one_key = spark.range(50_000).select(F.lit(7).alias("k"), F.col("id").alias("x"))
    cuts = skew.heavy_keys(skew.row_counts(one_key, ["k"]), skew.row_counts(one_key, ["k"]), ["k"]).first()
    assert cuts._lcuts * cuts._rcuts >= 50_000**2 / skew.TILE_PAIRS
    for rows, other in ((3_000_000, 10), (10, 3_000_000)):  # only the long side is cut
        lone = skew.heavy_keys(*(spark.createDataFrame([(1, n)], "k int, rows bigint") for n in (rows, other)), ["k"]).first()
        assert min(lone._lcuts, lone._rcuts) == 1 and max(lone._lcuts, lone._rcuts) == 8
