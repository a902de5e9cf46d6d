"""Preference sources: cleaned explicit ratings and boolean has-viewed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user_id, item_id): the latest by ``rated_at``, ties to the larger
    rating; NULL ratings are ignored.  A hash aggregate, so re-rated pairs collapse map-side.
    """
    return (ratings.filter(F.col("rating").isNotNull())
            .groupBy("user_id", "item_id")
            .agg(F.max_by("rating", F.struct("rated_at", "rating")).alias("rating")))


def boolean_preferences(views: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs with a known item, each with rating 1.0."""
    return (views.filter(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
            .withColumn("rating", F.lit(1.0)))


def read_preferences(spark, path: str, boolean: bool = False) -> DataFrame:
    """``user,item[,rating]`` text, separated by tab or comma, as a preference table."""
    parts = F.split(F.col("value"), "[\t,]")
    df = spark.read.text(path).select(
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("item_id"),
        F.get(parts, 2).try_cast("double").alias("rating"))
    df = df.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    if boolean:
        return boolean_preferences(df)
    return df.filter(F.col("rating").isNotNull())


def read_triples(spark, path: str, schema: str) -> DataFrame:
    """Delimited text (tab or comma) with the columns of ``schema`` (``"name type, ..."``).

    Lines whose fields do not parse as the declared types are dropped.  Serves edge lists
    (``src bigint, dst bigint``), starting ranks (``node bigint, rank double``) and sparse
    matrices (``i bigint, j bigint, value bigint``).
    """
    cols = [c.strip().split() for c in schema.split(",")]
    parts = F.split(F.col("value"), "[\t,]")
    df = spark.read.text(path).select(*[F.get(parts, k).try_cast(t).alias(n) for k, (n, t) in enumerate(cols)])
    cond = None
    for n, _ in cols:
        c = F.col(n).isNotNull()
        cond = c if cond is None else (cond & c)
    return df.filter(cond)
