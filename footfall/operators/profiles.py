"""One line per user across views, ratings and follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_profiles(views: DataFrame, ratings: DataFrame, edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much every user views, rates and follows, when they were last active, and the city of most postings they viewed.

    ``views`` (user_id, item_id, viewed_at), ``ratings`` (user_id, item_id, rating, rated_at) and ``edges`` (src, dst,
    followed_at) may hold repeats; ``catalog`` (item_id, city) has one row per posting.  A rating counts once per
    posting, with its latest value; being followed is no activity; ties between cities go to the smaller name.

    Each table is summed per user and its item, city or partner first, so a very active user never meets one task raw.
    The sums of all tables then go through one aggregation by user.
    """
    viewed = (views.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("views"), F.max("viewed_at").alias("last"))
              .join(catalog.select("item_id", "city"), "item_id", "left")
              .groupBy("user_id", "city").agg(F.sum("views").alias("views"), F.count("item_id").alias("viewed"), F.max("last").alias("last")))
    viewed = viewed.withColumn("place", F.when(F.col("city").isNotNull(), F.struct((-F.col("viewed")).alias("n"), "city"))).drop("city")
    given = F.when(F.col("rating").isNotNull(), F.struct("rated_at", "rating"))
    rated = (ratings.groupBy("user_id", "item_id").agg(F.max(given)["rating"].alias("rating"), F.max("rated_at").alias("last"))
             .groupBy("user_id").agg(F.count("rating").alias("rated"), F.sum("rating").alias("rating"), F.max("last").alias("last")))
    other = (F.col("src") != F.col("dst")).cast("bigint")
    none = F.lit(0).cast("bigint")
    ends = F.inline(F.array(
        F.struct(F.col("src").alias("user_id"), other.alias("following"), none.alias("followers"), F.col("last")),
        F.struct(F.col("dst").alias("user_id"), none.alias("following"), other.alias("followers"), F.lit(None).cast("timestamp_ntz").alias("last"))))
    follows = edges.groupBy("src", "dst").agg(F.max("followed_at").alias("last")).select(ends)
    facts = viewed.unionByName(rated, allowMissingColumns=True).unionByName(follows, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return facts.groupBy("user_id").agg(
        total("views").alias("views"), total("viewed").alias("postings_viewed"), total("rated").alias("postings_rated"),
        F.try_divide(F.sum("rating"), F.sum("rated")).alias("mean_rating"), total("following").alias("following"),
        total("followers").alias("followers"), F.max("last").alias("last_active"), F.min("place")["city"].alias("top_city"))
