"""Connected components of a link table of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import checkpoint_dir

MAX_ROUNDS = 60


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every node of an undirected link table to the smallest node it can reach.

    ``links`` has two columns of one orderable type.  Each round points the larger neighbours
    of every node, then its smaller ones, at the least node they meet, so the links become
    stars around each component's least node in about log(path length) rounds.  Every round
    is written with ``checkpoint()``, which cuts the lineage and survives lost executors.
    Self links and rows with a null end are ignored; nodes without a link are not returned.
    Returns ``node`` and ``component``, one row per linked node.
    """
    checkpoint_dir(links.sparkSession)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = None
    for _ in range(MAX_ROUNDS):
        stars = _point_down(_point_up(stars)).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.hash("node", "component").cast("long"))).first()
        if now == before:
            return stars
        before = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _point_up(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of the node and its neighbours."""
    least = links.groupBy("node").agg(F.min("component").alias("_least"))
    # links run from the larger to the smaller end, so a node's larger neighbours are the rows that name it as component
    return (links.join(least.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("_least", "component").alias("component")).distinct())


def _point_down(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of those neighbours."""
    least = links.groupBy("node").agg(F.min("component").alias("_least"))
    met = links.join(least, "node").select(F.col("component").alias("node"), F.col("_least").alias("component"))
    own = least.select("node", F.col("_least").alias("component"))
    return met.filter(F.col("node") != F.col("component")).unionByName(own).distinct()
