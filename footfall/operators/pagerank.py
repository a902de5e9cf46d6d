"""PageRank over an edge table (src, dst).

Ranks are a (node, rank) table joined to a sparse transition table each round; only the
rank table is shuffled per round.  Global totals (node count, rank held by nodes with or
without out-edges) are one-row aggregates read back as scalars to drive the loop.  Lineage
is cut with ``checkpoint()`` every round, into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import heavy_keys, row_counts
from footfall.session import checkpoint_dir


# Rounds after which ranks are carried on to where they are heading.
EXTRAPOLATED = (10, 20)


def graph_nodes(edges: DataFrame) -> DataFrame:
    """All ids appearing at either end of an edge."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _with_out(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Nodes with ``has_out``, whether any edge leaves them, so that rounds need no join to tell."""
    sources = transitions.select(F.col("src").alias("node")).distinct().withColumn("_out", F.lit(True))
    return nodes.join(sources, "node", "left").select("node", F.coalesce("_out", F.lit(False)).alias("has_out"))


def transition_weights(edges: DataFrame, count_repeats: bool = True) -> DataFrame:
    """(src, dst, weight): each distinct edge once, weighted ``1 / out(src)``.

    With ``count_repeats`` the out-degree counts repeated edge rows (so rank leaks, as the
    ten-round job does); otherwise it counts distinct targets.
    """
    distinct = edges.select("src", "dst").distinct()
    degree_source = edges if count_repeats else distinct
    out = degree_source.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    return distinct.join(out, "src").select("src", "dst", (1.0 / F.col("out")).alias("weight"))


class _Propagator:
    """Multiplies a rank vector by the transition table, splitting heavy sources."""

    def __init__(self, transitions: DataFrame, partitions: int):
        cuts = heavy_keys(row_counts(transitions, ["src"]), F.lit(1), ["src"])
        hot = F.broadcast(cuts.select("src", F.col("_lcuts").alias("_salts")).cache())
        self.hot = hot
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        # Checkpointed (not cached) so the table keeps its partitioning across rounds and
        # survives the loss of an executor, and sorted once for the joins of all rounds.
        self.edges = (transitions.join(hot, ["src"], "left")
                      .withColumn("_salt", F.pmod(F.xxhash64("dst"), salts).cast("int")).drop("_salts")
                      .repartition(partitions, "src", "_salt").sortWithinPartitions("src", "_salt").checkpoint())
        self.partitions = partitions

    def step(self, ranks: DataFrame) -> DataFrame:
        """(dst, inflow): sum over edges s -> dst of weight * rank(s)."""
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        r = (ranks.select(F.col("node").alias("src"), "rank").join(self.hot, ["src"], "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts"))
        return (self.edges.join(r, ["src", "_salt"])
                .groupBy("dst").agg(F.sum(F.col("weight") * F.col("rank")).alias("inflow")))

    def release(self):
        self.hot.unpersist()


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pagerank_fixed(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
                   initial: float = 1.0, start: DataFrame | None = None) -> DataFrame:
    """The ten-round job: ``r'(t) = (1-d)/N * M + d * sum weight(s,t) * r(s)``.

    ``M`` is the rank held by nodes with out-edges; rank on nodes without out-edges is lost.
    Out-degrees count repeated rows.  The result is normalised to sum to one (NULL when the
    total is zero).  No rounding between rounds.  ``start`` (node, rank) gives starting ranks;
    its nodes join the graph, and nodes it lacks start at ``initial``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = graph_nodes(edges)
    if start is not None:
        nodes = nodes.union(start.select("node")).distinct()
    trans = transition_weights(edges, count_repeats=True)
    nodes = _with_out(nodes, trans).persist()
    n = nodes.count()
    prop = _Propagator(trans, _partitions(spark))
    if start is None:
        ranks = nodes.withColumn("rank", F.lit(float(initial))).checkpoint()
    else:
        given = start.groupBy("node").agg(F.first("rank").alias("_r"))
        ranks = (nodes.join(given, "node", "left")
                 .select("node", "has_out", F.coalesce(F.col("_r").cast("double"), F.lit(float(initial))).alias("rank"))
                 .checkpoint())
    for _ in range(iterations):
        # Rank held by nodes with out-edges, as a scalar subquery over the checkpointed
        # ranks: no driver round trip and no growth of the plan.
        m = F.coalesce(ranks.filter("has_out").select(F.sum("rank")).scalar(), F.lit(0.0))
        inflow = prop.step(ranks)
        ranks = (nodes.join(inflow, nodes.node == inflow.dst, "left")
                 .select("node", "has_out", ((1 - damping) / n * m + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
                 .checkpoint())
    total = ranks.select(F.sum("rank")).scalar()
    prop.release()
    nodes.unpersist()
    norm = F.when(total != 0, F.col("rank") / total)
    return ranks.select("node", norm.cast("double").alias("rank"))


def _extrapolated(ranks: DataFrame, before: DataFrame, damping: float) -> DataFrame:
    """Where ranks are heading, from those of two rounds ``before``; their sum stays the same.

    Rank inside groups of nodes that no edge leaves settles slowest: what is missing shrinks by
    ``damping`` each round, with its sign changing where nodes point at each other.
    """
    left = damping * damping
    return (ranks.join(before.select("node", F.col("rank").alias("_before")), "node")
            .select("node", "has_out", ((F.col("rank") - left * F.col("_before")) / (1 - left)).alias("rank")).checkpoint())


def pagerank_converged(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
                       max_iterations: int = 1000, check_every: int = 5) -> DataFrame:
    """Stationary PageRank with dead-end rank shared out evenly.

    ``r(t) = (1-d)/N + d * (sum weight(s,t) * r(s) + D/N)`` over distinct edges, where ``D``
    is the rank on nodes without out-edges.  Iterates from the uniform vector until the
    largest change, relative to the mean rank ``1/N``, is below ``tol`` (tested every
    ``check_every`` rounds, so most rounds run a single job).  After the EXTRAPOLATED rounds
    ranks are carried on; as plain rounds follow, they settle on the same vector in fewer rounds.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    trans = transition_weights(edges, count_repeats=False)
    nodes = _with_out(graph_nodes(edges), trans).persist()
    n = nodes.count()
    prop = _Propagator(trans, _partitions(spark))
    ranks = before = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for it in range(1, max_iterations + 1):
        dangling = F.coalesce(ranks.filter(~F.col("has_out")).select(F.sum("rank")).scalar(), F.lit(0.0))
        inflow = prop.step(ranks)
        new = (nodes.join(inflow, nodes.node == inflow.dst, "left")
               .select("node", "has_out", ((1 - damping) / n + damping * (F.coalesce(F.col("inflow"), F.lit(0.0)) + dangling / n))
                       .alias("rank"))
               .checkpoint())
        done = False
        if it % check_every == 0:
            delta = (new.join(ranks.select("node", F.col("rank").alias("old")), "node")
                     .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0])
            done = delta is not None and delta * n < tol
        if done:
            ranks = new
            break
        before, ranks = ranks, _extrapolated(new, before, damping) if it in EXTRAPOLATED and damping < 1 else new
    else:
        raise RuntimeError(f"ranks did not settle in {max_iterations} rounds")
    prop.release()
    nodes.unpersist()
    return ranks.select("node", "rank")
