"""Ranking the nodes of a weighted directed graph by a damped random walk.

The graph is an edge table (src, dst, weight) over a node table; both stay
DataFrames.  Each step joins the ranks with the transition table and sums per
destination.  The rank of nodes without outgoing weight is simply lost on the way
and made up for by scaling at the end, which gives the same ranks.  Nothing passes
through the driver except one convergence figure per block of steps, and lineage is
cut with a reliable checkpoint after every block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import shared_dir


def damped_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
                max_iterations: int = 400, block: int = 15) -> DataFrame:
    """Stationary ranks (summing to 1) of the walk that follows an outgoing
    edge with probability ``damping`` (in proportion to its weight) and
    otherwise jumps to a uniformly chosen node; nodes without outgoing weight
    always jump.

    ``nodes`` has one column ``id`` (bigint); ``edges`` has ``src``, ``dst``,
    ``weight`` with both ends in ``nodes``.  Stops when the L1 change over a
    block of steps falls below ``tolerance``; raises an error if it doesn't
    within ``max_iterations``.
    """
    shared_dir(nodes.sparkSession)
    nodes = nodes.select(F.col("id").cast("bigint").alias("id")).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    edges = edges.checkpoint(eager=True)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = (edges.join(out_weight, "src")
             .select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"),
                     (F.col("weight") / F.col("_out")).alias("p")))
    # an edge of no weight from each node to itself keeps every node in the sums
    stay = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    transitions = moves.unionByName(stay).checkpoint(eager=True)

    jump = (1.0 - damping) / n
    rank = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    for _ in range(0, max_iterations, block):
        start = rank
        for _ in range(block):
            rank = (rank.join(transitions, rank["id"] == transitions["src"]).groupBy("dst")
                    .agg((F.lit(jump) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
                    .withColumnRenamed("dst", "id"))
        rank = rank.checkpoint(eager=True)
        change, total = (rank.alias("a").join(start.alias("b"), "id")
                         .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))), F.sum("a.rank")).first())
        if change < tolerance * total:
            return rank.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks still changed by {change / total:.2g} after {max_iterations} steps")
