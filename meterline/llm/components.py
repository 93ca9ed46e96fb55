"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node of the component of every linked node.

    ``edges`` has two columns of one orderable type; rows with a null end and
    loops are ignored.  Returns ``node`` and ``component`` without the
    components' smallest nodes themselves, so nodes missing from the result are
    their own component.

    Large stars and small stars alternate until the edges no longer change:
    every node first hands its larger neighbours to its smallest neighbour, then
    itself and its smaller ones.  Each half step is an aggregate that combines
    before the shuffle and a join whose hot keys Spark splits.  Each round is
    stored, so lineage stays short.  Raises an error if ``max_rounds`` is not enough.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    linked = edges.where(a.isNotNull() & b.isNotNull() & (a != b))
    current = stored(linked.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = None
    for _ in range(max_rounds):
        both = current.union(current.select("v", "u"))
        large = (both.join(_smallest_neighbour(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = _smallest_neighbour(large)
        small = (large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v")))
                 .where(F.col("u") != F.col("v")).distinct())
        current = stored(small, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
    raise RuntimeError(f"components still changed after {max_rounds} rounds")
