"""Zone importance in the pickup-to-drop-off flow of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.graph import damped_rank
from meterline.plans.trips import both_services
from meterline.sources.raw import read_trips, read_zones


def zone_flow_rank(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank of every zone in the trip-flow graph: edge weight is the number of
    trips from a pickup zone to a drop-off zone (both in the lookup, copies
    counted, trips within one zone included).

    The edge table is aggregated map-side first, so it has at most one row per
    zone pair however many trips there are.
    """
    ids = zones.select(F.col("LocationID").alias("id")).distinct()
    edges = (trips.select(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
             .join(ids.withColumnRenamed("id", "src"), "src")
             .join(ids.withColumnRenamed("id", "dst"), "dst")
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = damped_rank(ids, edges, damping)
    return ranks.select(F.col("id").alias("LocationID"), "rank")


def zone_flow_rank_job(spark: SparkSession, base: str) -> DataFrame:
    trips = both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"),
                          ["PULocationID", "DOLocationID"])
    return zone_flow_rank(trips, read_zones(spark, base))
