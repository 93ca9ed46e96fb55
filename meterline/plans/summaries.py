"""Daily summaries of trips that are stored once and merged into longer periods.

A summary has the number of trips, a sketch of the distinct routes and a sketch of the
fares.  Its size is bounded, so a month is rolled up from some sixty short rows,
without reading trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import nan_to_null
from meterline.plans.trips import both_services
from meterline.session import fresh_dir
from meterline.sinks.writers import keyed_directory_sink
from meterline.sources.raw import read_trips

#: 2^14 registers (at most 16 KB): distinct counts within 2.5% in 99.7% of cases.
ROUTE_PRECISION = 14
#: A fare's place is off by under 0.5% of the trips in 99% of cases (some 10 KB).
FARE_PRECISION = 1000
SUMMARY = "service string, trips bigint, routes binary, fares binary, pickup_date date"


def summarise_days(trips: DataFrame, root: str) -> DataFrame:
    """Store one summary per service and pickup date under ``root``, and return all that is stored.

    Only the folders of dates that occur in ``trips`` are replaced, so a day is
    summarised again by giving all its trips of both services."""
    route = F.concat_ws("-", "PULocationID", "DOLocationID")
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    days = trips.where(F.col("pickup_datetime").isNotNull()).groupBy("service", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count("*").alias("trips"), F.hll_sketch_agg(F.when(known, route), ROUTE_PRECISION).alias("routes"),
        F.kll_sketch_agg_double(nan_to_null("fare_amount"), FARE_PRECISION).alias("fares"))
    keyed_directory_sink(days, root, ["pickup_date"])
    return trips.sparkSession.read.schema(SUMMARY).parquet(root)


def monthly_figures(summaries: DataFrame) -> DataFrame:
    """Trips, distinct routes (estimated) and fare quantiles per service and month, from daily summaries alone."""
    months = summaries.groupBy("service", F.trunc("pickup_date", "month").alias("pickup_month")).agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        F.kll_merge_agg_double("fares").alias("fares"))
    fare = lambda share: F.when(F.kll_sketch_get_n_double("fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(share)))
    return months.select("service", "pickup_month", "trips", F.coalesce("routes", F.lit(0)).alias("routes"),
                         fare(0.5).alias("fare_p50"), fare(0.9).alias("fare_p90"))


def monthly_figures_from_daily_summaries_job(spark: SparkSession, base: str) -> DataFrame:
    trips = both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"), ["PULocationID", "DOLocationID", "fare_amount"])
    return monthly_figures(summarise_days(trips, fresh_dir(spark, "daily_trip_summaries")))
