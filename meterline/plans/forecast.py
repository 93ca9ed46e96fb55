"""Forecast of how many trips start in each zone on each day of a coming month.

A month is forecast from what was known on its first day: how many trips the zone had
lately, on all days and on the same weekday.  The weights of these figures are learned
from earlier months, each forecast in the same way from its own first day, so nothing
from the month to forecast or after it is ever seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.trips import both_services
from meterline.sources.raw import read_trips, read_zones

#: Weeks before the first day of a month over which a zone's trips are averaged.
WEEKS = (4, 13, 52)
#: Months before the forecast that the weights are learned from.
LEARNED_MONTHS = 9
FEATURES = [f"{days}_{weeks}" for weeks in WEEKS for days in ("same_weekday", "all_days")]


def daily_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per known zone and pickup date; days without any have no row."""
    counted = trips.where(F.col("pickup_datetime").isNotNull()).groupBy(
        F.col("PULocationID").alias("LocationID"), F.to_date("pickup_datetime").alias("pickup_date")).agg(F.count("*").alias("trips"))
    return counted.join(zones.select("LocationID"), "LocationID")


def zone_days(zones: DataFrame, months: list[dt.date]) -> DataFrame:
    """A row for every zone and every day of some months, given by their first days (``month``)."""
    month = F.explode(F.array(*[F.lit(m) for m in months]))
    return zones.select("LocationID", month.alias("month")).select(
        "LocationID", "month", F.explode(F.sequence("month", F.last_day("month"))).alias("pickup_date"))


def known_before(demand: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per zone, month and weekday, the mean daily trips over the weeks before the month, zeros included."""
    seen = demand.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    age = F.datediff("month", "pickup_date")
    seen = seen.where(age.between(1, 7 * max(WEEKS))).groupBy("LocationID", "month", F.weekday("pickup_date").alias("weekday")).agg(
        *[F.sum(F.when(age <= 7 * w, F.col("trips"))).alias(f"w{w}") for w in WEEKS])
    by_day = F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(*[f"w{w}" for w in WEEKS]))))
    return seen.groupBy("LocationID", "month").agg(by_day.alias("by_day"), *[F.sum(f"w{w}").alias(f"w{w}") for w in WEEKS])


def with_features(days: DataFrame, demand: DataFrame, months: list[dt.date]) -> DataFrame:
    own = F.try_element_at("by_day", F.weekday("pickup_date"))
    figures = {}
    for weeks in WEEKS:
        figures[f"same_weekday_{weeks}"] = F.coalesce(own[f"w{weeks}"], F.lit(0)) / weeks
        figures[f"all_days_{weeks}"] = F.coalesce(f"w{weeks}", F.lit(0)) / (7 * weeks)
    known = days.join(known_before(demand, months), ["LocationID", "month"], "left")
    joined = known.join(demand, ["LocationID", "pickup_date"], "left")
    return joined.select("LocationID", "month", "pickup_date", F.coalesce("trips", F.lit(0)).alias("trips"),
                         *[value.alias(name) for name, value in figures.items()])


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, month: dt.date) -> DataFrame:
    """Every zone and day of the month that starts on ``month``: the ``trips`` that were
    made, 0 if none, and how many were predicted before it began."""
    earlier = [month]
    for _ in range(LEARNED_MONTHS):
        earlier.append((earlier[-1] - dt.timedelta(days=1)).replace(day=1))
    demand = daily_demand(trips, zones)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = with_features(zone_days(zones, earlier[1:]), demand.where(F.col("pickup_date") < F.lit(month)), earlier[1:])
    # one pass sums the products of the few figures; only that small matrix reaches the driver
    model = LinearRegression(labelCol="trips", predictionCol="predicted", regParam=0.001, solver="normal").fit(vectors.transform(past))
    coming = model.transform(vectors.transform(with_features(zone_days(zones, [month]), demand, [month])))
    return coming.select("LocationID", "pickup_date", "trips", F.greatest("predicted", F.lit(0.0)).alias("predicted_trips"))


def zone_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """December 2023, over both services."""
    trips = both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"), ["PULocationID"])
    return zone_demand_forecast(trips, read_zones(spark, base), dt.date(2023, 12, 1))
