"""Learned models of trip tips and durations.

Both models are trained on raw rows of both services and report their error
on a held-out fifth of the rows next to the error of a constant guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import duration_seconds, nan_to_null
from meterline.operators.learning import fit_and_evaluate, regression_pipeline
from meterline.plans.trips import both_services
from meterline.session import fresh_dir
from meterline.sources.raw import read_trips

# Trips longer than this are meters left running, not trips.
MAX_DURATION_SECONDS = 6 * 3600
# Distances beyond this are odometer errors, not trips.
MAX_DISTANCE_MILES = 100.0
CARD = 1


def _time_features(df: DataFrame) -> DataFrame:
    ts = F.col("pickup_datetime")
    return (df.withColumn("hour", F.hour(ts).cast("double"))
            .withColumn("weekday", (F.weekday(ts) + 1).cast("double"))
            .withColumn("is_weekend", (F.weekday(ts) >= 5).cast("double")))


def _zones(df: DataFrame) -> DataFrame:
    """Zone ids as category indexes (missing ids become 0, an id of its own)."""
    return (df.withColumn("pu_zone", F.coalesce(F.col("PULocationID"), F.lit(0)).cast("double"))
            .withColumn("do_zone", F.coalesce(F.col("DOLocationID"), F.lit(0)).cast("double")))


def tip_training_rows(trips: DataFrame) -> DataFrame:
    """Card-paid trips with a known, non-negative tip, positive fare and a
    plausible distance."""
    tip, fare, dist = nan_to_null("tip_amount"), nan_to_null("fare_amount"), nan_to_null("trip_distance")
    kept = trips.where((F.col("payment_type") == CARD) & (tip >= 0) & (fare > 0) & (dist > 0)
                       & (dist <= MAX_DISTANCE_MILES)
                       & F.col("pickup_datetime").isNotNull())
    return _zones(_time_features(kept)).select(
        "pu_zone", "do_zone", "hour", "weekday", "is_weekend",
        dist.alias("trip_distance"), fare.alias("fare_amount"), tip.alias("tip_amount"))


def duration_training_rows(trips: DataFrame) -> DataFrame:
    """Trips with a plausible duration (more than zero, at most six hours)
    and distance (more than zero, at most 100 miles)."""
    dur = duration_seconds("pickup_datetime", "dropoff_datetime").cast("double")
    dist = nan_to_null("trip_distance")
    kept = trips.withColumn("duration_seconds", dur).where(
        (F.col("duration_seconds") > 0) & (F.col("duration_seconds") <= MAX_DURATION_SECONDS)
        & (dist > 0) & (dist <= MAX_DISTANCE_MILES))
    return _zones(_time_features(kept)).select(
        "pu_zone", "do_zone", "hour", "weekday", "is_weekend", dist.alias("trip_distance"),
        "duration_seconds")


def tip_amount_model(trips: DataFrame, save_to: str | None = None) -> DataFrame:
    """Fit tip = f(zones, time, distance, fare) on card-paid trips; returns
    train and held-out metrics."""
    pipeline = regression_pipeline(["pu_zone", "do_zone", "hour"],
                                   ["weekday", "is_weekend", "trip_distance", "fare_amount"],
                                   "tip_amount")
    _, metrics = fit_and_evaluate(tip_training_rows(trips), pipeline, "tip_amount", "tip_amount",
                                  save_to=save_to)
    return metrics


def trip_duration_model(trips: DataFrame, save_to: str | None = None) -> DataFrame:
    """Fit duration = f(zones, time of day, distance); returns train and
    held-out metrics."""
    pipeline = regression_pipeline(["pu_zone", "do_zone", "hour"],
                                   ["weekday", "is_weekend", "trip_distance"],
                                   "duration_seconds")
    _, metrics = fit_and_evaluate(duration_training_rows(trips), pipeline, "duration_seconds",
                                  "trip_duration", save_to=save_to)
    return metrics


MODEL_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "payment_type"]


def tip_amount_model_job(spark: SparkSession, base: str) -> DataFrame:
    trips = both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"), MODEL_COLUMNS)
    return tip_amount_model(trips, save_to=fresh_dir(spark, "tip_amount_model"))


def trip_duration_model_job(spark: SparkSession, base: str) -> DataFrame:
    trips = both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"), MODEL_COLUMNS)
    return trip_duration_model(trips, save_to=fresh_dir(spark, "trip_duration_model"))
