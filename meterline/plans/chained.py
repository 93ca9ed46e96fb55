"""Two chained models: a table of chosen vendors' trips, and a second table built
from the first by its name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.quality import not_null, transform_with_checks
from meterline.session import run_dir
from meterline.sinks.writers import create_table_as
from meterline.sources.raw import read_trips

COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount", "source_file"]


def _store(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store a model after checking that its ids are never null."""
    checked, _ = transform_with_checks(df, [], lambda d: [not_null("id")])
    return create_table_as(checked, name, location=f"{location}/{name}")


def vendor_trips(trips: DataFrame, location: str, ids: Sequence[int] = (1, 2), name: str = "first_model") -> DataFrame:
    """Store the trips of the vendors with these ids as a table."""
    chosen = trips.where(F.col("VendorID").isin(list(ids))).select(F.col("VendorID").alias("id"), *COLUMNS)
    return _store(chosen, name, location)


def first_vendor_trips(spark: SparkSession, location: str, source: str = "first_model",
                       name: str = "second_model") -> DataFrame:
    """Store the rows with id 1 of the table ``source`` as another table."""
    return _store(spark.table(source).where(F.col("id") == 1), name, location)


def chained_models_job(spark: SparkSession, base: str) -> DataFrame:
    """Trips of two vendors as a table, and one vendor's from that table as a second one."""
    location = run_dir(spark, "chained_models")
    vendor_trips(read_trips(spark, base, "yellow"), location)
    return first_vendor_trips(spark, location)
