"""Cleaning green trips for export: keep plausible trips, rename the id
columns, add the pickup date, check the output and export it to a database.

The output is checked before anything is exported.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.predicates import filter_all_positive
from meterline.operators.quality import Check, ChecksFailed, forbidden, transform_with_checks
from meterline.sinks.writers import jdbc_replace
from meterline.sources.raw import read_trips

log = logging.getLogger(__name__)

# Raw id columns and their names in the cleaned table.
CLEAN_RENAMES = {"VendorID": "vendor_id", "RatecodeID": "rate_code_id",
                 "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"}
# Vendor codes the provider rules forbid.
FORBIDDEN_VENDORS = (3, 4)
EXPORT_URL_SETTING = "meterline.export.jdbcUrl"


def keep_plausible(raw: DataFrame) -> DataFrame:
    """Positive passenger count and distance (NULL, NaN, zero and negative fail)."""
    return filter_all_positive(raw, ["passenger_count", "trip_distance"])


def rename_and_date(trips: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    return trips.withColumnsRenamed(CLEAN_RENAMES).withColumn("lpep_pickup_date", F.to_date(pickup))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Kept trips with renamed ids and the pickup date; copies are kept."""
    return rename_and_date(keep_plausible(raw))


def output_checks(cleaned: DataFrame) -> list[Check]:
    """No zero passengers, no zero distance, no vendor 3 or 4."""
    return [forbidden("zero_passengers", "passenger_count", F.col("passenger_count") == 0),
            forbidden("zero_distance", "trip_distance", F.col("trip_distance") == 0),
            forbidden("vendor_3_or_4", "vendor_id", F.col("vendor_id").isin(list(FORBIDDEN_VENDORS)))]


@dataclass
class CleanResult:
    cleaned: DataFrame
    zero_passengers_before: int
    zero_distance_before: int
    failing_checks: list[str]
    exported: bool


def clean_and_export(raw: DataFrame, url: str | None, table: str,
                     properties: dict[str, str] | None = None) -> CleanResult:
    """Clean, check and (when every check passes) export, replacing the table.

    A failing check names itself in the result and nothing is exported.
    """
    before = raw.agg(F.count_if(F.col("passenger_count") == 0), F.count_if(F.col("trip_distance") == 0)).first()
    log.info("before cleaning: %d rows with zero passengers, %d with zero distance", *before)
    try:
        cleaned, _ = transform_with_checks(raw, [keep_plausible, rename_and_date], output_checks)
    except ChecksFailed as failed:
        log.warning("export skipped, %s", failed)
        return CleanResult(clean_trips(raw), *before, [rule.partition("(")[0] for rule in failed.failing], False)
    if url:
        jdbc_replace(cleaned, url, table, properties=properties)
    return CleanResult(cleaned, *before, [], bool(url))


def export_url(spark: SparkSession) -> str | None:
    """The database to export to: the ``meterline.export.jdbcUrl`` setting, or
    an in-process database when Spark runs locally and nothing is set."""
    url = spark.conf.get(EXPORT_URL_SETTING, None)
    if url:
        return url
    if spark.sparkContext.master.startswith("local"):
        return "jdbc:derby:memory:meterline_export;create=true"
    return None


def clean_green_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned green trips; exported to the configured database when every
    check on the output passes."""
    result = clean_and_export(read_trips(spark, base, "green"), export_url(spark), "green_taxi")
    return result.cleaned
