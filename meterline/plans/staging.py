"""Staging models of the raw trip tables and their data-quality rules.

A staging model drops rows without a vendor, keeps one row per (vendor,
pickup time), gives each trip a surrogate ``tripid`` and casts and decodes the
columns into one 21-column layout shared by both services.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import (
    PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER, TRIP_KEY_NULL_MARKER, cast_decimal, payment_type_code,
    payment_type_label, safe_cast_int, trip_key)
from meterline.operators import quality as q
from meterline.operators.relational import dedupe_by_key, test_run_limit, two_role_join
from meterline.schemas import dropoff_column, pickup_column
from meterline.session import run_dir
from meterline.sinks.writers import create_table_as, create_view, stored_view
from meterline.sources.raw import read_trips, read_zones

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]
MODEL_NAMES = {"green": "stg_green_tripdata", "yellow": "stg_yellow_tripdata"}
TEST_RUN_ROWS = 100


def stage_trips(raw: DataFrame, service: str, is_test_run: bool = False) -> DataFrame:
    """The staging model of one service's raw trips.

    Rows are cast to the staged layout first, so the de-duplication shuffle
    carries only the 21 staged columns.  Yellow files have no trip type or
    e-hail fee: every yellow trip is a street hail (1) with a fee of 0.
    """
    pickup, dropoff = pickup_column(service), dropoff_column(service)
    has = set(raw.columns)
    trip_type = safe_cast_int("trip_type", "bigint") if "trip_type" in has else F.lit(1).cast("bigint")
    money = {c: cast_decimal(c) if c in has else F.lit(0).cast("decimal(38,9)") for c in MONEY_COLUMNS}
    typed = raw.where(F.col("VendorID").isNotNull()).select(
        safe_cast_int("VendorID", "bigint").alias("vendorid"),
        safe_cast_int("RatecodeID", "bigint").alias("ratecodeid"),
        safe_cast_int("PULocationID", "bigint").alias("pickup_locationid"),
        safe_cast_int("DOLocationID", "bigint").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        safe_cast_int("passenger_count", "bigint").alias("passenger_count"),
        cast_decimal("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        *[expr.alias(c) for c, expr in money.items()],
        payment_type_code("payment_type").alias("payment_type"),
    )
    one_per_trip = dedupe_by_key(typed, ["vendorid", "pickup_datetime"])
    staged = one_per_trip.select(
        trip_key("vendorid", "pickup_datetime").alias("tripid"), "*",
        payment_type_label("payment_type").alias("payment_type_description"),
    ).select(*STAGED_COLUMNS)
    return test_run_limit(staged, is_test_run, TEST_RUN_ROWS, order=["tripid"])


def staging_query(table: str, service: str, columns: Sequence[str]) -> str:
    """The staging model of a stored trip table as SQL, for a view that other sessions read.

    It is ``stage_trips`` in another form: a view can hold a query, but not a DataFrame."""
    number = lambda c, otherwise: f"try_cast(nanvl({c}, NULL) AS decimal(38,9))" if c in columns else f"CAST({otherwise} AS decimal(38,9))"
    values = {
        "ratecodeid": "RatecodeID", "pickup_locationid": "PULocationID", "dropoff_locationid": "DOLocationID",
        "dropoff_datetime": dropoff_column(service), "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": "passenger_count", "trip_distance": number("trip_distance", "NULL"),
        "trip_type": "trip_type" if "trip_type" in columns else "1L",
        **{c: number(c, 0) for c in MONEY_COLUMNS}, "payment_type": "coalesce(payment_type, 0L)"}
    row = ", ".join(f"{value} AS {name}" for name, value in values.items())
    labels = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPE_LABELS.items())
    key = ", ".join(f"coalesce({part}, '{TRIP_KEY_NULL_MARKER}')" for part in
                    ("CAST(vendorid AS string)", "substring(CAST(pickup_datetime AS string), 1, 19)"))
    derived = {"tripid": f"md5(concat_ws('-', {key}))", "vendorid": "vendorid", "pickup_datetime": "pickup_datetime",
               "payment_type_description": f"CASE kept.payment_type {labels} ELSE '{PAYMENT_TYPE_OTHER}' END"}
    staged = ", ".join(f"{derived.get(c, f'kept.{c}')} AS {c}" for c in STAGED_COLUMNS)
    return f"""
        SELECT {staged}
        FROM (SELECT vendorid, pickup_datetime, min(struct({", ".join(values)})) AS kept
              FROM (SELECT VendorID AS vendorid, {pickup_column(service)} AS pickup_datetime, {row}
                    FROM {table} WHERE VendorID IS NOT NULL)
              GROUP BY vendorid, pickup_datetime)"""


def staged_view(spark: SparkSession, table: str, service: str, name: str | None = None) -> DataFrame:
    """Store the staging model of a catalog table as a view (by default under the model's
    name), replacing an older one.  The view follows the table."""
    return stored_view(spark, name or MODEL_NAMES[service], staging_query(table, service, spark.table(table).columns))


def staging_rules(model: DataFrame, zones: DataFrame, dropoff_severity: str = "warn") -> list[q.Check]:
    """The rules of a staged trip model."""
    return [
        q.unique("tripid", "warn"),
        q.not_null("tripid", "warn"),
        q.relationships("pickup_locationid", zones, "LocationID", "warn"),
        q.relationships("dropoff_locationid", zones, "LocationID", dropoff_severity),
        q.accepted_values("payment_type", sorted(PAYMENT_TYPE_LABELS), "warn"),
    ]


def staging_tests(models: dict[str, DataFrame], zones: DataFrame,
                  dropoff_severity: dict[str, str] | None = None) -> DataFrame:
    """Run the rules of each staged model: one row per (model, rule, column)."""
    reports = []
    for name, model in models.items():
        severity = (dropoff_severity or {}).get(name, "warn")
        report = q.check_report(model, staging_rules(model, zones, severity))
        reports.append(report.select(F.lit(name).alias("model"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def trips_fact(staged: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Staged trips of all services with pickup and drop-off borough and zone;
    rows whose either id is NULL or not in the lookup drop out."""
    tagged = None
    for service_type, model in staged.items():
        part = model.select(F.lit(service_type).alias("service_type"), "*")
        tagged = part if tagged is None else tagged.unionByName(part)
    joined = two_role_join(tagged, zones, {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
                           "LocationID", columns=["Borough", "Zone"])
    return joined.select(
        "service_type", "tripid", "vendorid", "pickup_datetime", "dropoff_datetime",
        "pickup_locationid", F.col("pickup_Borough").alias("pickup_borough"),
        F.col("pickup_Zone").alias("pickup_zone"),
        "dropoff_locationid", F.col("dropoff_Borough").alias("dropoff_borough"),
        F.col("dropoff_Zone").alias("dropoff_zone"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
        "payment_type", "payment_type_description")


# --- jobs over the raw tables ------------------------------------------------------

def stage_green_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """The green staging model, stored as the view stg_green_tripdata."""
    return create_view(stage_trips(read_trips(spark, base, "green"), "green"), MODEL_NAMES["green"])


def stage_yellow_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """The yellow staging model, stored as the view stg_yellow_tripdata."""
    return create_view(stage_trips(read_trips(spark, base, "yellow"), "yellow"), MODEL_NAMES["yellow"])


def stage_green_trips_test_run_job(spark: SparkSession, base: str) -> DataFrame:
    """The green staging model built as a test run: 100 rows."""
    return stage_trips(read_trips(spark, base, "green"), "green", is_test_run=True)


def staging_tests_job(spark: SparkSession, base: str) -> DataFrame:
    models = {f"stg_{s}": stage_trips(read_trips(spark, base, s), s) for s in ("green", "yellow")}
    return staging_tests(models, read_zones(spark, base), dropoff_severity={"stg_green": "error"})


def trips_fact_job(spark: SparkSession, base: str) -> DataFrame:
    staged = {"Green": stage_trips(read_trips(spark, base, "green"), "green"),
              "Yellow": stage_trips(read_trips(spark, base, "yellow"), "yellow")}
    fact = trips_fact(staged, read_zones(spark, base))
    return create_table_as(fact, "fact_trips", location=run_dir(spark, "fact_trips"))
