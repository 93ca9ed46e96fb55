"""Whole warehouse builds: every step of a flow in one run, and where each raw row went.

Both builds return an account of the rows instead of the rows themselves, so a run can
be checked at a glance: what came in, what was left out and why, and what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.plans.prices import price_csv_to_parquet, price_history_extract, price_report
from meterline.plans.staging import MODEL_NAMES, stage_trips, staging_tests, trips_fact
from meterline.plans.trips import both_services
from meterline.schemas import REPORT_COLUMNS
from meterline.session import fresh_dir
from meterline.sinks.writers import parquet_sink, replace_period
from meterline.sources.raw import read_bars, read_trips, read_zones
from meterline.sources.tables import point_table

#: The service's name in the fact table.
SERVICE_TYPES = {"green": "Green", "yellow": "Yellow"}


# --- trips ------------------------------------------------------------------------

def build_trip_warehouse(raw: dict[str, DataFrame], zones: DataFrame, database: str, folder: str) -> dict[str, DataFrame]:
    """Stage, test and join the raw trips of the services (``green``, ``yellow``).

    Stores in ``database`` both staged models, the report of their rules
    (``staging_report``) and the fact (``fact_trips``), and returns these tables by name.
    Each is written once and read by the steps after it.  ``folder`` must be new: the
    tables are pointed to it only when all of them are complete, so a run that fails
    leaves the earlier build as it was."""
    spark = zones.sparkSession

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    staged = {service: write(MODEL_NAMES[service], stage_trips(rows, service)) for service, rows in raw.items()}
    built = {MODEL_NAMES[service]: model for service, model in staged.items()}
    built["staging_report"] = write("staging_report", staging_tests(
        {f"stg_{service}": model for service, model in staged.items()}, zones, dropoff_severity={"stg_green": "error"}))
    built["fact_trips"] = write("fact_trips", trips_fact({SERVICE_TYPES[s]: model for s, model in staged.items()}, zones))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return {name: point_table(spark, f"{database}.{name}", f"{folder}/{name}", rows.schema) for name, rows in built.items()}


def trip_account(raw: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """What became of the raw trips, per service and month of pickup.

    ``raw_trips`` is the sum of the trips without a vendor, those that repeat another's
    vendor and pickup time, those without a known zone, and those in the fact.  Trips
    without a pickup time form a month of their own."""
    month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    count = F.count(F.lit(1))
    service = F.col("service_type")
    trips = both_services(raw["green"], raw["yellow"], ["VendorID"])
    named = F.initcap("service").alias("service_type")
    # every table is reduced to a row per service and month before these meet
    parts = [trips.groupBy(named, month).agg(count.alias("raw"), F.count_if(F.col("VendorID").isNull()).alias("no_vendor"))]
    parts += [tables[MODEL_NAMES[s]].groupBy(F.lit(name).alias("service_type"), month).agg(count.alias("staged"))
              for s, name in SERVICE_TYPES.items()]
    parts.append(tables["fact_trips"].groupBy(service, month).agg(count.alias("fact"), F.sum("total_amount").alias("revenue")))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return merged.groupBy("service_type", "pickup_month").agg(
        total("raw").alias("raw_trips"), total("no_vendor").alias("no_vendor_trips"),
        (total("raw") - total("no_vendor") - total("staged")).alias("repeated_trips"),
        (total("staged") - total("fact")).alias("no_zone_trips"), total("fact").alias("fact_trips"),
        F.max("revenue").alias("revenue"))  # one part has it, in one row


def trip_warehouse_build_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the trip warehouse and account for every raw trip, month by month."""
    raw = {service: read_trips(spark, base, service) for service in SERVICE_TYPES}
    tables = build_trip_warehouse(raw, read_zones(spark, base), "trip_warehouse", fresh_dir(spark, "trip_warehouse"))
    return trip_account(raw, tables)


# --- prices -----------------------------------------------------------------------

def build_price_year(bars: DataFrame, year: int, table: str, folder: str, location: str | None = None) -> DataFrame:
    """Take one year of bars from landed CSV over typed Parquet to the report table.

    ``folder`` must be new and takes the landed files.  The table (made at ``location``
    if there is none) gets the year's days in place of those it held; other years stay.
    Returns the year's landed bars."""
    start, end = f"{year:04d}-01-01", f"{year:04d}-12-31"
    price_history_extract(bars, folder, start=start, end=end)
    landed = price_csv_to_parquet(bars.sparkSession, f"{folder}/raw/*/*.csv", f"{folder}/bars")
    replace_period(price_report(landed), table, "Date", "Org", start, end, location)
    return landed


def price_account(landed: DataFrame, report: DataFrame) -> DataFrame:
    """Landed bars, and days and bars in the report, per symbol and year.

    ``revised_days`` are those with several different bars."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = landed.select("Org", "Date", one.alias("landed"), none.alias("reported")).unionAll(
        report.select("Org", "Date", none, one))
    days = rows.groupBy("Org", "Date").agg(F.sum("landed").alias("landed"), F.sum("reported").alias("reported"))
    stored = F.when(F.col("reported") > 0, F.col("Date"))
    return days.groupBy("Org", F.year("Date").alias("year")).agg(
        F.sum("landed").alias("landed_bars"), F.sum("reported").alias("report_bars"), F.count(stored).alias("days"),
        F.count_if(F.col("reported") > 1).alias("revised_days"), F.min(stored).alias("first_date"), F.max(stored).alias("last_date"))


def price_warehouse_build_job(spark: SparkSession, base: str, repeated: int = 2023) -> DataFrame:
    """Build a new report table year by year, run one year again, and account for every bar.

    Bars without a readable day belong to no year and are left out.  The raw bars are
    read once and kept by year, so that each run reads its own year only."""
    location = fresh_dir(spark, "price_warehouse")
    typed = read_bars(spark, base)
    parquet_sink(typed.withColumn("year", F.year("Date")), f"{location}/bars", partition_by=["year"])
    by_year = spark.read.schema(T.StructType([*typed.schema.fields, T.StructField("year", T.IntegerType())])).parquet(f"{location}/bars")
    bars = by_year.select(*typed.columns)
    years = sorted(r.year for r in by_year.select("year").distinct().collect() if r.year is not None)
    table = "price_warehouse_" + location.rsplit("-", 1)[1]
    landed = {}
    for run, year in enumerate([*years, *(y for y in years if y == repeated)]):
        of_year = by_year.where(F.col("year") == year).select(*typed.columns)
        landed[year] = build_price_year(of_year, year, table, f"{location}/landed/{run}", f"{location}/report")
    if not landed:
        return price_account(bars, price_report(bars))
    first, *others = landed.values()
    for year in others:
        first = first.unionAll(year)
    return price_account(first, spark.table(table).select(*REPORT_COLUMNS))
