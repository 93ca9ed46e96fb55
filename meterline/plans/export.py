"""Checked export of cleaned trips, with a quarantine for the rows that break a rule.

The rows are read and split once, into two folders of a new version.  Only after the
rows to export have been checked does the export table point to them, so readers see
either the old export or the new one, and a failed check leaves the old one in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.quality import forbidden, transform_with_checks
from meterline.plans.cleaning import CLEAN_RENAMES, FORBIDDEN_VENDORS
from meterline.plans.trips import both_services
from meterline.session import fresh_dir
from meterline.sources.raw import read_trips
from meterline.sources.tables import point_table

Rules = dict[str, tuple[str, str]]
#: The names of the rules that a row breaks, in order; null for a row to export.
BROKEN = "broken_rules"

#: Name of a rule -> its column, and when a row breaks it.
TRIP_RULES: Rules = {
    "passengers": ("passenger_count", "NOT coalesce(passenger_count > 0, false)"),
    "distance": ("trip_distance", "NOT coalesce(nanvl(trip_distance, NULL) > 0, false)"),
    "vendor": ("vendor_id", f"vendor_id IN {FORBIDDEN_VENDORS}"),
}
EXPORT_COLUMNS = ["service", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_date", "pu_location_id",
                  "do_location_id", "passenger_count", "trip_distance", "total_amount", "source_file"]


def checked_export(rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]], rules: Rules,
                   export: str, quarantine: str, folder: str, checks: Rules | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean rows with ``steps``, and store those that keep all rules as the table
    ``export`` and the others, with the names of the rules, as ``quarantine``.

    ``checks`` (the rules, unless given) are run on the rows to export.  If one fails,
    ``ChecksFailed`` names it; the quarantine is new then and the export unchanged.
    ``folder`` must be new: it holds the version that the tables then point to."""
    spark = rows.sparkSession
    for step in steps:
        rows = rows.transform(step)
    broken = F.concat_ws(",", *[F.when(F.expr(breaks), F.lit(name)) for name, (_, breaks) in rules.items()])
    marked = rows.withColumn(BROKEN, F.nullif(broken, F.lit("")))
    marked.withColumn("part", F.when(F.col(BROKEN).isNull(), "export").otherwise("quarantine")).write.partitionBy("part").parquet(folder)

    def part(name: str) -> DataFrame:
        # a part without rows has no folder
        return spark.read.schema(f"{marked.schema.toDDL()}, part string").parquet(folder).where(F.col("part") == name).drop("part")

    point_table(spark, quarantine, f"{folder}/part=quarantine", marked.schema)
    suite = [forbidden(name, column, F.expr(breaks)) for name, (column, breaks) in (checks or rules).items()]
    transform_with_checks(part("export"), [], lambda _: suite)
    point_table(spark, export, f"{folder}/part=export", marked.schema)
    return spark.table(export), spark.table(quarantine)


def with_export_names(trips: DataFrame) -> DataFrame:
    """Ids under their exported names, and the pickup date."""
    return trips.withColumnsRenamed(CLEAN_RENAMES).withColumn("pickup_date", F.to_date("pickup_datetime")).select(*EXPORT_COLUMNS)


def trips_checked_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Both services' trips exported or in quarantine, read back from the two tables."""
    columns = ["VendorID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "total_amount", "source_file"]
    trips = both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"), columns)
    exported, held_back = checked_export(trips, [with_export_names], TRIP_RULES, "exported_trips", "quarantined_trips",
                                         fresh_dir(spark, "exported_trips"))
    return exported.unionByName(held_back)
