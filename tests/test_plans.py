"""Physical plans: filters reach the scan, only needed columns are read,
lookups are broadcast, and no job evaluates Python per row."""

import contextlib
import io

import pytest

from meterline.plans import enrollees, prices, staging, trips
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_time_filter_is_pushed_and_columns_pruned(spark):
    text = plan(trips.trips_within_day_job(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(lpep_dropoff_datetime), " \
           "GreaterThanOrEqual(lpep_pickup_datetime" in text
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,lpep_dropoff_datetime:timestamp_ntz>" in text


def test_zone_lookup_is_broadcast(spark):
    for job in (trips.daily_borough_revenue_job, trips.trips_with_zones_job, trips.boroughs_over_revenue_job):
        text = plan(job(spark, data_dir("sf0.01")))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_report_distinct_aggregates_partially_before_the_shuffle(spark):
    text = plan(prices.price_report(prices.read_bars(spark, data_dir("sf0.01"))))
    assert text.count("HashAggregate") >= 2
    assert "ReadSchema: struct<path:string,Date:string,Open:double,High:double,Low:double,Close:double,Volume:bigint>" in text


@pytest.mark.parametrize("job", [
    trips.monthly_zone_revenue_job, trips.fare_quantiles_per_month_job, trips.duplicate_trip_rows_job,
    staging.stage_green_trips_job, staging.staging_tests_job, prices.price_daily_return_job,
    enrollees.certificate_links_job, trips.orphan_trip_locations_job,
])
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_day_layout_splits_a_hot_zone_day_over_several_files(spark, scratch_dir):
    import glob
    import os

    from pyspark.sql import functions as F

    from meterline.sinks.writers import partitioned_clustered_table
    # every row in one zone on one day, from eight tasks: Spark splits a large value by the tasks it comes from
    hot = spark.range(0, 200_000, 1, 8).select(
        F.lit("2023-01-01").cast("date").alias("pickup_date"), F.lit(161).cast("bigint").alias("PULocationID"), "id")
    location = os.path.join(scratch_dir, "hot")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        stored = partitioned_clustered_table(hot, "hot_day", "pickup_date", "PULocationID", location)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert stored.count() == 200_000
    files = glob.glob(os.path.join(location, "pickup_date=2023-01-01", "part-*.parquet"))
    assert len(files) > 1
