"""Whole warehouse builds: reruns, what is stored, and days that leave a table."""

import os

from meterline.plans import warehouse
from meterline.plans.prices import price_report
from meterline.schemas import REPORT_COLUMNS
from meterline.sinks.writers import replace_period
from meterline.sources.raw import read_bars, read_trips, read_zones
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_period_is_replaced_and_other_days_stay(spark, scratch_dir):
    table = lambda days: spark.createDataFrame(days, "n long, day string").selectExpr("n", "CAST(day AS date) AS day")
    put = lambda days, *period: replace_period(table(days), "period_case", "day", "n", *period, os.path.join(scratch_dir, "table"))
    put([(1, "2021-12-31"), (2, "2021-12-31")], "2021-01-01", "2021-12-31")
    put([(3, "2022-01-01"), (4, "2022-05-05")], "2022-01-01", "2022-12-31")
    for _ in range(2):  # a rerun changes nothing; 1 January has left
        stored = put([(5, "2022-05-05"), (6, "2022-06-06")], "2022-01-01", "2022-12-31")
        assert sorted((r.n, str(r.day)) for r in stored.collect()) == [
            (1, "2021-12-31"), (2, "2021-12-31"), (5, "2022-05-05"), (6, "2022-06-06")]
    assert sorted(r.n for r in put([], "2022-01-01", "2022-12-31").collect()) == [1, 2]


def test_the_report_of_all_years_is_the_report_of_all_bars(spark, scratch_dir):
    bars = read_bars(spark, data_dir("odd"))
    for run, year in enumerate((2023, 2022, 2023)):
        warehouse.build_price_year(bars, year, "years_case", os.path.join(scratch_dir, str(run)), os.path.join(scratch_dir, "table"))
    want = price_report(bars.where("year(Date) IN (2022, 2023)"))
    assert_same_rows(rows(spark.table("years_case").select(*REPORT_COLUMNS)), rows(want))


def test_a_trip_build_replaces_the_one_before_and_accounts_for_every_row(spark, scratch_dir):
    for scale in ("sf0.01", "odd"):
        raw = {service: read_trips(spark, data_dir(scale), service) for service in ("green", "yellow")}
        tables = warehouse.build_trip_warehouse(raw, read_zones(spark, data_dir(scale)), "warehouse_case", os.path.join(scratch_dir, scale))
        account = warehouse.trip_account(raw, tables).collect()
        for r in account:
            assert r.raw_trips == r.no_vendor_trips + r.repeated_trips + r.no_zone_trips + r.fact_trips
            assert min(r.no_vendor_trips, r.repeated_trips, r.no_zone_trips, r.fact_trips) >= 0
        assert sum(r.raw_trips for r in account) == sum(t.count() for t in raw.values())
        assert sum(r.fact_trips for r in account) == spark.newSession().table("warehouse_case.fact_trips").count()
        assert spark.table("warehouse_case.staging_report").count() == 10
