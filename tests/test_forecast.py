"""The demand forecast: better than repeating last week, and blind to what it forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.plans.forecast import daily_demand, zone_demand_forecast
from meterline.plans.trips import both_services
from meterline.sources.raw import read_trips, read_zones
from tests.conftest import data_dir

MONTH = dt.date(2023, 12, 1)


def both(spark, scale):
    folder = data_dir(scale)
    return both_services(read_trips(spark, folder, "green"), read_trips(spark, folder, "yellow"), ["PULocationID"]), read_zones(spark, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_error_is_well_below_that_of_repeating_the_last_week(spark, scale):
    trips, zones = both(spark, scale)
    rows = zone_demand_forecast(trips, zones, MONTH).collect()
    assert len(rows) == 265 * 31 == len({(r.LocationID, r.pickup_date) for r in rows})
    seen = {(r.LocationID, r.pickup_date): r.trips for r in daily_demand(trips, zones).collect()}
    assert all(r.trips == seen.get((r.LocationID, r.pickup_date), 0) and 0 <= r.predicted_trips < 1e6 for r in rows)
    last_week = lambda r: seen.get((r.LocationID, dt.date(2023, 11, 24) + dt.timedelta(days=(r.pickup_date - dt.date(2023, 11, 24)).days % 7)), 0)
    error = lambda guess: sum((guess(r) - r.trips) ** 2 for r in rows)
    assert error(lambda r: r.predicted_trips) <= 0.65 * error(last_week)


def test_later_pickups_change_no_prediction(spark):
    trips, zones = both(spark, "sf0.01")
    moved = trips.withColumn("PULocationID", F.when(F.col("pickup_datetime") >= "2023-12-01", 7).otherwise(F.col("PULocationID")))
    guesses = [{(r.LocationID, r.pickup_date): r.predicted_trips for r in zone_demand_forecast(t, zones, MONTH).collect()} for t in (trips, moved)]
    assert guesses[0] == pytest.approx(guesses[1], rel=1e-9)
