import datetime as dt

from meterline.plans import cleaning, trips
from tests.test_staging import green, trip

D = dt.datetime(2023, 9, 18)


def zones(spark):
    return spark.createDataFrame([(1, "North", "A", "x"), (2, "Unknown", "N/A", None), (3, "South", "B", "y")],
                                 "LocationID bigint, Borough string, Zone string, service_zone string")


def test_trips_within_day_bounds(spark):
    rows = [trip(lpep_pickup_datetime=D, lpep_dropoff_datetime=D + dt.timedelta(hours=23, minutes=59, seconds=59)),
            trip(lpep_pickup_datetime=D + dt.timedelta(hours=23), lpep_dropoff_datetime=D + dt.timedelta(days=1)),
            trip(lpep_pickup_datetime=D + dt.timedelta(hours=5), lpep_dropoff_datetime=D + dt.timedelta(hours=4)),
            trip(lpep_pickup_datetime=None)]
    assert trips.trips_within_day(green(spark, rows), "2023-09-18").first().trips == 2


def test_boroughs_over_revenue_drops_only_both_unknown(spark):
    rows = [trip(lpep_pickup_datetime=D, PULocationID=2, DOLocationID=1, total_amount=100.0),
            trip(lpep_pickup_datetime=D, PULocationID=2, DOLocationID=2, total_amount=1000.0),
            trip(lpep_pickup_datetime=D, PULocationID=1, DOLocationID=None, total_amount=1000.0),
            trip(lpep_pickup_datetime=D, PULocationID=1, DOLocationID=3, total_amount=60.0)]
    got = {r.Borough: r.total_amount for r in trips.boroughs_over_revenue(green(spark, rows), zones(spark),
                                                                           "2023-09-18", 50).collect()}
    assert got == {"Unknown": 100.0, "North": 60.0}


def test_distinct_pickup_locations_upper_bound_is_midnight(spark):
    rows = [trip(lpep_pickup_datetime=dt.datetime(2023, 6, 30, 12), PULocationID=7),
            trip(lpep_pickup_datetime=dt.datetime(2023, 6, 30), PULocationID=8),
            trip(lpep_pickup_datetime=dt.datetime(2023, 6, 1), PULocationID=None)]
    got = {r.PULocationID for r in trips.distinct_pickup_locations(green(spark, rows), "2023-06-01",
                                                                   "2023-06-30").collect()}
    assert got == {8, None}


def test_orphans_ignore_null_ids(spark):
    df = trips.service_trips(green(spark, [trip(PULocationID=None, DOLocationID=77), trip(PULocationID=77)]),
                             "green", ["PULocationID", "DOLocationID"])
    got = sorted(tuple(r) for r in trips.orphan_trip_locations(df, zones(spark)).collect())
    assert got == [("green", "dropoff", 77, 1), ("green", "pickup", 77, 1)]


def test_cleaning_drops_non_positive_null_and_nan(spark):
    rows = [trip(passenger_count=0), trip(passenger_count=-1), trip(passenger_count=None),
            trip(trip_distance=0.0), trip(trip_distance=-0.5), trip(trip_distance=None),
            trip(trip_distance=float("nan")), trip(), trip()]
    out = cleaning.clean_trips(green(spark, rows))
    assert out.count() == 2
    assert {"vendor_id", "rate_code_id", "pu_location_id", "do_location_id", "lpep_pickup_date"} <= set(out.columns)


def test_clean_and_export_skips_export_on_failed_check(spark):
    rows = [trip(VendorID=4), trip(passenger_count=0)]
    result = cleaning.clean_and_export(green(spark, rows), "jdbc:derby:memory:never;create=true", "t")
    assert result.failing_checks == ["vendor_3_or_4"] and not result.exported
    assert result.zero_passengers_before == 1


def test_clean_and_export_round_trip(spark):
    url = "jdbc:derby:memory:clean_export_test;create=true"
    result = cleaning.clean_and_export(green(spark, [trip(), trip(VendorID=1)]), url, "green_taxi")
    assert result.exported
    back = spark.read.jdbc(url, "green_taxi")
    assert back.count() == 2 and "index" not in [c.lower() for c in back.columns]


def test_speed_profile_ratio_of_sums_and_plausibility(spark):
    rows = [trip(lpep_pickup_datetime=D, lpep_dropoff_datetime=D + dt.timedelta(hours=1), trip_distance=10.0),
            trip(lpep_pickup_datetime=D, lpep_dropoff_datetime=D + dt.timedelta(minutes=30), trip_distance=2.0),
            trip(lpep_pickup_datetime=D, lpep_dropoff_datetime=D + dt.timedelta(minutes=1), trip_distance=50.0),
            trip(lpep_pickup_datetime=D, lpep_dropoff_datetime=D - dt.timedelta(minutes=5), trip_distance=1.0),
            trip(lpep_pickup_datetime=D, lpep_dropoff_datetime=D + dt.timedelta(minutes=5),
                 trip_distance=float("nan"))]
    df = trips.service_trips(green(spark, rows), "green", ["PULocationID", "trip_distance"])
    out = trips.trip_speed_profile(df, zones(spark)).collect()
    assert len(out) == 1 and out[0].trips == 2
    assert abs(out[0].avg_mph - 12.0 / 1.5) < 1e-9
