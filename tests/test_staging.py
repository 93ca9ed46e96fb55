import datetime as dt

from pyspark.sql import functions as F
from meterline.plans import staging
from meterline.schemas import GREEN_TRIP_SCHEMA

T0 = dt.datetime(2023, 4, 1, 8, 0, 0)


def green(spark, rows):
    names = GREEN_TRIP_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, GREEN_TRIP_SCHEMA)


def trip(**kw):
    base = {"VendorID": 2, "lpep_pickup_datetime": T0, "lpep_dropoff_datetime": T0 + dt.timedelta(minutes=9),
            "PULocationID": 1, "DOLocationID": 2, "passenger_count": 1, "trip_distance": 1.2,
            "fare_amount": 9.0, "total_amount": 11.0, "payment_type": 1, "trip_type": 1}
    base.update(kw)
    return base


def test_one_row_per_vendor_and_pickup_independent_of_partitioning(spark):
    rows = [trip(fare_amount=9.0), trip(fare_amount=7.0), trip(VendorID=1), trip(VendorID=None),
            trip(lpep_pickup_datetime=None), trip(lpep_pickup_datetime=None, fare_amount=3.0)]
    df = green(spark, rows)
    a = sorted(tuple(r) for r in staging.stage_trips(df.repartition(1), "green").collect())
    b = sorted(tuple(r) for r in staging.stage_trips(df.repartition(5), "green").collect())
    assert a == b
    assert len(a) == 3
    staged = staging.stage_trips(df, "green")
    assert staged.where(F.col("tripid").isNull()).count() == 0
    assert staged.select("tripid").distinct().count() == 3
    assert staged.columns == staging.STAGED_COLUMNS


def test_payment_decoding_and_yellow_defaults(spark):
    from meterline.schemas import YELLOW_TRIP_SCHEMA
    row = tuple({"VendorID": 1, "tpep_pickup_datetime": T0, "payment_type": None, "trip_distance": float("nan")}
                .get(n) for n in YELLOW_TRIP_SCHEMA.fieldNames())
    out = staging.stage_trips(spark.createDataFrame([row], YELLOW_TRIP_SCHEMA), "yellow").collect()[0]
    assert (out.payment_type, out.payment_type_description, out.trip_type) == (0, "EMPTY", 1)
    assert out.trip_distance is None and str(out.ehail_fee) == "0E-9"


def test_test_run_caps_rows(spark):
    rows = [trip(lpep_pickup_datetime=T0 + dt.timedelta(seconds=i)) for i in range(150)]
    capped = staging.stage_trips(green(spark, rows), "green", is_test_run=True)
    assert capped.count() == 100 and capped.select("tripid").distinct().count() == 100


def test_staging_rules_pass_and_fail(spark):
    zones = spark.createDataFrame([(1,), (2,)], "LocationID bigint")
    good = staging.stage_trips(green(spark, [trip()]), "green")
    bad = staging.stage_trips(green(spark, [trip(PULocationID=99, payment_type=9),
                                            trip(VendorID=1, DOLocationID=None)]), "green")
    report = {(r.model, r.column_name): (r.failures, r.status)
              for r in staging.staging_tests({"good": good, "bad": bad}, zones, {"bad": "error"}).collect()}
    assert report[("good", "pickup_locationid")] == (0, "pass")
    assert report[("bad", "pickup_locationid")] == (1, "warn")
    assert report[("bad", "dropoff_locationid")] == (0, "pass")
    assert report[("bad", "payment_type")] == (1, "warn")
