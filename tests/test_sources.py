import datetime as dt
import os

from pyspark.sql import functions as F

from meterline.operators import predicates as p
from meterline.plans import chained


def test_predicates_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 1), (None, 1), (0.0, 1), (2.0, -1)], "a double, b bigint")
    assert p.filter_all_positive(df, ["a", "b"]).count() == 1
    ts = spark.createDataFrame([(dt.datetime(2023, 6, 30, 12),), (dt.datetime(2023, 7, 1),)], "t timestamp_ntz")
    assert p.filter_timestamp_range(ts, "t", "2023-06-01", "t", "2023-06-30").count() == 0


def test_second_model_follows_the_first(spark, scratch_dir):
    rows = [(1, 5.0), (1, 5.0), (2, 6.0), (3, 7.0), (None, 8.0)]
    trips = spark.createDataFrame(rows, "VendorID long, total_amount double").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in chained.COLUMNS if c != "total_amount"])
    for _ in range(2):  # building again replaces both
        assert chained.vendor_trips(trips, scratch_dir).count() == 3
        assert chained.first_vendor_trips(spark, scratch_dir).count() == 2
    chained.vendor_trips(trips.where("total_amount > 5"), scratch_dir)
    assert chained.first_vendor_trips(spark, scratch_dir).count() == 0


def test_company_csv_keeps_every_value_as_text(spark, scratch_dir):
    from meterline.plans.prices import company_list_load, read_company_csv
    path = os.path.join(scratch_dir, "companies.csv")
    with open(path, "w") as f:
        f.write("symbol,security,cik,founded,date_added\n"
                "ABC,\"Abc, Inc.\",0000012345,1923 (1880),01/02/2003 (remark)\n"
                "XYZ,Xyz,,,\n")
    got = [tuple(r) for r in company_list_load(read_company_csv(spark, path)).collect()]
    assert got == [("ABC", "Abc, Inc.", "0000012345", "1923 (1880)", "01/02/2003 (remark)"),
                   ("XYZ", "Xyz", None, None, None)]


def test_raw_tables_as_plain_folders(spark, scratch_dir):
    from meterline.plans.trips import zero_fare_count_job
    from tests.conftest import data_dir
    base = os.path.join(scratch_dir, "lake")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "green_trips.parquet")).write.parquet(
        os.path.join(base, "green_trips"))
    expected = zero_fare_count_job(spark, data_dir("sf0.001")).first().trips
    assert zero_fare_count_job(spark, base).first().trips == expected
