"""Incremental loads and streaming reports over small files built here."""

import datetime as dt
import os
from meterline.schemas import GREEN_TRIP_SCHEMA
from meterline.streaming import jobs as streaming
from tests.test_staging import trip


def _month_file(spark, folder, name, rows, fmt):
    """Write rows as one file named exactly ``name`` in ``folder``."""
    staged = os.path.join(folder, "_staged_" + name)
    names = GREEN_TRIP_SCHEMA.fieldNames()
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], GREEN_TRIP_SCHEMA).coalesce(1)
    if fmt == "csv":
        df.write.option("header", True).option("compression", "gzip") \
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(staged)
    else:
        df.write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, name))


def _rows(month, n, start=0):
    base = dt.datetime(2022, month, 3, 8, 0)
    return [trip(lpep_pickup_datetime=base + dt.timedelta(minutes=start + i), trip_distance=float(i))
            for i in range(n)]


def test_incremental_load_adds_each_file_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landed")
    os.makedirs(source)
    jan = _rows(1, 3) + _rows(1, 1)            # a copy of a row stays a copy
    _month_file(spark, source, "green_tripdata_2022-01.csv.gz", jan, "csv")
    sink, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    assert streaming.incremental_trip_load(spark, source, "green", sink, ckpt, 1).count() == 4
    _month_file(spark, source, "green_tripdata_2022-02.parquet",
                _rows(2, 2) + [trip(lpep_pickup_datetime=None, trip_distance=float("nan"))], "parquet")
    out = streaming.incremental_trip_load(spark, source, "green", sink, ckpt, 1)
    again = streaming.incremental_trip_load(spark, source, "green", sink, ckpt, 1)
    assert out.count() == again.count() == 7
    files = {r.source_file: r["count"] for r in again.groupBy("source_file").count().collect()}
    assert files == {"green_tripdata_2022-01.csv.gz": 4, "green_tripdata_2022-02.parquet": 3}


def test_streaming_dedupe_emits_each_key_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landed")
    os.makedirs(source)
    _month_file(spark, source, "green_tripdata_2022-01.csv.gz", _rows(1, 3) + _rows(1, 2), "csv")
    _month_file(spark, source, "green_tripdata_2022-02.parquet",
                _rows(1, 2) + [trip(VendorID=None)], "parquet")
    out = streaming.streaming_trip_dedupe(
        spark, source, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"), service="green",
        columns=["VendorID", "lpep_pickup_datetime", "total_amount", "source_file"], files_per_batch=1)
    assert out.count() == 3


def test_hourly_counts_take_late_rows_into_earlier_windows(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landed")
    os.makedirs(source)
    t = dt.datetime(2022, 1, 31, 23, 10)
    _month_file(spark, source, "green_tripdata_2022-01.csv.gz",
                [trip(lpep_pickup_datetime=t, PULocationID=5), trip(lpep_pickup_datetime=None)], "csv")
    sink, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    first = streaming.streaming_zone_hourly_counts(spark, source, sink, ckpt, files_per_batch=1)
    assert [(r.PULocationID, r.trips) for r in first.collect()] == [(5, 1)]
    # a late row for the same hour arrives in February's file
    _month_file(spark, source, "green_tripdata_2022-02.parquet",
                [trip(lpep_pickup_datetime=t + dt.timedelta(minutes=40), PULocationID=5),
                 trip(lpep_pickup_datetime=t, PULocationID=None)], "parquet")
    final = {tuple(r) for r in streaming.streaming_zone_hourly_counts(
        spark, source, sink, ckpt, files_per_batch=1).collect()}
    hour = dt.datetime(2022, 1, 31, 23)
    end = hour + dt.timedelta(hours=1)
    assert final == {(None, hour, end, 1), (5, hour, end, 2)}
