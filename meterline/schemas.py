"""Schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landed daily-bar CSV file, in file order (matched by position).
BAR_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("StockSplits", T.DoubleType()),
])

BAR_COLUMNS = ["Org", "Date", "Open", "High", "Low", "Close", "Volume",
               "Dividends", "StockSplits"]
REPORT_COLUMNS = ["Org", "Date", "Open", "High", "Low", "Close", "Volume"]
PRICE_COLUMNS = ["Open", "High", "Low", "Close"]

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

GREEN_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", _L),
    T.StructField("lpep_pickup_datetime", _TS),
    T.StructField("lpep_dropoff_datetime", _TS),
    T.StructField("store_and_fwd_flag", _S),
    T.StructField("RatecodeID", _L),
    T.StructField("PULocationID", _L),
    T.StructField("DOLocationID", _L),
    T.StructField("passenger_count", _L),
    T.StructField("trip_distance", _D),
    T.StructField("fare_amount", _D),
    T.StructField("extra", _D),
    T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D),
    T.StructField("ehail_fee", _D),
    T.StructField("improvement_surcharge", _D),
    T.StructField("total_amount", _D),
    T.StructField("payment_type", _L),
    T.StructField("trip_type", _L),
    T.StructField("congestion_surcharge", _D),
])

YELLOW_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", _L),
    T.StructField("tpep_pickup_datetime", _TS),
    T.StructField("tpep_dropoff_datetime", _TS),
    T.StructField("passenger_count", _L),
    T.StructField("trip_distance", _D),
    T.StructField("RatecodeID", _L),
    T.StructField("store_and_fwd_flag", _S),
    T.StructField("PULocationID", _L),
    T.StructField("DOLocationID", _L),
    T.StructField("payment_type", _L),
    T.StructField("fare_amount", _D),
    T.StructField("extra", _D),
    T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D),
    T.StructField("improvement_surcharge", _D),
    T.StructField("total_amount", _D),
    T.StructField("congestion_surcharge", _D),
])

TRIP_SCHEMAS = {"green": GREEN_TRIP_SCHEMA, "yellow": YELLOW_TRIP_SCHEMA}

# Time-column prefix of each service's monthly files.
TIME_PREFIX = {"green": "lpep", "yellow": "tpep"}

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", _L),
    T.StructField("Borough", _S),
    T.StructField("Zone", _S),
    T.StructField("service_zone", _S),
])


def pickup_column(service: str) -> str:
    return f"{TIME_PREFIX[service]}_pickup_datetime"


def dropoff_column(service: str) -> str:
    return f"{TIME_PREFIX[service]}_dropoff_datetime"

# Monthly files of the for-hire vehicle service.
FHV_TRIP_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", _S),
    T.StructField("pickup_datetime", _TS),
    T.StructField("dropOff_datetime", _TS),
    T.StructField("PUlocationID", _L),
    T.StructField("DOlocationID", _L),
    T.StructField("SR_Flag", _L),
    T.StructField("Affiliated_base_number", _S),
])
TRIP_SCHEMAS["fhv"] = FHV_TRIP_SCHEMA
