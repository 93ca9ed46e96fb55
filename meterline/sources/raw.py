"""Typed views of the raw price-bar and trip tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import day_from_text, nan_to_null, symbol_from_path
from meterline.schemas import BAR_COLUMNS, PRICE_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table of the folder ``base``: ``{name}.parquet`` (a file or a
    folder of files), or else a plain folder ``{name}``."""
    path = table_path(base, name)
    if not _exists(spark, path):
        plain = f"{base.rstrip('/')}/{name}"
        if _exists(spark, plain):
            path = plain
    return spark.read.parquet(path)


def landed_bar_path() -> Column:
    """``raw/{symbol}/{file}`` of the bar file that a row was read from, as written:
    Spark gives file paths encoded as a URI."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"(raw/[^/]+/[^/]+)$", 1)


def typed_bars(raw: DataFrame) -> DataFrame:
    """Bars as landed (path, Date text, prices ...) to the typed bar layout.

    The symbol is the folder of the path; the day is the one written before
    any time and offset; NaN prices become NULL; volume stays 64-bit.
    """
    return raw.select(
        symbol_from_path("path").alias("Org"),
        day_from_text("Date").alias("Date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("Volume").cast("bigint").alias("Volume"),
        F.col("Dividends").cast("double").alias("Dividends"),
        F.col("StockSplits").cast("double").alias("StockSplits"),
    ).select(*BAR_COLUMNS)


def read_bars(spark: SparkSession, base: str) -> DataFrame:
    return typed_bars(read_table(spark, base, "price_bars"))


def read_trips(spark: SparkSession, base: str, service: str) -> DataFrame:
    """Raw trips of one service ('green' or 'yellow')."""
    return read_table(spark, base, f"{service}_trips")


def read_zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_zones")
