"""File scans.

All readers return lazy DataFrames; nothing is read until an action runs, so
filters and column selections of the caller reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_scan_typed(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType,
                   **options) -> DataFrame:
    """Headered CSV read with a fixed schema matched by position.

    Gzip files (``*.csv.gz``) are decompressed transparently; they cannot be
    split, so each such file is read by one task.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(_paths(paths))


def csv_scan_gzip(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType,
                  **options) -> DataFrame:
    """Gzip-compressed headered CSV (``*.csv.gz``) with a fixed schema.  A gzip
    file cannot be split, so each is read by one task: land such files as
    Parquet once and let later jobs read the Parquet."""
    return csv_scan_typed(spark, paths, schema, **options)


def csv_scan_untyped(spark: SparkSession, paths: str | Iterable[str], **options) -> DataFrame:
    """Headered CSV read with every column kept as text."""
    reader = spark.read.option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(_paths(paths))


def csv_scan_inferred(spark: SparkSession, paths: str | Iterable[str],
                      sampling_ratio: float = 1.0, **options) -> DataFrame:
    """Headered CSV read whose column types are inferred from all rows (or a
    sample of them).  Inference is an extra pass over the data; prefer a fixed
    schema for repeated loads."""
    reader = (spark.read.option("header", True).option("inferSchema", True)
              .option("samplingRatio", sampling_ratio))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(_paths(paths))


def parquet_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet file(s), directory or glob; the schema comes from the footers."""
    return spark.read.parquet(*paths)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a glob, on any Hadoop-compatible file system (metadata
    only: the names are listed, no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    out = []
    for status in statuses:
        if status.isFile():
            out.append(status.getPath().toString())
        else:
            for child in fs.listStatus(status.getPath()):
                name = child.getPath().getName()
                if child.isFile() and not name.startswith(("_", ".")):
                    out.append(child.getPath().toString())
    return sorted(out)
