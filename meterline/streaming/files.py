"""Streaming reads of landed trip and bar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.landing import CSV_OPTIONS, landed_patterns
from meterline.schemas import BAR_CSV_SCHEMA, TRIP_SCHEMAS
from meterline.sources.raw import landed_bar_path, typed_bars

DEFAULT_FILES_PER_BATCH = 4
BYTES_PER_BATCH = 1 << 30


def _file_name() -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)


def stream_landed_trips(spark: SparkSession, folder: str, service: str,
                        files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Monthly trip files of one service (gzip CSV and Parquet) as one stream
    with the raw columns and ``source_file``.

    Each format is its own file source; the two are unioned so that a single
    stateful operator and a single sink see every file.  Both sources are
    always declared, even before a file of that format has arrived, so the
    query keeps the shape its checkpoint was made with.
    """
    schema = TRIP_SCHEMAS[service]
    patterns = landed_patterns(folder)
    csv = (spark.readStream.schema(schema).option("header", True)
           .option("maxFilesPerTrigger", files_per_batch).options(**CSV_OPTIONS)
           .csv(patterns["csv"]))
    parquet = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
               .parquet(patterns["parquet"]))
    return (csv.withColumn("source_file", _file_name())
            .unionByName(parquet.withColumn("source_file", _file_name())))


def stream_landed_bars(spark: SparkSession, pattern: str, batch_bytes: int = BYTES_PER_BATCH) -> DataFrame:
    """Landed bar CSV files as a stream of typed bars (symbol from the path), in
    batches of about ``batch_bytes``."""
    raw = (spark.readStream.schema(BAR_CSV_SCHEMA).option("header", True)
           .option("maxBytesPerTrigger", batch_bytes).csv(pattern))
    return typed_bars(raw.withColumn("path", landed_bar_path()))
