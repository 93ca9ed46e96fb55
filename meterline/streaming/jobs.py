"""Streaming jobs: incremental loads, de-duplicated reports and hourly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.schemas import REPORT_COLUMNS, TRIP_SCHEMAS, pickup_column
from meterline.session import many_folders
from meterline.streaming.files import BYTES_PER_BATCH, DEFAULT_FILES_PER_BATCH, stream_landed_bars, stream_landed_trips


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process the files present now and append the rows to a Parquet sink.

    The sink's commit log makes each micro-batch visible exactly once, and the
    source's checkpoint remembers finished files.
    """
    run_to_end(stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))


def incremental_trip_load(spark: SparkSession, landed_folder: str, service: str, sink: str,
                          checkpoint: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Load monthly files one batch of files at a time into a Parquet table,
    remembering finished files: a restart or rerun adds nothing twice.
    Returns the table as committed so far."""
    append_to_parquet(stream_landed_trips(spark, landed_folder, service, files_per_batch), sink, checkpoint)
    columns = [f.name for f in TRIP_SCHEMAS[service].fields] + ["source_file"]
    return spark.read.parquet(sink).select(*columns)


def streaming_price_report(spark: SparkSession, bar_pattern: str, sink: str, checkpoint: str,
                           batch_bytes: int = BYTES_PER_BATCH) -> DataFrame:
    """Maintain the de-duplicated daily price report while bar files arrive.

    The stream keeps every report row seen so far in its state store and
    emits a row only the first time it appears, so a file delivered twice adds
    nothing.  State grows with the report (symbols x trading days), not with
    the number of deliveries.  A bar file holds at most a year of one symbol,
    so batches are measured in bytes: each opens and commits every part of the
    state, which takes seconds however few files it has.
    """
    bars = stream_landed_bars(spark, bar_pattern, batch_bytes)
    with many_folders(spark):
        append_to_parquet(bars.select(*REPORT_COLUMNS).dropDuplicates(), sink, checkpoint)
    return spark.read.parquet(sink).select(*REPORT_COLUMNS)


DEDUPE_COLUMNS = ["VendorID", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount",
                  "source_file"]


def streaming_trip_dedupe(spark: SparkSession, landed_folder: str, sink: str, checkpoint: str,
                          service: str = "yellow", columns: Sequence[str] | None = None,
                          files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Drop rows without vendor and keep the first row of each (vendor,
    pickup time) as files stream in; a restart emits no key twice.

    Late rows may come from any past month, so no watermark bounds the
    state: it holds one key per distinct trip (a RocksDB state store keeps it
    on disk).
    """
    pickup = pickup_column(service)
    keep = list(columns) if columns else ["VendorID", pickup, *DEDUPE_COLUMNS[1:]]
    stream = stream_landed_trips(spark, landed_folder, service, files_per_batch)
    deduped = (stream.where(F.col("VendorID").isNotNull()).select(*keep)
               .dropDuplicates(["VendorID", pickup]))
    append_to_parquet(deduped, sink, checkpoint)
    return spark.read.parquet(sink).select(*keep)


def streaming_zone_hourly_counts(spark: SparkSession, landed_folder: str, sink: str, checkpoint: str,
                                 service: str = "green",
                                 files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Hourly pickup counts per zone over one-hour tumbling windows, late
    rows included.

    No row may be dropped for being late, so the aggregation runs without a
    watermark in update mode: every micro-batch writes the new totals of the
    (zone, hour) groups it touched to its own folder ``batch_id=N``, replacing
    that folder if the batch is replayed after a failure.  The current table
    takes, per group, the total of the latest batch.
    """
    pickup = pickup_column(service)
    stream = stream_landed_trips(spark, landed_folder, service, files_per_batch)
    hour = F.window(pickup, "1 hour")
    counts = (stream.where(F.col(pickup).isNotNull())
              .groupBy("PULocationID", hour.alias("w"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .select("PULocationID", F.col("w.start").alias("window_start"), "trips"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return current_hourly_counts(spark, sink)


def current_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest total of every (zone, hour) group written so far."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("PULocationID", "window_start").agg(
        F.max_by("trips", "batch_id").alias("trips"))
    return latest.select("PULocationID", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         F.col("trips").cast("bigint"))
