"""Streams that remember: what a batch leaves behind is stored for the next one.

Each micro-batch reads the tables that the batch before it left, and writes its own
under ``{table}/batch_id=N``.  A batch that is repeated after a stop writes the same
folders again from the same input, so nothing is lost or doubled.  What a job remembers
is a Spark table of any size, and it forgets rows by leaving them out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.streaming.jobs import run_to_end

Step = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def run_remembering(stream: DataFrame, step: Step, folder: str, schemas: dict[str, str]) -> None:
    """Run a stream over the files present now.

    ``step`` is given a batch and what was remembered, and returns the rows to write to
    each table of ``schemas``; one of them is ``memory``, which the next batch is given.
    The first batch is given an empty one."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        before = f"{folder}/memory/batch_id={number - 1}"
        reader = session.read.schema(schemas["memory"])
        memory = reader.parquet(before) if number else session.createDataFrame([], schemas["memory"])
        batch.persist()
        try:
            for name, rows in step(batch, memory).items():
                rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={number}")
        finally:
            batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def written(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """All rows that the batches have written to a table."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}").drop("batch_id")


def remembered(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What the last batch left behind."""
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(f"{folder}/memory")
    last = rows.select("batch_id").agg({"batch_id": "max"}).first()[0]
    return rows.where(rows["batch_id"] == last).drop("batch_id")
