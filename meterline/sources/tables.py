"""Catalog tables: external tables over files, named lookups and record loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Define (or replace) a table over existing files without copying them.

    The definition is dropped first, so a second call with new files replaces
    it; only the catalog entry is dropped, never the files of an external table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    opts = dict(options or {})
    opts["path"] = location
    rendered = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    columns = f"({schema.toDDL()})" if schema is not None else ""
    spark.sql(f"CREATE TABLE {_quote(name)} {columns} USING {fmt} OPTIONS ({rendered})")
    return spark.table(name)


def point_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Let a table read the Parquet files of a folder from now on.  An existing table is
    switched in one step, and the files it has read so far stay."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)  # a result without rows has no folder yet
    if not spark.catalog.tableExists(name):
        return external_table(spark, name, location, schema=schema)
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A source or an earlier model, by name."""
    return spark.table(name)


def seed_load(spark: SparkSession, csv_path: str, name: str, schema: T.StructType,
              location: str | None = None) -> DataFrame:
    """Store a headered lookup CSV as a named table.

    Quoted text keeps surrounding blanks; an empty unquoted field is NULL and a
    quoted empty string stays empty.
    """
    df = (spark.read.schema(schema).option("header", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(csv_path))
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def records_load(spark: SparkSession, json_path: str, name: str, mode: str = "append",
                 location: str | None = None) -> DataFrame:
    """Load JSON-lines records with an inferred schema into a named table.

    ``mode`` is 'append' (the default: records are added again) or 'replace'
    (the table's rows are swapped for these records).
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    df = spark.read.json(json_path)
    writer = df.write.mode("append" if mode == "append" else "overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)
