"""File, table and database writers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meterline.session import as_uri, many_folders, open_folder, settings


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet, replacing what is there by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def repartition_sink(df: DataFrame, path: str, n: int | None = None) -> None:
    """Spread rows evenly over n files (a round-robin shuffle).  Without n the
    partitioning of the plan is kept and adaptive execution sizes the files."""
    parquet_sink(df.repartition(n) if n else df, path)


def single_file_sink(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                     **options) -> None:
    """Write a small result as one file.

    ``repartition(1)`` rather than ``coalesce(1)``: the work before it keeps
    its parallelism and only the final, small result goes through one task.
    """
    writer = df.repartition(1).write.mode(mode).format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def keyed_directory_sink(df: DataFrame, root: str, keys: Sequence[str], fmt: str = "parquet",
                         partitions: int | None = None, split_by: Sequence[str] = (),
                         **options) -> None:
    """Write one directory per key value (Hive layout ``k=v``).

    By default rows are written from the tasks that hold them, with no
    shuffle: inputs that arrive as one file per key (monthly trip files, bar
    files per symbol) then give few files per directory.  With
    ``partitions``, rows are first range-partitioned on the keys and the
    ``split_by`` columns, so the files of one directory are few and large,
    and a key value holding a large share of the rows is still spread over
    several tasks by the ``split_by`` columns.  A rerun overwrites only the
    key directories present in ``df`` (dynamic partition overwrite); other
    keys keep their files.
    """
    laid_out = df.repartitionByRange(partitions, *keys, *split_by) if partitions else df
    writer = (laid_out.write.mode("overwrite").format(fmt)
              .option("partitionOverwriteMode", "dynamic").partitionBy(*keys))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(root)


def _write_in_turn(uri: str, pieces: Iterable[tuple[str, pa.RecordBatch]],
                   write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]) -> Iterator[pa.RecordBatch]:
    """Write the pieces (file under ``uri``, rows), the pieces of a file one after another.
    A file gets its name when it is complete, so a task that is run again does no harm."""
    system, folder = open_folder(uri)
    for file, run in groupby(pieces, key=lambda piece: piece[0]):
        parent, name = f"{folder}/{file}".rsplit("/", 1)
        hidden = f"{parent}/_{name}-{TaskContext.get().taskAttemptId()}"
        system.create_dir(parent, recursive=True)
        with system.open_output_stream(hidden, compression=None) as out:
            write(out, (rows for _, rows in run))
        system.move(hidden, f"{parent}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [file]})


def _pieces(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Batches sorted by ``key``, cut where its value changes."""
    for batch in batches:
        start = 0
        for value, run in groupby(batch.column(key).to_pylist()):
            size = sum(1 for _ in run)
            yield value, batch.slice(start, size)
            start += size


def _is_new(uri: str) -> bool:
    system, path = FileSystem.from_uri(uri)
    return system.get_file_info(path).type == FileType.NotFound


def named_text_sink(lines: DataFrame, root: str, header: str) -> None:
    """Write text files under fixed names: ``lines`` has ``file``, a path under the new
    folder ``root``, and ``line``.

    One task writes each file.  It does so itself, because Spark names its own files, and
    on a local or mounted folder needs several processes for each, which is slow for many
    thousands."""
    uri = as_uri(lines.sparkSession, root)
    if not _is_new(uri):
        raise FileExistsError(f"{root} is there already")

    def write_text(out: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
        out.write(f"{header}\n".encode())
        for part in parts:
            out.write("".join(f"{line}\n" for line in part.column("line").to_pylist()).encode())

    (lines.select("file", "line").repartition("file").sortWithinPartitions("file")
     .mapInArrow(lambda batches: _write_in_turn(uri, _pieces(batches, "file"), write_text), "file string")
     .write.format("noop").mode("overwrite").save())


def many_keys_sink(df: DataFrame, root: str, key: str) -> None:
    """``keyed_directory_sink`` for Parquet by one text column with many thousands of values.

    The rows of a value are brought together, so its directory holds one file unless it is
    large.  If ``root`` is new there is nothing to replace, and the tasks write the files
    themselves, for the reason given at ``named_text_sink``."""
    uri = as_uri(df.sparkSession, root)
    laid_out = df.hint("rebalance", key)
    if not _is_new(uri):
        keyed_directory_sink(laid_out, root, [key])
        return
    open_folder(uri)

    def directory(value: str | None) -> str:
        """The name that Spark gives and reads."""
        escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "__HIVE_DEFAULT_PARTITION__")
        return f"{key}={escaped}"

    def write_parquet(out: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
        first = next(parts)
        with pq.ParquetWriter(out, first.schema) as writer:
            writer.write_batch(first)
            for part in parts:
                writer.write_batch(part)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        pieces = ((f"{directory(value)}/{name}", rows.drop_columns([key])) for value, rows in _pieces(batches, key))
        return _write_in_turn(uri, pieces, write_parquet)

    laid_out.sortWithinPartitions(key).mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write headered CSV, with blanks around texts kept."""
    writer = (df.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


def warehouse_sink(df: DataFrame, table: str, fmt: str | None = None,
                   options: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Load a table through a connector (``fmt``), or the session catalog when
    no format is given.  The default mode refuses to replace existing data."""
    writer = df.write.mode(mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt:
        writer.format(fmt).option("table", table).save()
    else:
        writer.saveAsTable(table)


def create_table_as(df: DataFrame, name: str, replace: bool = True,
                    location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store a query result as a catalog table and return the stored table."""
    writer = df.write.mode("overwrite" if replace else "errorifexists").format(fmt)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def partitioned_clustered_table(df: DataFrame, name: str, partition: str, cluster: str,
                                location: str | None = None) -> DataFrame:
    """Store a table partitioned by one column and clustered by another.

    Spark rebalances the rows by the partition column: small values share a
    task and a large one is split over several, by the sizes seen in the
    shuffle itself, so the input is read once.  Small inputs are still dealt to
    all cores, because opening a folder per value takes longer than its rows.
    Rows are sorted within each task by (partition, cluster), so Parquet min/max
    statistics let readers skip files.  A rerun replaces the table.
    """
    laid_out = df.hint("rebalance", partition).sortWithinPartitions(partition, cluster)
    writer = laid_out.write.mode("overwrite").format("parquet").partitionBy(partition)
    if location:
        writer = writer.option("path", location)
    with settings(df.sparkSession, spark__sql__adaptive__coalescePartitions__minPartitionSize="16k"):
        writer.saveAsTable(name)
    return df.sparkSession.table(name)


def replace_period(df: DataFrame, name: str, partition: str, cluster: str, first: str, last: str,
                   location: str | None = None) -> DataFrame:
    """Replace the days ``first`` to ``last`` (yyyy-mm-dd) of a table partitioned by day.

    ``df`` holds rows of these days only; days of the period that it lacks leave the
    table, and all other days keep their files.  Laid out as ``partitioned_clustered_table``
    does, which makes the table if there is none.  Give it a ``location``: then a day that
    leaves the table keeps its files.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return partitioned_clustered_table(df, name, partition, cluster, location)
    held = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    held = {day for day in held if first <= day <= last}
    new = {str(row[0]) for row in df.select(partition).distinct().collect()} if held else set()
    laid_out = df.select(*spark.table(name).columns).hint("rebalance", partition).sortWithinPartitions(partition, cluster)
    with settings(spark, spark__sql__sources__partitionOverwriteMode="dynamic",
                  spark__sql__adaptive__coalescePartitions__minPartitionSize="16k"):
        laid_out.write.insertInto(name, overwrite=True)
    gone = sorted(held - new)
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(f"PARTITION ({partition} = '{day}')" for day in gone))
    return spark.table(name)


def date_partitioned_table(df: DataFrame, name: str, ts: str, cluster: str,
                           location: str | None = None, date_col: str | None = None) -> DataFrame:
    """Store a table partitioned by the date of a timestamp column and
    clustered by another column.  Filters on the date column prune
    partitions; a filter on the timestamp alone does not, so readers should
    filter on both."""
    from pyspark.sql import functions as F
    date_col = date_col or f"{ts}_date"
    return partitioned_clustered_table(df.withColumn(date_col, F.to_date(ts)), name, date_col, cluster, location)


def temp_view_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as session views and run SQL over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model as a view of this session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stored_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store a query as a catalog view, replacing an older one.  Other sessions
    read it by name, and it follows the tables it reads."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")
    return spark.table(name)


def jdbc_create_table(df: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None) -> None:
    """Replace a database table with an empty one of the DataFrame's schema."""
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, batch: int = 100_000,
                properties: dict[str, str] | None = None, connections: int | None = None) -> None:
    """Append rows through JDBC, each task sending inserts in batches of
    ``batch`` rows; ``connections`` caps the number of tasks writing at once
    (Spark coalesces to that many partitions) so the database is not flooded."""
    writer = df.write.option("batchsize", batch)
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_replace(df: DataFrame, url: str, table: str, batch: int = 100_000,
                 properties: dict[str, str] | None = None, connections: int | None = None) -> None:
    """Replace a (schema-qualified) table and its rows."""
    writer = df.write.option("batchsize", batch)
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, mode="overwrite", properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              predicates: Sequence[str] | None = None) -> DataFrame:
    """A database table; TIMESTAMP columns are read as wall-clock values
    (``timestamp_ntz``), independent of the session time zone.

    ``predicates`` are SQL conditions that together cover every row once; each
    is read by its own task.  Without them one task reads the whole table."""
    reader = spark.read.option("preferTimestampNTZ", True)
    if predicates:
        return reader.jdbc(url, table, predicates=list(predicates), properties=properties or {})
    return reader.jdbc(url, table, properties=properties or {})


def month_predicates(column: str, first: str, last: str) -> list[str]:
    """Conditions that split a table by the months first..last (yyyy-mm) of a
    timestamp column, with one more for everything else, NULL included."""
    year, month = map(int, first.split("-"))
    months = []
    while f"{year:04d}-{month:02d}" <= last:
        months.append(f"{year:04d}-{month:02d}-01 00:00:00")
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    bounds = [*months, f"{year:04d}-{month:02d}-01 00:00:00"]
    at = "{column} {op} TIMESTAMP('{value}')"
    within = [" AND ".join([at.format(column=column, op=">=", value=a), at.format(column=column, op="<", value=b)])
              for a, b in zip(bounds, bounds[1:])]
    return [*within, " OR ".join([at.format(column=column, op="<", value=bounds[0]),
                                  at.format(column=column, op=">=", value=bounds[-1]), f"{column} IS NULL"])]


def rename_part_files(spark: SparkSession, staged_root: str, target_for: Callable[[str], str]) -> list[str]:
    """Move the single part file of every leaf folder under ``staged_root`` to
    the name ``target_for(folder_relative_path)`` returns.

    Used when files must carry fixed names (Spark itself always writes
    ``part-*`` files): the data is written in parallel first, then each file
    is renamed, which is a metadata operation on the file system.  Spark lists the
    files, and several are renamed at a time, so that many thousands take seconds.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    root = path(staged_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root_uri = fs.makeQualified(root).toUri().getPath().rstrip("/")
    with many_folders(spark):
        staged = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").text(staged_root)
        listed = jvm.org.apache.hadoop.util.StringUtils.join("\n", staged._jdf.inputFiles())
    targets: dict[str, str] = {}
    for uri in listed.split("\n") if listed else []:
        file = unquote(urlsplit(uri).path)
        target = target_for(file[len(root_uri) + 1:].rsplit("/", 1)[0])
        if target in targets:
            raise FileExistsError(f"cannot move both {targets[target]} and {file} to {target}")
        targets[target] = file

    def move(item: tuple[str, str]) -> None:
        target, file = path(item[0]), path(root.toUri().getScheme(), root.toUri().getAuthority(), item[1])
        if fs.exists(target) or not fs.rename(file, target):
            raise FileExistsError(f"cannot move {item[1]} to {item[0]}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda folder: fs.mkdirs(path(folder)), {target.rsplit("/", 1)[0] for target in targets}))
        list(pool.map(move, targets.items()))
    return sorted(targets)
