"""Daily price-bar jobs: landing, typing, de-duplicated reports and summaries.

The bar symbol lives only in the landed path (raw/{symbol}/{symbol}_{year}.csv);
``meterline.sources.raw.typed_bars`` turns it into the ``Org`` column and
parses the day, so every job below starts from typed bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import symbol_from_path
from meterline.schemas import BAR_COLUMNS, BAR_CSV_SCHEMA, REPORT_COLUMNS
from meterline.session import fresh_dir, many_folders, run_dir
from meterline.sinks.writers import (
    many_keys_sink, named_text_sink, partitioned_clustered_table, single_file_sink)
from meterline.sources.files import csv_scan_typed
from meterline.sources.raw import landed_bar_path, read_bars, read_table, typed_bars

DEFAULT_THRESHOLD = 40.0


def choose_symbols(bars: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Bars of the chosen symbols (all when None)."""
    return bars if symbols is None else bars.where(F.col("Org").isin(list(symbols)))


# --- reports --------------------------------------------------------------

def price_report(bars: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Distinct Org, Date, Open, High, Low, Close, Volume over the chosen
    symbols: whole-row copies collapse, revised bars stay."""
    return choose_symbols(bars, symbols).select(*REPORT_COLUMNS).distinct()


def price_report_with_actions(bars: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """The report with Dividends and StockSplits, distinct over all nine columns."""
    return choose_symbols(bars, symbols).select(*BAR_COLUMNS).distinct()


def store_report(report: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store a report as a new table; an existing table is never overwritten."""
    writer = report.write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return report.sparkSession.table(name)


def high_price_volume_by_symbol(bars: DataFrame, x: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct (Org, Date, Volume) of bars whose High is strictly above x."""
    return bars.where(F.col("High") > x).select("Org", "Date", "Volume").distinct()


def high_price_days(bars: DataFrame, x: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every bar whose High is strictly above x, copies kept."""
    return bars.where(F.col("High") > x).select("Org", "Date", "Volume", "High")


def price_report_by_date_table(bars: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """The report stored partitioned by Date and ordered by Org within each
    partition; a rerun replaces the table."""
    stored = partitioned_clustered_table(price_report(bars), name, "Date", "Org", location)
    return stored.select(*REPORT_COLUMNS)


# --- analytics --------------------------------------------------------------

def price_daily_return(bars: DataFrame) -> DataFrame:
    """Close-to-close return of each symbol against its previous trading day.

    One row per (Org, Date).  A day whose non-NULL closes disagree (revised
    bars) has no close.  The window runs per symbol over one row per day, so
    its partitions are bounded by the number of trading days.
    """
    daily = (bars.groupBy("Org", "Date")
             .agg(F.min("Close").alias("_lo"), F.max("Close").alias("_hi"))
             .select("Org", "Date", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("close")))
    w = Window.partitionBy("Org").orderBy("Date")
    with_prev = daily.select(
        "Org", "Date", "close",
        F.lag("Date").over(w).alias("prev_date"),
        F.lag("close").over(w).alias("prev_close"))
    ret = F.when(F.col("prev_close") != 0,
                 F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0))
    return with_prev.withColumn("daily_return", ret)


def symbol_trailing_30_days(bars: DataFrame) -> DataFrame:
    """For each symbol and trading day, figures over the 30 calendar days up to it.

    The frame is one of dates, not of rows, so it holds fewer rows after days without
    trading.  A day whose bars disagree on close or volume has none."""
    agreed = lambda c: F.when(F.min(c) == F.max(c), F.min(c))
    daily = bars.groupBy("Org", "Date").agg(agreed("Close").alias("close"), agreed("Volume").alias("_volume"))
    last_30 = Window.partitionBy("Org").orderBy(F.unix_date("Date")).rangeBetween(-29, 0)
    return daily.select(
        "Org", "Date", "close", F.count(F.lit(1)).over(last_30).alias("trading_days"),
        F.min("close").over(last_30).alias("low_close"), F.max("close").over(last_30).alias("high_close"),
        F.avg("close").over(last_30).alias("mean_close"), F.sum("_volume").over(last_30).alias("total_volume"))


def sector_price_index(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily price index per sector, starting at 100: the running product of the
    mean daily return of its symbols, each weighing the same.

    The running window sees one row per sector and day."""
    returns = price_daily_return(bars).select("Org", "Date", "daily_return")
    sectors = companies.select(F.col("symbol").alias("Org"), "gics_sector")
    daily = returns.join(sectors, "Org").groupBy("gics_sector", "Date").agg(
        F.count("daily_return").alias("symbols"), F.avg("daily_return").alias("sector_return"))
    growth = F.product(F.lit(1.0) + F.coalesce("sector_return", F.lit(0.0)))
    so_far = Window.partitionBy("gics_sector").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", F.lit(100.0) * growth.over(so_far))


def symbol_drawdowns(bars: DataFrame) -> DataFrame:
    """The deepest fall of each symbol from an earlier peak, and when it had recovered.

    Days without one agreed close above 0 are left out."""
    days = price_daily_return(bars).select("Org", "Date", "close").where(F.col("close") > 0)
    so_far = Window.partitionBy("Org").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    falls = days.withColumn("peak", F.max("close").over(so_far)).withColumn("fall", F.lit(1.0) - F.col("close") / F.col("peak"))
    # of equal falls the first day
    worst = falls.groupBy("Org").agg(F.max(F.struct("fall", (-F.unix_date("Date")).alias("day"), "peak")).alias("w")).select(
        "Org", F.col("w.fall").alias("max_fall"), F.date_from_unix_date(-F.col("w.day")).alias("trough"), F.col("w.peak").alias("top"))
    first = lambda condition: F.min(F.when((F.col("max_fall") > 0) & condition, F.col("Date")))
    return days.join(worst, "Org").groupBy("Org", "max_fall").agg(
        first(F.col("close") == F.col("top")).alias("peak_date"), first(F.col("Date") == F.col("trough")).alias("trough_date"),
        first((F.col("Date") > F.col("trough")) & (F.col("close") >= F.col("top"))).alias("recovery_date"),
    ).select("Org", "peak_date", "trough_date", "recovery_date", "max_fall")


def symbol_yearly_summary(raw_bars: DataFrame) -> DataFrame:
    """Per symbol and year, from landed bars without whole-row copies: trading span, price range,
    traded volume, dividends and the number of split days.

    Two aggregation levels: per (Org, Date) first, then per (Org, year), so
    the distinct counts need no separate pass.  The same bar under two paths
    is no copy.
    """
    per_day = typed_bars(raw_bars.distinct()).groupBy("Org", "Date").agg(
        F.min("Low").alias("low"), F.max("High").alias("high"),
        F.sum("Volume").alias("volume"), F.sum("Dividends").alias("dividends"),
        F.max(F.coalesce(F.col("StockSplits") > 0, F.lit(False))).alias("split_day"))
    return (per_day.groupBy("Org", F.year("Date").alias("year")).agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.count("Date").cast("bigint").alias("trading_days"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.sum("volume").alias("volume"), F.sum("dividends").alias("dividends"),
        F.count_if(F.col("split_day") & F.col("Date").isNotNull()).cast("bigint").alias("splits")))


def sector_daily_volume(raw_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily traded volume and trading-symbol count per sector.

    Landed bars without whole-row copies are joined to the company list on the exact
    symbol (bars without a company drop out), and volume is
    summed per (sector, day).  The join happens after a per-(Org, Date)
    pre-aggregation, so only one row per symbol and day crosses it.
    """
    per_symbol_day = (typed_bars(raw_bars.distinct()).groupBy("Org", "Date")
                      .agg(F.sum("Volume").alias("volume")))
    sectors = companies.select(F.col("symbol").alias("Org"), "gics_sector")
    joined = per_symbol_day.join(sectors, "Org", "inner")
    return joined.groupBy("gics_sector", "Date").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.count("Org").cast("bigint").alias("symbols"))


def symbol_coverage(companies: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Symbols in the company list, in the landed bars, or both, with the
    number of bar rows (copies included) per symbol."""
    bar_counts = (raw_bars.select(symbol_from_path("path").alias("symbol"))
                  .where(F.col("symbol").isNotNull())
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_rows")))
    listed = companies.select("symbol", F.lit(True).alias("_listed")).where(F.col("symbol").isNotNull())
    joined = listed.join(bar_counts, "symbol", "full_outer")
    return joined.select(
        "symbol",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_companies"),
        F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint").alias("bar_rows"))


def company_list_load(companies: DataFrame) -> DataFrame:
    """Every column of the company list as unparsed text."""
    return companies.select(*[F.col(c).cast("string").alias(c) for c in companies.columns])


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """The company file read as headered CSV, every column as text."""
    return spark.read.option("header", True).csv(path)


# --- landing ----------------------------------------------------------------

def price_history_extract(bars: DataFrame, out_root: str, symbols: Sequence[str] | None = None,
                          start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Land bars of the chosen symbols and days (inclusive) as headered CSV,
    one file per symbol and year at ``raw/{symbol}/{symbol}_{year}.csv``.

    Each file is written by one task (a year of one symbol is at most 366 rows).
    ``out_root`` must not hold landed files yet.  Returns the files read back.
    """
    spark = bars.sparkSession
    chosen = choose_symbols(bars, symbols).where(F.col("Date").between(F.lit(start).cast("date"),
                                                                       F.lit(end).cast("date")))
    org = F.coalesce("Org", F.lit("__HIVE_DEFAULT_PARTITION__"))
    columns = {"Date": F.date_format("Date", "yyyy-MM-dd"), **{c: F.col(c) for c in BAR_COLUMNS[2:]}}
    named_text_sink(chosen.select(
        F.format_string("%s/%s_%d.csv", org, org, F.year("Date")).alias("file"),
        F.to_csv(F.struct(*[c.alias(name) for name, c in columns.items()])).alias("line")), f"{out_root}/raw", ",".join(columns))
    return read_landed_bars(spark, f"{out_root}/raw/*/*.csv").select(
        "Org", F.year("Date").alias("year"), *BAR_COLUMNS[1:])


def read_landed_bars(spark: SparkSession, pattern: str) -> DataFrame:
    """Landed bar CSV files read with the fixed bar schema; the symbol comes
    from each file's folder."""
    with many_folders(spark):
        raw = csv_scan_typed(spark, pattern, BAR_CSV_SCHEMA)
    return typed_bars(raw.withColumn("path", landed_bar_path()))


def price_csv_to_parquet(spark: SparkSession, csv_pattern: str, out_root: str) -> DataFrame:
    """Read landed bar CSV with the fixed schema and write typed Parquet, one
    directory per symbol (``Org=...``).  A rerun over some symbols' files
    replaces only those symbols' directories.  Returns the Parquet read back."""
    many_keys_sink(read_landed_bars(spark, csv_pattern), out_root, "Org")
    # with a schema, or symbols of digits only would be read as numbers
    schema = T.StructType([T.StructField("Org", T.StringType()), T.StructField("Date", T.DateType()), *BAR_CSV_SCHEMA.fields[1:]])
    with many_folders(spark):
        return spark.read.schema(schema).parquet(out_root).select(*BAR_COLUMNS)


# --- jobs over the raw tables -------------------------------------------------

def price_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report over all symbols, stored as a new report table."""
    location = fresh_dir(spark, "price_report")
    name = "price_report_" + location.rsplit("-", 1)[1]
    return store_report(price_report(read_bars(spark, base)), name, location)


def price_report_with_actions_job(spark: SparkSession, base: str) -> DataFrame:
    return price_report_with_actions(read_bars(spark, base))


def high_price_volume_by_symbol_job(spark: SparkSession, base: str) -> DataFrame:
    """Written as one small Parquet file, returned as read back."""
    path = fresh_dir(spark, "high_price_volume_by_symbol")
    single_file_sink(high_price_volume_by_symbol(read_bars(spark, base)), path)
    return spark.read.parquet(path)


def high_price_days_job(spark: SparkSession, base: str) -> DataFrame:
    path = fresh_dir(spark, "high_price_days")
    single_file_sink(high_price_days(read_bars(spark, base)), path)
    return spark.read.parquet(path)


def price_report_by_date_table_job(spark: SparkSession, base: str) -> DataFrame:
    bars = read_bars(spark, base)
    return price_report_by_date_table(bars, "price_report_by_date",
                                      run_dir(spark, "price_report_by_date"))


def price_daily_return_job(spark: SparkSession, base: str) -> DataFrame:
    return price_daily_return(read_bars(spark, base))


def symbol_trailing_30_days_job(spark: SparkSession, base: str) -> DataFrame:
    return symbol_trailing_30_days(read_bars(spark, base))


def symbol_yearly_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return symbol_yearly_summary(read_table(spark, base, "price_bars"))


def sector_daily_volume_job(spark: SparkSession, base: str) -> DataFrame:
    return sector_daily_volume(read_table(spark, base, "price_bars"), read_table(spark, base, "companies"))


def sector_price_index_job(spark: SparkSession, base: str) -> DataFrame:
    return sector_price_index(read_bars(spark, base), read_table(spark, base, "companies"))


def symbol_drawdowns_job(spark: SparkSession, base: str) -> DataFrame:
    return symbol_drawdowns(read_bars(spark, base))


def symbol_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return symbol_coverage(read_table(spark, base, "companies"), read_table(spark, base, "price_bars"))


def company_list_load_job(spark: SparkSession, base: str) -> DataFrame:
    return company_list_load(read_table(spark, base, "companies"))


def price_history_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return price_history_extract(read_bars(spark, base), fresh_dir(spark, "price_history"))
