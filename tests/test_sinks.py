"""Round trips of the writers and stored tables."""

import datetime as dt
import glob
import os
import re
from urllib.parse import unquote

from pyspark.sql import functions as F

from meterline.plans import prices
from meterline.sinks import writers
from meterline.sources.raw import read_bars
from tests.conftest import data_dir


def test_single_file_sink_writes_one_file(spark, scratch_dir):
    out = os.path.join(scratch_dir, "one")
    writers.single_file_sink(spark.range(1000).repartition(7), out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert spark.read.parquet(out).count() == 1000


def test_keyed_directory_sink_replaces_only_rewritten_keys(spark, scratch_dir):
    out = os.path.join(scratch_dir, "keyed")
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    writers.keyed_directory_sink(df, out, ["k"])
    writers.keyed_directory_sink(spark.createDataFrame([("a", 9)], "k string, v int"), out, ["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("k", "v").collect())
    assert got == [("a", 9), ("b", 3)]


def test_report_table_is_never_overwritten(spark, scratch_dir):
    import pytest
    bars = read_bars(spark, data_dir("sf0.001"))
    loc = os.path.join(scratch_dir, "report")
    prices.store_report(prices.price_report(bars), "report_once", loc)
    with pytest.raises(Exception):
        prices.store_report(prices.price_report(bars), "report_once", loc)


def test_price_history_files_have_fixed_names(spark, scratch_dir):
    bars = read_bars(spark, data_dir("sf0.01"))
    out = os.path.join(scratch_dir, "extract")
    back = prices.price_history_extract(bars, out)
    names = sorted(os.path.relpath(p, out) for p in glob.glob(os.path.join(out, "raw", "*", "*.csv")))
    assert names and all(n.split("/")[2] == f"{n.split('/')[1]}_2023.csv" for n in names)
    assert back.count() == bars.where(F.year("Date") == 2023).count()


def test_a_landed_folder_holds_its_file_only(spark, scratch_dir):
    import pytest
    bars = read_bars(spark, data_dir("sf0.01"))
    prices.price_history_extract(bars, os.path.join(scratch_dir, "bars"))
    prices.price_csv_to_parquet(spark, f"{scratch_dir}/bars/raw/*/*.csv", os.path.join(scratch_dir, "typed"))
    for org in {r.Org for r in bars.where("year(Date) = 2023").select("Org").distinct().collect()}:
        assert os.listdir(os.path.join(scratch_dir, "bars", "raw", org)) == [f"{org}_2023.csv"]
        assert len(os.listdir(os.path.join(scratch_dir, "typed", f"Org={org}"))) == 1
    with pytest.raises(FileExistsError):
        prices.price_history_extract(bars, os.path.join(scratch_dir, "bars"))


def test_many_keys_in_a_new_folder_are_laid_out_as_in_an_old_one(spark, scratch_dir):
    keys = ["a", "é ü", "a b+%41", "x=1:2", "[q]^{'}\"#*?\\", "1", None]
    rows = spark.createDataFrame([(k, v) for k in keys for v in range(3)], "k string, v long")
    new, old = os.path.join(scratch_dir, "new"), os.path.join(scratch_dir, "old")
    writers.many_keys_sink(rows, new, "k")
    writers.keyed_directory_sink(rows, old, ["k"])
    folders = lambda root: sorted(f for f in os.listdir(root) if f.startswith("k="))
    assert folders(new) == folders(old)
    writers.many_keys_sink(spark.createDataFrame([("x=1:2", 9)], "k string, v long"), new, "k")
    got = [tuple(r) for r in spark.read.schema("v long, k string").parquet(new).select("k", "v").collect()]
    assert sorted(got, key=str) == sorted([("x=1:2", 9), *((k, v) for k in keys if k != "x=1:2" for v in range(3))], key=str)


def test_jdbc_create_then_append_in_batches(spark):
    url = "jdbc:derby:memory:sink_test;create=true"
    df = spark.range(2500).withColumn("x", F.col("id") * 2)
    writers.jdbc_create_table(df, url, "numbers")
    assert spark.read.jdbc(url, "numbers").count() == 0
    writers.jdbc_append(df, url, "numbers", batch=1000)
    writers.jdbc_append(df, url, "numbers", batch=1000)
    assert spark.read.jdbc(url, "numbers").count() == 5000
    writers.jdbc_replace(df, url, "numbers")
    assert spark.read.jdbc(url, "numbers").count() == 2500


def test_csv_temp_view_and_warehouse_writers(spark, scratch_dir):
    df = spark.createDataFrame([(1, " a b "), (2, None)], "id int, s string")
    out = os.path.join(scratch_dir, "csv")
    writers.csv_sink(df, out)
    back = spark.read.option("header", True).schema("id int, s string").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [(1, " a b "), (2, None)]
    writers.repartition_sink(df, os.path.join(scratch_dir, "three"), 3)
    assert len(glob.glob(os.path.join(scratch_dir, "three", "part-*"))) <= 3
    joined = writers.temp_view_sql(spark, {"a": df, "b": df}, "SELECT a.id FROM a JOIN b ON a.id = b.id")
    assert sorted(r.id for r in joined.collect()) == [1, 2]
    writers.warehouse_sink(df, "wh_table")
    import pytest
    with pytest.raises(Exception):
        writers.warehouse_sink(df, "wh_table")
    assert spark.table("wh_table").count() == 2


def test_union_operators(spark):
    from meterline.operators.relational import concat_by_name, union_all, union_distinct
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, s string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "id int, s string")
    assert union_distinct([a, b]).count() == 2
    assert union_all([a, b]).count() == 4
    c = spark.createDataFrame([("y", 3)], "s string, other int")
    merged = concat_by_name([a, c])
    assert merged.columns == ["id", "s", "other"] and merged.count() == 3


def test_partitioned_table_holds_all_rows_sorted_in_each_file(spark, scratch_dir):
    df = spark.range(200).select((F.col("id") % 7).alias("p"), (F.col("id") % 5).alias("c"), "id")
    stored = writers.partitioned_clustered_table(df, "layout", "p", "c", os.path.join(scratch_dir, "layout"))
    assert sorted(map(tuple, stored.select("p", "c", "id").collect())) == sorted(map(tuple, df.collect()))
    for file in glob.glob(os.path.join(scratch_dir, "layout", "p=*", "*.parquet")):
        order = [r.c for r in spark.read.parquet(file).coalesce(1).collect()]
        assert order == sorted(order)


def test_month_predicates_cover_every_row_once():
    import duckdb
    parts = writers.month_predicates("t", "2022-11", "2023-02")
    assert len(parts) == 5
    times = ["'2022-10-31 23:59:59'", "'2022-11-01'", "'2022-12-31 23:59:59'", "'2023-02-28 23:59:59'", "'2023-03-01'", "NULL"]
    sql = " UNION ALL ".join(f"SELECT CAST({t} AS TIMESTAMP) AS t" for t in times)
    rows = [duckdb.sql(f"SELECT count(*) FROM ({sql}) WHERE " + re.sub(r"TIMESTAMP\((.*?)\)", r"TIMESTAMP \1", p)).fetchall()[0][0]
            for p in parts]
    assert rows == [1, 1, 0, 1, 3]


def test_part_files_are_not_moved_when_two_would_get_one_name(spark, scratch_dir):
    import pytest
    staged = os.path.join(scratch_dir, "staged")
    spark.createDataFrame([("a b+%", 1), ("c", 2)], "k string, v int").repartition("k").write.partitionBy("k").csv(staged)
    with pytest.raises(FileExistsError):
        writers.rename_part_files(spark, staged, lambda folder: f"{scratch_dir}/named/all.csv")
    assert not os.path.exists(f"{scratch_dir}/named")
    writers.rename_part_files(spark, staged, lambda folder: f"{scratch_dir}/named/{unquote(folder[2:])}.csv")
    assert sorted(f for f in os.listdir(f"{scratch_dir}/named") if f[0] != ".") == ["a b+%.csv", "c.csv"]
