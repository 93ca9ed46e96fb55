import datetime as dt
import os

import pytest

from meterline.plans import prices
from meterline.sources.raw import typed_bars
from meterline.streaming.jobs import streaming_price_report

RAW = "path string, Date string, Open double, High double, Low double, Close double, Volume bigint, " \
      "Dividends double, StockSplits double"


def raw_bars(spark, rows):
    return spark.createDataFrame(rows, RAW)


def bars(spark, rows):
    return typed_bars(raw_bars(spark, rows))


def test_report_collapses_copies_and_keeps_revisions(spark):
    p = "raw/AAA/AAA_2023.csv"
    rows = [
        (p, "2023-03-06 00:00:00-05:00", 10.0, 41.0, 9.0, 10.5, 100, 0.0, 0.0),
        (p, "2023-03-06 00:00:00-05:00", 10.0, 41.0, 9.0, 10.5, 100, 0.0, 0.0),   # same bar twice
        (p, "2023-03-06 00:00:00-05:00", 10.0, 41.0, 9.0, 10.5, 100, 0.25, 0.0),  # differs in Dividends
        (p, "2023-03-06 00:00:00-05:00", 10.0, 41.0, 9.0, 11.5, 100, 0.0, 0.0),   # revised close
    ]
    b = bars(spark, rows)
    assert prices.price_report(b).count() == 2
    assert prices.price_report_with_actions(b).count() == 3


def test_high_threshold_drops_equal_null_and_nan(spark):
    p = "raw/AAA/AAA_2023.csv"
    rows = [(p, "2023-03-06", 1.0, h, 1.0, 1.0, 3_000_000_000, 0.0, 0.0)
            for h in (40.0, None, float("nan"), 40.5)]
    out = prices.high_price_days(bars(spark, rows)).collect()
    assert [(r.High, r.Volume) for r in out] == [(40.5, 3_000_000_000)]


def test_daily_return_uses_previous_trading_day_and_drops_conflicts(spark):
    p = "raw/AAA/AAA_2023.csv"
    rows = [(p, "2023-03-03", 1.0, 1.0, 1.0, 10.0, 1, 0.0, 0.0),
            (p, "2023-03-06", 1.0, 1.0, 1.0, 11.0, 1, 0.0, 0.0),
            (p, "2023-03-07", 1.0, 1.0, 1.0, 12.0, 1, 0.0, 0.0),
            (p, "2023-03-07", 1.0, 1.0, 1.0, 13.0, 1, 0.0, 0.0),
            (p, "2023-03-08", 1.0, 1.0, 1.0, 13.0, 1, 0.0, 0.0)]
    got = {r.Date: r for r in prices.price_daily_return(bars(spark, rows)).collect()}
    assert got[dt.date(2023, 3, 3)].prev_date is None
    assert got[dt.date(2023, 3, 6)].prev_date == dt.date(2023, 3, 3)
    assert abs(got[dt.date(2023, 3, 6)].daily_return - 0.1) < 1e-12
    assert got[dt.date(2023, 3, 7)].close is None
    assert got[dt.date(2023, 3, 8)].prev_close is None and got[dt.date(2023, 3, 8)].daily_return is None


def test_symbol_coverage_both_directions(spark):
    companies = spark.createDataFrame([("AAA", "Money"), ("BBB", "Care")], "symbol string, gics_sector string")
    raw = spark.createDataFrame([("raw/AAA/AAA_2023.csv",), ("raw/AAA/AAA_2023.csv",), ("raw/ZZZ/ZZZ_2020.csv",)],
                                "path string")
    got = {r.symbol: (r.in_companies, r.bar_rows) for r in prices.symbol_coverage(companies, raw).collect()}
    assert got == {"AAA": (True, 2), "BBB": (True, 0), "ZZZ": (False, 1)}


def test_yearly_summary_counts_split_days_and_revised_volume(spark):
    p = "raw/AAA/AAA_2023.csv"
    rows = [(p, "2023-03-03", 1.0, 5.0, 0.5, 2.0, 10, 0.0, 2.0),
            (p, "2023-03-03", 1.0, 5.0, 0.5, 2.0, 10, 0.0, 2.0),
            (p, "2023-03-06", 1.0, 6.0, 0.7, 2.0, 10, 0.5, 0.0),
            (p, "2023-03-06", 1.0, 6.0, 0.7, 2.5, 10, 0.5, 0.0)]
    r = prices.symbol_yearly_summary(raw_bars(spark, rows)).collect()[0]
    assert (r.trading_days, r.low, r.high, r.volume, r.dividends, r.splits) == (2, 0.5, 6.0, 30, 1.0, 1)


def test_same_bar_under_two_paths_is_no_copy(spark):
    rows = [(f"raw/AAA/AAA_{year}.csv", "2023-03-03", 1.0, 5.0, 0.5, 2.0, 10, 0.0, 0.0) for year in (2022, 2023, 2023)]
    assert prices.symbol_yearly_summary(raw_bars(spark, rows)).first().volume == 20


@pytest.mark.parametrize("symbols", [["^GSPC", "A B", "X+Y", "P%5E"], ["0700", "7203"]])
def test_symbols_survive_landing_and_typing_as_written(spark, scratch_dir, symbols):
    rows = [(f"raw/{s}/{s}_2023.csv", "2023-03-03", 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0) for s in symbols]
    landed = prices.price_history_extract(bars(spark, rows), f"{scratch_dir}/csv")
    assert sorted(r.Org for r in landed.collect()) == sorted(symbols)
    pattern = f"{scratch_dir}/csv/raw/*/*.csv"
    typed = prices.price_csv_to_parquet(spark, pattern, f"{scratch_dir}/typed")
    assert sorted(r.Org for r in typed.collect()) == sorted(symbols)
    report = streaming_price_report(spark, pattern, f"{scratch_dir}/report", f"{scratch_dir}/progress")
    assert sorted(r.Org for r in report.collect()) == sorted(symbols)


def test_many_small_bar_files_stream_in_one_batch_and_land_as_one_file_per_symbol(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many", "raw", "AB")
    os.makedirs(folder)
    for year in range(1800, 2001):  # bars made up for the test
        with open(os.path.join(folder, f"AB_{year}.csv"), "w") as file:
            file.write(f"Date,Open,High,Low,Close,Volume,Dividends,StockSplits\n{year}-01-02,1.0,2.0,0.5,1.5,10,0.0,0.0\n")
    pattern = os.path.join(scratch_dir, "many", "raw", "*", "*.csv")
    report = streaming_price_report(spark, pattern, f"{scratch_dir}/many-report", f"{scratch_dir}/many-progress")
    assert report.count() == 201
    assert [f for f in os.listdir(f"{scratch_dir}/many-progress/commits") if f.isdigit()] == ["0"]
    assert prices.price_csv_to_parquet(spark, pattern, f"{scratch_dir}/many-bars").count() == 201
    assert len([f for f in os.listdir(f"{scratch_dir}/many-bars/Org=AB") if f.startswith("part-")]) == 1
