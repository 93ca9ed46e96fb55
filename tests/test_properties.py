"""Properties of de-duplication and empty inputs."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.operators.relational import dedupe_by_key, union_distinct
from meterline.plans import prices, trips
from meterline.schemas import GREEN_TRIP_SCHEMA
from meterline.sources.raw import typed_bars

ROWS = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([None, 1, 2, 3]),
                          st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
                          st.sampled_from(["a", "b", None])), max_size=30)
SCHEMA = "k bigint, t bigint, x double, s string"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_dedupe_is_idempotent_partition_independent_and_keeps_input_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = sorted(map(repr, dedupe_by_key(df.repartition(1), ["k", "t"]).collect()))
    spread = sorted(map(repr, dedupe_by_key(df.repartition(4), ["k", "t"]).collect()))
    twice = sorted(map(repr, dedupe_by_key(dedupe_by_key(df, ["k", "t"]), ["k", "t"]).collect()))
    assert once == spread == twice
    keys = {(r[0], r[1]) for r in rows}
    assert len(once) == len(keys)
    assert set(once) <= set(map(repr, df.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_union_distinct_matches_python_set(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = union_distinct([df, df]).count()
    want = len({tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows})
    assert got == want


def test_empty_inputs_give_empty_results_with_schema(spark):
    green = spark.createDataFrame([], GREEN_TRIP_SCHEMA)
    counts = trips.trip_condition_counts(green).collect()
    assert [tuple(r) for r in counts] == [(0, 0, 0)]
    assert trips.trips_within_day(green, "2023-09-18").first().trips == 0
    assert trips.longest_trip_day(green).count() == 0
    raw = spark.createDataFrame([], "path string, Date string, Open double, High double, Low double, "
                                    "Close double, Volume bigint, Dividends double, StockSplits double")
    report = prices.price_report(typed_bars(raw))
    assert report.count() == 0
    assert report.columns == ["Org", "Date", "Open", "High", "Low", "Close", "Volume"]
    assert dict(report.dtypes)["Date"] == "date"
