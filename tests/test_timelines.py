"""Trips under way at the same time: odd rows, and how often rows are shuffled."""

import re

from meterline.plans.timelines import under_way
from tests.test_plans import plan


def trips(spark, rows):
    return spark.createDataFrame(rows, "zone long, a string, b string").selectExpr(
        "zone", *(f"CAST('2023-01-01 ' || {c} AS timestamp_ntz) AS {c}" for c in "ab"))


def test_under_way_on_odd_rows(spark):
    found = under_way(trips(spark, [
        (1, "08:01:00", "08:05:00"), (1, "08:01:00", "08:05:00"),  # a copy counts
        (1, "08:05:00", "08:15:00"),  # starts as the others end, and ends on the border
        (1, "08:20:00", "09:05:00"),  # goes on through quarter-hours without any step
        (1, "10:00:00", "10:00:01"),
        (None, "08:14:59", "08:15:01"), (None, "08:15:00", "08:16:00"),
        (2, "08:00:00", "08:00:00"), (2, "09:00:00", "08:00:00"), (2, None, "08:00:00"), (2, "08:00:00", None),  # never under way
    ]), "zone", "a", "b")
    assert found.columns == ["zone", "quarter_start", "cars", "peak_cars"]
    assert {(r.zone, f"{r.quarter_start:%H:%M}"): (r.cars, r.peak_cars) for r in found.collect()} == {
        (1, "08:00"): (3, 2), (1, "08:15"): (1, 1), (1, "08:30"): (1, 1), (1, "08:45"): (1, 1), (1, "09:00"): (1, 1),
        (1, "10:00"): (1, 1), (None, "08:00"): (1, 1), (None, "08:15"): (2, 2)}
    assert found.count() == 8
    assert under_way(trips(spark, []), "zone", "a", "b").collect() == []


def test_under_way_shuffles_each_step_once(spark):
    """One shuffle by zone and quarter-hour, and one of their sums by zone."""
    text = plan(under_way(trips(spark, [(1, "08:01:00", "08:05:00")]), "zone", "a", "b"))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
