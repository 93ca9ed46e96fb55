"""Monthly figures from stored daily summaries, against the trips themselves."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from meterline.plans import summaries
from meterline.plans.trips import both_services
from meterline.sources.raw import read_trips
from tests.conftest import data_dir


def both(spark, scale):
    return both_services(*(read_trips(spark, data_dir(scale), s) for s in ("green", "yellow")), ["PULocationID", "DOLocationID", "fare_amount"])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_months_stay_within_the_stated_errors(spark, scratch_dir, scale):
    trips = both(spark, scale)
    got = summaries.monthly_figures(summaries.summarise_days(trips, os.path.join(scratch_dir, "days"))).collect()
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(), F.struct("PULocationID", "DOLocationID"))
    want = {(r.service, r.m): r for r in trips.where("pickup_datetime IS NOT NULL").groupBy("service", F.trunc("pickup_datetime", "month").alias("m")).agg(
        F.count("*").alias("trips"), F.count_distinct(route).alias("routes"), F.collect_list("fare_amount").alias("fares")).collect()}
    assert len(got) == len(want)
    for r in got:
        exact = want[r.service, r.pickup_month]
        assert r.trips == exact.trips and abs(r.routes - exact.routes) <= 0.05 * exact.routes
        fares = sorted(f for f in exact.fares if not math.isnan(f))
        for fare, share in ((r.fare_p50, 0.5), (r.fare_p90, 0.9)):
            if not fares:
                assert fare is None
                continue
            first, last = bisect.bisect_left(fares, fare) + 1, bisect.bisect_right(fares, fare)
            assert last >= first, "a fare that occurs"
            assert first - (0.02 * len(fares) + 1) <= share * len(fares) <= last + 0.02 * len(fares) + 1


def test_a_day_summarised_again_changes_no_other(spark, scratch_dir):
    trips, root = both(spark, "sf0.01"), os.path.join(scratch_dir, "days")
    before = {(r.service, r.pickup_date): r for r in summaries.summarise_days(trips, root).collect()}
    day = F.to_date("pickup_datetime") == "2023-03-05"
    again = summaries.summarise_days(trips.where(day).union(trips.where(day)), root)
    after = {(r.service, r.pickup_date): r for r in again.collect()}
    changed = {k for k in before if before[k] != after[k]}
    assert before.keys() == after.keys() and {str(d) for _, d in changed} == {"2023-03-05"}
    assert all(after[k].trips == 2 * before[k].trips for k in changed)
