"""Approximate summaries against exact answers computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from meterline.plans import trips
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(spark, request):
    base = data_dir(request.param)
    return trips.both_services(spark.read.parquet(f"{base}/green_trips.parquet"),
                               spark.read.parquet(f"{base}/yellow_trips.parquet"),
                               ["PULocationID", "fare_amount"])


def test_distinct_zones_within_five_percent(both):
    approx = trips.approx_distinct_pickup_zones_per_day(both)
    exact = (both.where(F.col("pickup_datetime").isNotNull())
             .groupBy("service", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.countDistinct("PULocationID").alias("exact")))
    joined = approx.join(exact, ["service", "pickup_date"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.distinct_zones is not None and r.exact is not None
        assert abs(r.distinct_zones - r.exact) <= 0.05 * r.exact


def test_fare_quantiles_rank_error_within_one_percent(both):
    got = trips.fare_quantiles_per_month(both).collect()
    fares = (both.where(F.col("pickup_datetime").isNotNull() & F.col("fare_amount").isNotNull()
                        & ~F.isnan("fare_amount"))
             .select("service", F.trunc("pickup_datetime", "month").alias("m"), "fare_amount")).collect()
    groups = {}
    for r in fares:
        groups.setdefault((r.service, r.m), []).append(r.fare_amount)
    for r in got:
        values = sorted(groups[(r.service, r.pickup_month)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(both):
    got = {(r.service, r.PULocationID): r.est_trips for r in trips.approx_top_pickup_zones(both).collect()}
    rows = both.groupBy("service").count().collect()
    totals = {r.service: r["count"] for r in rows}
    exact = {(r.service, r.PULocationID): r["count"] for r in
             both.where(F.col("PULocationID").isNotNull()).groupBy("service", "PULocationID").count().collect()}
    for key, count in exact.items():
        share = count / totals[key[0]]
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * totals[key[0]]
