"""Damped random-walk ranks against a direct power iteration in numpy."""

import numpy as np

from meterline.operators.graph import damped_rank
from meterline.plans.graph import zone_flow_rank
from meterline.plans.trips import both_services
from tests.conftest import data_dir


def brute_force(n_ids, edges, d=0.85):
    idx = {v: i for i, v in enumerate(n_ids)}
    n = len(n_ids)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = (1 - d) / n + d * (flow + dangling / n)
    return {v: r[idx[v]] for v in n_ids}


def test_small_graph_with_dangling_self_loop_and_isolated_nodes(spark):
    ids = [1, 2, 3, 4, 5, 6]
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 3, 1.0), (2, 4, 2.0), (5, 1, 1.0)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.id: r.rank for r in damped_rank(nodes, e).collect()}
    want = brute_force(ids, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in ids:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]


def test_zone_flow_rank_matches_brute_force(spark):
    base = data_dir("odd")
    green = spark.read.parquet(f"{base}/green_trips.parquet")
    yellow = spark.read.parquet(f"{base}/yellow_trips.parquet")
    zones = spark.read.parquet(f"{base}/taxi_zones.parquet")
    trips = both_services(green, yellow, ["PULocationID", "DOLocationID"])
    got = {r.LocationID: r.rank for r in zone_flow_rank(trips, zones).collect()}
    ids = sorted(r.LocationID for r in zones.select("LocationID").distinct().collect())
    idset = set(ids)
    counts = (trips.groupBy("PULocationID", "DOLocationID").count().collect())
    edges = [(r.PULocationID, r.DOLocationID, float(r["count"])) for r in counts
             if r.PULocationID in idset and r.DOLocationID in idset]
    want = brute_force(ids, edges)
    assert set(got) == idset
    for k in ids:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]
