"""Multiset comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["green_trips", "yellow_trips", "fhv_trips", "taxi_zones", "trip_files", "price_bars", "companies", "enrollees", "events"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if v is None:
        return ("~",)
    return ("v", v)


def _key(row):
    return tuple(_norm(v) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: repr(_key(r)))
    e = sorted(expected, key=lambda r: repr(_key(r)))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"{context}: row widths differ"
        for va, ve in zip(ra, re_):
            assert _same(va, ve), f"{context}: {ra} != {re_}"
