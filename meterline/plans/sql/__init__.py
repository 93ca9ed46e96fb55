"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file reads the raw tables as views named after them
(``green_trips``, ``yellow_trips``, ``taxi_zones``, ``trip_files``,
``price_bars``, ``companies``, ``enrollees``).  The tests run these statements
on DuckDB over the same Parquet files and compare the results with the Spark
jobs.

NaN is tested as ``CAST(x AS VARCHAR) IN ('nan', '-nan')``: DuckDB folds
``isnan(x)`` to false when the Parquet statistics of a column show no NaN,
although the column holds one.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The statement of one job, with shared fragments (``{name}`` standing
    for the file ``_name.sql``) inlined."""
    text = (_HERE / f"{name}.sql").read_text()
    for part in _HERE.glob("_*.sql"):
        text = text.replace("{" + part.stem[1:] + "}", part.read_text().strip())
    return text


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in names()}
