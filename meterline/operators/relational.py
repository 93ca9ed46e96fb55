"""Relational building blocks: de-duplication, unions, lookups and rankings.

Every operation here is a plain DataFrame transformation.  The shuffling ones
(de-duplication, distinct, grouping) aggregate partially before the shuffle,
so a key that holds a large share of the rows is reduced inside each map task
instead of being sent whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` columns (then all other
    columns) are smallest, NULLs first.  The survivor is deterministic and does
    not depend on partitioning.

    Implemented as ``groupBy(keys).agg(min(struct(...)))``: the partial
    aggregate keeps one candidate per key and map task, so a hot key costs one
    row per task in the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order or []) + [c for c in rest if c not in (order or [])]
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """N-way UNION: all inputs, then one distinct (whole-row copies removed,
    also within a single input; NULLs compare equal)."""
    return union_all(dfs).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by position, keeping copies."""
    return reduce(DataFrame.union, list(dfs))


def multiset_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows that occur a different number of times in two tables of the same columns:
    ``change`` ('added' or 'removed'), how many ``copies``, and the row.

    One aggregate over both tables, so copies are combined before the shuffle and no
    table is joined to the other.  NULL equals NULL and NaN equals NaN."""
    signed = first.withColumn("_step", F.lit(-1)).unionByName(second.withColumn("_step", F.lit(1)))
    counted = signed.groupBy(*first.columns).agg(F.sum("_step").alias("_more")).where(F.col("_more") != 0)
    return counted.select(F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("_more").alias("copies"), *first.columns)


def concat_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Append tables matching columns by name; a column missing from an input
    is NULL for its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(dfs))


def lookup_join(fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "inner",
                prefix: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Equi-join a fact table to a lookup; NULL and unmatched keys drop out of
    an inner join.  Lookup columns can be renamed with a prefix."""
    cols = [c for c in (columns or dim.columns) if c != pk]
    renamed = dim.select(F.col(pk).alias(f"__{pk}"),
                         *[F.col(c).alias(f"{prefix}{c}" if prefix else c) for c in cols])
    joined = fact.join(renamed, F.col(fk) == F.col(f"__{pk}"), how)
    return joined.drop(f"__{pk}")


def two_role_join(fact: DataFrame, dim: DataFrame, roles: dict[str, str], pk: str,
                  columns: Sequence[str] | None = None, how: str = "inner") -> DataFrame:
    """Join one lookup once per role (for example pickup and drop-off); the
    lookup's columns appear once per role under the prefix '{role}_'."""
    out = fact
    for role, fk in roles.items():
        cols = [c for c in (columns or dim.columns) if c != pk]
        renamed = dim.select(F.col(pk).alias(f"__{role}_key"),
                                 *[F.col(c).alias(f"{role}_{c}") for c in cols])
        out = out.join(renamed, F.col(fk) == F.col(f"__{role}_key"), how).drop(f"__{role}_key")
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(pk).alias("__pk")).distinct()
    return (child.where(F.col(fk).isNotNull())
            .join(keys, F.col(fk) == F.col("__pk"), "left_anti"))


def top_k(df: DataFrame, metric: str, k: int = 1, tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows with the highest metric, NULLs last, ties broken by the given
    columns ascending.  Planned as a per-task top-k plus a final merge."""
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def rank_groups(df: DataFrame, metric: str, tie_break: Sequence[str] = (), name: str = "rn") -> DataFrame:
    """Number rows 1, 2, ... by a metric, descending, NULLs last.

    The window has no partition, so it runs in one task: apply it only to an
    aggregated result whose size is bounded (for example one row per day).
    """
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def test_run_limit(df: DataFrame, is_test_run: bool, n: int = 100,
                   order: Sequence[str] | None = None) -> DataFrame:
    """Cap a model at n rows when the test-run flag is on; ordered by the given
    columns so the capped rows are reproducible."""
    if not is_test_run:
        return df
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
