"""Row filters with a rule that is easy to get wrong: how NULL, NaN and date-only
bounds count.  Each filter reaches the scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import nan_to_null


def filter_all_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column is above 0; NULL, NaN, zero and negatives fail
    (NaN compares above every number in Spark, so it is made NULL first)."""
    return df.where(reduce(lambda a, b: a & b, [nan_to_null(c) > 0 for c in cols]))


def filter_timestamp_range(df: DataFrame, lo_col: str, lo: str, hi_col: str, hi: str) -> DataFrame:
    """Rows with lo_col >= lo and hi_col <= hi, the bounds read as
    timestamps ('2023-06-30' means midnight at the start of that day)."""
    return df.where((F.col(lo_col) >= F.lit(lo).cast("timestamp_ntz"))
                    & (F.col(hi_col) <= F.lit(hi).cast("timestamp_ntz")))
