"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import as_uri, fresh_dir

#: A word is a run of characters other than the space and the controls 9 to 13.
BLANKS = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later steps then read files that every executor reaches, so a lost
    executor costs a few tasks and never the steps before this one.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def count_chars(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` are in a class such as ``.!?``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def shared_uri(spark: SparkSession, name: str) -> str:
    """A new folder under the shared one, as a URI that file systems outside Spark know too."""
    return as_uri(spark, fresh_dir(spark, name))
