"""Course enrollees: pseudonymous certificate links and repeat sign-ups.

An address is normalised by trimming Unicode white space and lower-casing
with full Unicode rules, so the same person always gets the same id however
the address was typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import certificate_url, normalise_email, pseudonymous_id
from meterline.sources.raw import read_table

CERTIFICATE_URL_TEMPLATE = "https://certs.example.org/{course}/{cohort}/{certificate_id}.pdf"


def certificate_links(enrollees: DataFrame, template: str = CERTIFICATE_URL_TEMPLATE) -> DataFrame:
    """Certificate id (SHA-1 of the normalised address and '_') and link per
    enrollee; a missing address gives neither."""
    with_id = enrollees.select("enrollee_id", "course", "cohort",
                               pseudonymous_id("email").alias("certificate_id"))
    url = certificate_url(template, course=F.col("course"), cohort=F.col("cohort"),
                          certificate_id=F.col("certificate_id"))
    return with_id.select("enrollee_id", "certificate_id", url.alias("url"))


def repeat_enrollees(enrollees: DataFrame) -> DataFrame:
    """Normalised addresses held by two or more sign-ups, with their count
    and first and last cohort."""
    norm = normalise_email("email")
    return (enrollees.where(F.col("email").isNotNull())
            .groupBy(norm.alias("email_norm"))
            .agg(F.count(F.lit(1)).alias("enrollments"),
                 F.min("cohort").alias("first_cohort"), F.max("cohort").alias("last_cohort"))
            .where(F.col("enrollments") >= 2))


def certificate_links_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_links(read_table(spark, base, "enrollees"))


def repeat_enrollees_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_enrollees(read_table(spark, base, "enrollees"))
