"""End-to-end jobs and reporting queries.

Each module holds table-level functions (``DataFrame -> DataFrame``) and, for
each job, a ``*_job(spark, base)`` entry point that reads the raw tables from
the folder ``base`` (one Parquet file per table) and returns the result.
"""
