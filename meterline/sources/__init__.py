"""Readers: CSV, Parquet, JSON records, catalog tables and the typed views of
the raw price and trip tables."""
