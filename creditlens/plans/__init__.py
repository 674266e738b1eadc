"""End-to-end jobs over a folder of parquet tables.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; the
optional parameters have defaults in :mod:`creditlens.plans.defaults`.
"""
