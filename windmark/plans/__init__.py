"""End-to-end jobs over the landed tables.

Each job is a function ``(spark, tables_dir)`` that reads the named Parquet
tables from ``tables_dir`` and returns its result DataFrame.  Where a result can
also be stated as plain SQL over the same tables, the SQL sits beside the job
as a constant ending in ``_SQL`` (DuckDB dialect) and serves as an independent
check of the Spark plan.
"""
