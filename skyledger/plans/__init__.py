"""Runnable jobs.

Every job takes ``(spark, tables_dir)``: the folder holding the programme's
Parquet tables. Where a job's result can be stated in SQL, the SQL sits beside
it as a module constant named for what it computes; it runs on DuckDB over the
same tables and serves as an independent check.
"""
