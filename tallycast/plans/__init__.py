"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also take ``out_dir``. Each ``*_sql`` module reimplements the corresponding jobs in DuckDB
SQL as an independent reference for the tests.
"""
