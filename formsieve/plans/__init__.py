"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
also take ``output_dir``. Each ``*_sql`` module holds the DuckDB reference queries that the tests use
to verify the jobs in the corresponding module.
"""
