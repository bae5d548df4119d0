"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. Each module has a companion ``*_sql.py`` with DuckDB reference
queries for its jobs, written independently of the Spark code; the tests compare the two.
"""
