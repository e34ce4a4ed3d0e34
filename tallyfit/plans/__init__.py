"""Predefined batch jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write results take an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. A ``run_...`` function runs a job's logic on input
from another source, such as newly arrived CSV files.

If a job can be expressed in plain SQL, the matching ``..._sql`` module holds a DuckDB reference query that the
tests compare the job's output against.
"""
