"""Batch jobs and queries.

A job takes DataFrames and storage locations. A query takes ``(spark, data_dir)``, runs a job on a
directory of tables, writes any output to scratch space and returns the result.
"""
