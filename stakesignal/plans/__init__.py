"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations and the jobs that run them on a directory of
tables: ``job(spark, data_dir)``. Jobs that write output also take an ``output_dir``; if it is
omitted, they use a scratch directory that is removed when the application exits.
"""
