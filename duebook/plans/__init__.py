"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by the jobs that apply them to a directory
of the lender's tables. A job takes ``(spark, data_dir)`` and keyword parameters. Jobs that write
data also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``.sql`` file is the DuckDB reference query for the job of the same name; the tests compare
their results.
"""
