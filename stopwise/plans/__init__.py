"""Batch jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB reference queries used by the tests.
"""
