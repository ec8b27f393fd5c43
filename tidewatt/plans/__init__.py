"""Batch jobs.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that save tables, models or
exports also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job contains the equivalent SQL query, and the tests check that their results match.
"""
