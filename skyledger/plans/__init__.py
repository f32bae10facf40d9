"""Predefined jobs that run against a dataset directory.

Each job is a function of `(spark, data_dir)` that applies library code to the dataset's tables and returns a
DataFrame. Jobs that write output use a new directory under `spark.checkpoint.dir`, never the dataset, and
return the data read back from it. Where possible, a job is paired with a DuckDB reference query that computes
the expected result independently; the tests compare the two.
"""
