"""Predefined jobs that run against a data directory.

Each job is a function of `(spark, data_dir)` that reads its input tables, composes operators and returns
a DataFrame. Other arguments are keyword-only, and `examples` binds those that have no default. Jobs that write
take an `output` or `store` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
