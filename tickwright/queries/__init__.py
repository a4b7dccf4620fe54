"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` and is treated as read-only. A query that
runs a job uses a new store in the shared checkpoint directory, seeded from those tables.

The `*_sql` modules define the equivalent DuckDB SQL queries; the tests compare the results.
"""
