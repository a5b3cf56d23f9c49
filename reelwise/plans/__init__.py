"""Predefined queries over a directory of the site's tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that publish results also
accept a `store_dir`; if it is omitted, they create a new store under `spark.checkpoint.dir`.

Where a query can be expressed in SQL, an adjacent `..._SQL` constant provides a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""
