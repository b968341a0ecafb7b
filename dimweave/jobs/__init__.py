"""Ready-to-run jobs over a directory of Parquet tables.

Each job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write
tables use their own namespace in the cluster's shared directory. Each job module has a companion
``*_sql`` module with equivalent DuckDB reference queries, which are not designed to scale. The
tests compare the results of the two.
"""
