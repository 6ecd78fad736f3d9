"""Ready-to-run jobs for a specimen collection.

A job is a function that takes a SparkSession and directory paths and returns a DataFrame.
``data_dir`` is a read-only input: a directory of ``<table>.parquet`` datasets or a warehouse.

Jobs that modify stored tables also take ``warehouse_dir``. An existing warehouse at that path is
updated in place. Otherwise a new one is initialized from the tables in ``data_dir``. If
``warehouse_dir`` is omitted, it is created in the shared scratch directory, making the job a dry run.

Each ``*_sql`` module defines the expected results of the corresponding job module in DuckDB SQL.
"""
