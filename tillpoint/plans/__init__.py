"""End-to-end jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  The
``*_SQL`` constants beside the jobs state the same results in DuckDB SQL
over those tables (registered as views under their names); the test suite
compares each job with its statement.
"""
