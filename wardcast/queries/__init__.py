"""Entry points for every job and report, each taking a SparkSession and a feed directory.

Each function runs from scratch: any tables it writes go to a new warehouse in the shared checkpoint
directory, and the result is read back from there. Incremental jobs run twice, first on the earlier
part of the feeds, so that the result reflects an incremental run against existing tables.

Each module has a companion ``_sql`` module with the equivalent DuckDB SQL for the tests.
"""
