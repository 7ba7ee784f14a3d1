"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a read-only export with one ``<table name>.parquet`` per table. A query that
modifies tables runs its job against a new store in the shared checkpoint directory and returns
the resulting data from that store.

Constants ending in ``_SQL`` define a query's expected result, or a shared subquery, in DuckDB
SQL. They are independent reference implementations for the tests; the queries never run them.
"""

from datetime import datetime

# Assumed snapshot time of an export, unless a query is given a different `as_of`.
SNAPSHOT_TIME = datetime(2025, 3, 1)
SNAPSHOT_TIME_SQL = f"TIMESTAMP '{SNAPSHOT_TIME}'"
