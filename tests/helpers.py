"""Helpers for building test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlens import tables
from churnlens.sources.store import Store
from churnlens.sources.topics import stream_files
from churnlens.streaming.running import StreamOptions, await_all

NOW = datetime(2025, 3, 1)

# The input tables as another system would export them, without internal metadata columns.
EXPORTED_TABLES = (
    tables.CUSTOMERS.only(
        "id", "name", "mrr", "plan", "industry", "created_at", "updated_at"
    ),
    tables.CUSTOMER_FEED,
    tables.CUSTOMER_EVENTS,
    tables.EVENT_MESSAGES,
    tables.EVENT_BUFFER.only(
        "id",
        "customer_id",
        "event_json",
        "buffered_at",
        "attempts",
        "status",
        "last_error",
    ),
    tables.DELIVERY_REPORTS,
    tables.DATABASE_ALERTS,
    tables.ALERT_REQUESTS,
    tables.DATABASE_INTERVENTIONS,
    tables.INTERVENTION_REQUESTS,
    tables.REVIEW_ACTIONS,
    tables.KNOWLEDGE_BASE.only(
        "id", "content", "category", "embedding", "metadata", "created_at"
    ),
    tables.SEARCH_REQUESTS,
    tables.DOCUMENTS,
)


def create_arrow_table(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def create_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_export(export_dir, rows_by_table):
    for table in EXPORTED_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            Path(export_dir, f"{table.name}.parquet"),
        )
    return str(export_dir)


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by(key, result):
    """Index rows by a key column, asserting that it is unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def to_multiset(result, *columns):
    """Return rows as a multiset of tuples, optionally projected to the given columns."""
    return Counter(
        tuple(row[name] for name in columns or row) for row in collect_rows(result)
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in EXPORTED_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the SQL result's columns in type and value, and return the compared column names."""
    expected = run_sql(data_dir, sql)
    actual = df.select(*expected.column_names).toArrow()
    assert len(expected) > 0, "an empty result proves nothing"
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
    return expected.column_names


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_files_read(df):
    """Count the files selected by the Parquet scans in the query plan."""
    leaf_seq = df._jdf.queryExecution().sparkPlan().collectLeaves()
    leaves = (leaf_seq.apply(i) for i in range(leaf_seq.size()))
    return sum(
        leaf.selectedPartitions().totalNumberOfFiles()
        for leaf in leaves
        if "Scan parquet" in leaf.nodeName()
    )


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_before_writing(table, after=0):
    """Simulate a crash just before a write to ``table``, letting the first ``after`` writes to it succeed."""
    original_write = Store._write
    write_counter = count()

    def write_or_crash(store, target, *args):
        if target.name == table.name and next(write_counter) >= after:
            raise SimulatedCrash
        original_write(store, target, *args)

    with patch.object(Store, "_write", write_or_crash), pytest.raises(SimulatedCrash):
        yield


class StreamFeeder:
    """Feeds batches to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, store, table, job, **settings):
        self.store = store
        self.table = table
        self.job = job
        self.settings = settings
        self.folder = Path(store.root).with_name("feed")
        self.folder.mkdir()
        self.sent = 0

    def send(self, *batches):
        for rows in batches:
            self.sent += 1
            pq.write_table(
                create_arrow_table(self.table, rows),
                self.folder / f"{self.sent}.parquet",
            )
            queries = self.run()
        return queries

    def run(self):
        stream = stream_files(self.store.spark, str(self.folder), self.table)
        queries = self.job(
            stream, StreamOptions(None, 2), store=self.store, **self.settings
        )
        await_all(queries)
        return queries

    def send_and_crash(self, rows):
        """Process a batch, then delete its commit log entries to simulate a crash just after the sink write."""
        checkpoint_dir = Path(self.store.root, "checkpoints")
        existing_commits = set(checkpoint_dir.glob("*/commits/[0-9]*"))
        self.send(rows)
        first_commit_by_dir = {}
        for commit in sorted(
            set(checkpoint_dir.glob("*/commits/[0-9]*")) - existing_commits,
            key=lambda path: int(path.name),
        ):
            paths_to_delete = [commit]
            if first_commit_by_dir.setdefault(commit.parent, commit) != commit:
                # After a real crash, the no-data micro-batch that closes windows would never have started.
                paths_to_delete.append(commit.parent.with_name("offsets") / commit.name)
                paths_to_delete.extend(
                    Path(self.store.root).glob(f"*/_spark_metadata/{commit.name}")
                )
                paths_to_delete.extend(
                    Path(self.store.root).glob(f"*/write=*-batch{commit.name}/_SUCCESS")
                )
            for path in paths_to_delete:
                path.unlink()
                path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        # A restarted process would have an empty cache of completed writes.
        self.store._finished.clear()


def split_into_thirds(rows):
    third = len(rows) // 3
    return rows[:third], rows[third : 2 * third], rows[2 * third :]
