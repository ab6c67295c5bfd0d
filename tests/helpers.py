"""Helpers for building small DataFrames and landing folders, and comparing results as plain tuples."""

import importlib
import inspect
import os
import pkgutil
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from eventweir import queries
from eventweir.sources.feeds import from_rows
from eventweir.sources.landing import close_feed
from tests.odd_tables import write_table


def events(spark, schema, rows):
    """Build a DataFrame of ``rows`` in arrival order, with ``seq`` starting at 1. Pass any ``ts`` as epoch milliseconds."""
    df = from_rows(
        spark, [(seq, *row) for seq, row in enumerate(rows, 1)], f"seq long, {schema}"
    )
    return df.withColumn("ts", timestamp_millis("ts")) if "ts" in df.columns else df


def click(user, ts, url="/start"):
    """Build a page view row for a landing folder."""
    return user, url, ts, 0


def to_tuples(result):
    """Convert a DataFrame or Arrow table to tuples, with timestamps as epoch milliseconds, lists as tuples and floats rounded."""

    def normalize_column(column):
        if pa.types.is_timestamp(column.type):
            return (
                column.cast(pa.timestamp("ms", column.type.tz))
                .cast(pa.int64())
                .to_pylist()
            )
        if pa.types.is_floating(column.type):
            return [
                None if value is None else round(value, 12)
                for value in column.to_pylist()
            ]
        return [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(normalize_column, table.columns)))


def assert_rows(result, expected):
    """Assert that the result has exactly the expected rows, in any order."""
    actual_counts = Counter(to_tuples(result))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        {},
        {},
    )


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over a folder of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_definition(spark, query, sql, data_dir):
    expected = run_duckdb_query(data_dir, sql)
    result = query(spark, data_dir)
    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows(result, to_tuples(expected))


def list_queries():
    """Yield each built-in query with its SQL definition, or with None if it has none."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, member in members.items():
            is_public_function = (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and name[0] != "_"
            )
            if is_public_function and list(inspect.signature(member).parameters) == [
                "spark",
                "data_dir",
            ]:
                yield member, members.get(f"{name.upper()}_SQL")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def delete_last_commit(run):
    """Simulate a crash after the last micro-batch wrote its output but before it committed to the checkpoint."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@contextmanager
def losing_executors(spark):
    """Simulate losing the worker that holds all shuffle output whenever a new shuffle produces output.

    Yields the set of those shuffles' IDs, which grows while the block runs.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    lost_shuffle_ids = set()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    baseline_id = sc.newShuffleId()

    def inject_failures():
        while not stop_event.wait(0.05):
            registered_ids = set(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            new_ids = {
                shuffle_id
                for shuffle_id in registered_ids - lost_shuffle_ids
                if shuffle_id > baseline_id
                and tracker.getNumAvailableOutputs(shuffle_id)
            }
            if new_ids:
                lost_shuffle_ids.update(new_ids)
                sc.dagScheduler().workerRemoved("worker", host, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            future.result()


def count_rows_per_file(folder):
    """Return the row count of each Parquet file under a folder."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder).rglob("*.parquet")
    }


class LandingFolder:
    """A landing folder that a test fills file by file, numbering the rows as they arrive."""

    def __init__(self, spark, feed, folder):
        self.spark = spark
        self.feed = feed
        self.path = str(folder)
        self._rows = 0
        self._stamped = set()
        self._opened = time.time() - 1_000
        Path(folder).mkdir()

    def land(self, *rows):
        columns = " ".join(field.split()[0] for field in self.feed.schema.split(","))
        numbered_rows = [
            (self._rows + offset, *row) for offset, row in enumerate(rows, 1)
        ]
        write_table(f"{self.path}/_landing", columns, numbered_rows)
        os.rename(
            f"{self.path}/_landing", f"{self.path}/{len(self._stamped):04d}.parquet"
        )
        self._rows += len(rows)
        self._stamp()

    def close(self):
        close_feed(self.spark, self.feed, self.path)
        self._stamp()

    def _stamp(self):
        """Set file modification times one second apart, so that a stream reads the files in order."""
        for path in set(Path(self.path).glob("*.parquet")) - self._stamped:
            self._stamped.add(path)
            os.utime(path, (self._opened + len(self._stamped),) * 2)
