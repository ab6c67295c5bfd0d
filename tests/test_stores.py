"""Tests for the external store writers: batching, retries and connection handling."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql.functions import col, lit

from eventweir.jobs import delivery
from eventweir.sinks import standins, stores
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS
from eventweir.storage import create_work_folder
from eventweir.streaming.run import StreamRun
from tests.helpers import LandingFolder, assert_rows, delete_last_commit


@pytest.fixture
def database(tmp_path):
    path = str(tmp_path / "shop.db")
    with closing(sqlite3.connect(path)) as connection:
        connection.execute("CREATE TABLE numbers (id INTEGER)")
    return path


def read_stored_numbers(database):
    with closing(sqlite3.connect(database)) as connection:
        return [
            number
            for (number,) in connection.execute("SELECT id FROM numbers ORDER BY id")
        ]


def make_flaky_connector(database, failures, lost_at="insert"):
    """Return a connection factory that disconnects ``failures`` times on the second batch, mid-insert or after commit."""
    batch_sizes = []

    class FlakyCursor(sqlite3.Cursor):
        def executemany(self, statement, rows):
            batch_sizes.append(len(rows))
            if len(rows) > 1_000:
                raise sqlite3.DataError("batch too large")
            self.connection.is_doomed = 1 < len(batch_sizes) <= 1 + failures
            super().executemany(statement, rows[: len(rows) // 2])
            self.connection.pass_by("insert")
            super().executemany(statement, rows[len(rows) // 2 :])

    class FlakyConnection(sqlite3.Connection):
        is_doomed = False

        def cursor(self):
            return super().cursor(FlakyCursor)

        def commit(self):
            super().commit()
            self.pass_by("commit")

        def pass_by(self, phase):
            if self.is_doomed and phase == lost_at:
                self.close()
                raise sqlite3.OperationalError("connection lost")

    return lambda: sqlite3.connect(database, factory=FlakyConnection)


def insert_numbers(spark, connect, table="numbers"):
    numbers_df = spark.range(2_500).withColumn("seq", col("id"))
    stores.write_rows(
        numbers_df, table, connect, "one delivery", writers=1, backoff_seconds=0
    )


def make_logging_client_factory(log_path):
    """Return a client class that accepts any method call and appends the method name to ``log_path``."""

    class LoggingClient:
        def __init__(self):
            self.connect()

        def __getattr__(self, name):
            def log_call(*args, **kwargs):
                with open(log_path, "a") as file:
                    print(name, file=file)
                return self

            return log_call

    return LoggingClient


@pytest.mark.parametrize(("failures", "lost_at"), [(5, "insert"), (1, "commit")])
def test_batch_is_written_exactly_once_after_connection_loss(
    spark, database, failures, lost_at
):
    insert_numbers(spark, make_flaky_connector(database, failures, lost_at))
    assert read_stored_numbers(database) == list(range(2_500))


def test_job_fails_after_six_attempts_and_rerun_writes_remaining_rows(spark, database):
    with pytest.raises(PythonException, match="connection lost"):
        insert_numbers(spark, make_flaky_connector(database, 6))
    assert read_stored_numbers(database) == list(range(1_000))
    insert_numbers(spark, make_flaky_connector(database, 0))
    assert read_stored_numbers(database) == list(range(2_500))


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain SQL names"):
        insert_numbers(
            spark, make_flaky_connector(database, 0), "numbers; DROP TABLE numbers"
        )


def test_clicks_are_delivered_exactly_once_when_one_store_fails(
    spark, landing, side, run
):
    def fail_to_connect(**settings):
        raise ConnectionError("the store is down")

    log = landing(CLICK_LINES)
    client_types = (
        standins.Broker,
        standins.FakeVisitTable,
        standins.FakeSearchIndex,
        standins.FakeWideColumnStore,
    )
    topic, table, index, cells = (
        standins.FakeStore(spark, cls, create_work_folder(spark, "store"))
        for cls in client_types
    )
    store_args = [
        arg for store in (topic, table, index) for arg in (store.client, store.settings)
    ]
    # The malformed line is synthetic test data.
    log.land(("ana, /a, 1",), ("ana, /a, 1",), ("no commas",))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        delivery.deliver_click_log(
            spark, log.path, side, *store_args, fail_to_connect, {}, run
        )
    delivery.deliver_click_log(
        spark, log.path, side, *store_args, cells.client, cells.settings, run, writers=3
    )
    assert_rows(
        topic.read().select("payload"),
        [("ana, /a, 1",), ("ana, /a, 1",), ("no commas",)],
    )
    assert_rows(table.read(), [("ana", "/a")] * 2)
    assert_rows(index.read(), [("clicks", '{"ana":"/a"}')] * 2)
    assert_rows(cells.read(), [("rowkey", "info", "/a", "1")])
    assert read_table(spark, side).count() == 1


def test_write_cells_reuses_and_closes_one_connection(spark, tmp_path):
    df = spark.range(3_000, numPartitions=1)
    log_path = str(tmp_path / "calls")
    qualifier = (col("id") % 1_500).cast("string")
    stores.write_cells(
        df,
        "urls",
        lit("row"),
        "info",
        qualifier,
        lit("1"),
        make_logging_client_factory(log_path),
    )
    calls = Path(log_path).read_text().split()
    assert [call for call in calls if call != "put"] == [
        "connect",
        "table",
        "batch",
        "send",
        "batch",
        "send",
        "close",
    ]
    assert calls.count("put") == 1_500


def test_rejected_documents_fail_the_job(spark):
    class RejectingClient:
        def bulk(self, operations):
            return {
                "errors": True,
                "items": [
                    {"index": {"status": 201}},
                    {"index": {"error": "too many fields"}},
                ],
            }

        def close(self):
            pass

    with pytest.raises(
        PythonException, match="refused 1 documents, the first with too many fields"
    ):
        stores.write_documents(
            spark.range(2, numPartitions=1).toDF("seq"),
            "clicks",
            lit("{}"),
            RejectingClient,
        )


def test_reindexing_is_idempotent(spark, tmp_path):
    clicks = LandingFolder(spark, PAGE_VIEWS, tmp_path / "clicks")
    clicks.land(("ana", None, 1, 1), ("ana", None, 1, 1), (None, "/a", 1, 1))
    index = standins.FakeStore(
        spark, standins.FakeSearchIndex, create_work_folder(spark, "index")
    )
    for _ in range(2):
        delivery.index_clicks(
            spark,
            clicks.path,
            "clicks",
            f"{tmp_path}/aside",
            index.client,
            index.settings,
        )
    assert_rows(index.read(), [("clicks", '{"ana":null}')] * 2)
    assert_rows(read_table(spark, f"{tmp_path}/aside").select("seq"), [(3,)])


def test_upsert_is_idempotent_on_replay(spark, tmp_path):
    clicks = LandingFolder(spark, PAGE_VIEWS, tmp_path / "clicks")
    run = StreamRun(f"{tmp_path}/checkpoint")
    store = standins.FakeStore(
        spark, standins.FakeKeyValueStore, create_work_folder(spark, "store")
    )
    for rows in ([("ana", "/old"), ("ben", "/kept")], [("ana", ""), ("ben", None)]):
        clicks.land(*((*row, None, 1) for row in rows))
        delivery.upsert_latest_urls(
            spark, clicks.path, "clicks", store.client, store.settings, run
        )
        delete_last_commit(run)
    assert_rows(store.read(), [("clicks", "ana", ""), ("clicks", "ben", "/kept")])


def test_replayed_micro_batch_produces_identical_flushes(spark, tmp_path):
    clicks = LandingFolder(spark, PAGE_VIEWS, tmp_path / "clicks")
    run = StreamRun(f"{tmp_path}/checkpoint")
    writer = standins.FakeStore(
        spark, standins.FakeClickWriter, create_work_folder(spark, "writer")
    )
    for _ in range(2):
        clicks.land(*[("ana", "/a", 1, 1)] * 123)
        delivery.deliver_clicks(spark, clicks.path, writer.client, writer.settings, run)
        delete_last_commit(run)
    assert_rows(writer.read().select("seq"), [(seq,) for seq in range(1, 247)])
