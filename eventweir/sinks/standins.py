"""Fake external stores for dry runs of delivery jobs.

Each client accepts the calls made by ``eventweir.sinks.stores`` and logs the writes to a shared folder. Its
``contents`` method reconstructs the state of the real store from that log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, ClassVar

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get_json_object, max_by
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.storage import Folder

_ROWS_PER_GROUP = 100_000


class RecordingConnection:
    """Per-task connection to a fake store. ``close`` commits its write log, replacing any from a failed attempt."""

    schema: ClassVar[pa.Schema]

    def __init__(self, folder: str, run: str) -> None:
        task_context = TaskContext.get()
        self._files, self._folder = pyarrow.fs.FileSystem.from_uri(folder)
        self._delivery = f"{run}-{task_context.stageId()}-"
        self._name = (
            f"{self._folder}/{self._delivery}{task_context.partitionId()}.parquet"
        )
        self._draft = f"{self._folder}/_{uuid.uuid4().hex}"
        self._writer = pq.ParquetWriter(
            self._draft, self.schema, filesystem=self._files
        )
        self._rows: list[tuple] = []

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        return log_df

    def close(self) -> None:
        self._spill()
        self._writer.close()
        self._files.move(self._draft, self._name)

    def _record(self, rows: Iterable[tuple]) -> None:
        self._rows.extend(rows)
        if len(self._rows) >= _ROWS_PER_GROUP:
            self._spill()

    def _spill(self) -> None:
        if self._rows:
            self._writer.write_table(
                pa.table(list(zip(*self._rows)), schema=self.schema)
            )
            self._rows = []


class Broker(RecordingConnection):
    """Fake Kafka producer. Sends succeed immediately, so it also serves as the future returned by ``send``."""

    schema = pa.schema({"topic": pa.string(), "key": pa.binary(), "value": pa.binary()})

    def send(self, topic: str, value: bytes, key: bytes | None = None) -> Broker:
        self._record([(topic, key, value)])
        return self

    def flush(self) -> None:
        """Do nothing, as there are no in-flight messages."""

    def get(self) -> None:
        """Do nothing, as sends always succeed."""

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        return log_df.selectExpr(
            "topic", "string(key) AS message_key", "string(value) AS payload"
        )


class FakeVisitTable(RecordingConnection):
    """Fake DB-API connection and cursor for a table of users and URLs with idempotent batch inserts."""

    schema = pa.schema(
        {"batch_id": pa.string(), "visits": pa.list_(pa.list_(pa.string()))}
    )

    def cursor(self) -> FakeVisitTable:
        return self

    def execute(self, statement: str, parameters: Sequence[str] = ()) -> None:
        self._parameters = parameters

    def fetchall(self) -> list:
        """Report no committed batches. Retried batches are deduplicated when the log is read."""
        return []

    def executemany(self, statement: str, rows: Sequence[tuple]) -> None:
        self._record([(*self._parameters, rows)])

    def commit(self) -> None:
        self._spill()

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        visits_df = log_df.distinct().select(explode("visits").alias("visit"))
        return visits_df.selectExpr("visit[0] AS user_id", "visit[1] AS url")


class FakeKeyValueStore(RecordingConnection):
    """Fake Redis client that stores hashes with last-write-wins semantics."""

    schema = pa.schema(
        {
            "map_name": pa.string(),
            "field": pa.string(),
            "value": pa.string(),
            "turn": pa.int64(),
        }
    )

    def __init__(self, folder: str, run: str) -> None:
        super().__init__(folder, run)
        # Order writes by the number of log files from earlier deliveries to avoid relying on executor clocks.
        files = self._files.get_file_info(pyarrow.fs.FileSelector(self._folder))
        self._turn = sum(
            not file.base_name.startswith(("_", self._delivery)) for file in files
        )

    def hset(self, name: str, mapping: Mapping[str, str]) -> None:
        self._record(
            (name, field, value, self._turn) for field, value in mapping.items()
        )

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        return log_df.groupBy("map_name", "field").agg(
            max_by("value", "turn").alias("value")
        )


class FakeSearchIndex(RecordingConnection):
    """Fake Elasticsearch client that stores one document per index and ID."""

    schema = pa.schema({"action": pa.string(), "document": pa.string()})

    def bulk(self, operations: Sequence[str]) -> dict[str, Any]:
        self._record(zip(operations[::2], operations[1::2]))
        return {"errors": False}

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        return log_df.distinct().select(
            get_json_object("action", "$.index._index").alias("index_name"), "document"
        )


class FakeWideColumnStore(RecordingConnection):
    """Fake HBase connection that also serves as its single table and that table's put batches."""

    schema = pa.schema(
        {
            "row": pa.binary(),
            "family": pa.binary(),
            "qualifier": pa.binary(),
            "cell": pa.binary(),
        }
    )

    def table(self, name: str) -> FakeWideColumnStore:
        return self

    def batch(self) -> FakeWideColumnStore:
        return self

    def put(self, row_key: bytes, cells: Mapping[bytes, bytes]) -> None:
        self._record(
            (row_key, *column.split(b":", 1), cell) for column, cell in cells.items()
        )

    def send(self) -> None:
        """Do nothing, as puts are recorded immediately."""

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        cells_df = log_df.distinct().select(
            *(col(name).cast("string") for name in log_df.columns)
        )
        return cells_df.toDF("row_key", "family", "qualifier", "cell_value")


class FakeClickWriter(RecordingConnection):
    """Fake external click writer with idempotent flushes."""

    schema = pa.schema(
        {
            "seq": pa.int64(),
            "user_id": pa.string(),
            "url": pa.string(),
            "ts": pa.timestamp("us", "UTC"),
            "flush_id": pa.string(),
        }
    )

    def flush(self, flush_id: str, rows: Sequence[tuple]) -> None:
        self._record((*row, flush_id) for row in rows)

    @staticmethod
    def contents(log_df: DataFrame) -> DataFrame:
        return log_df.distinct()


class FakeStore:
    """Fake store for one of the client types above, backed by an existing folder."""

    def __init__(
        self, spark: SparkSession, client: type[RecordingConnection], folder: str
    ) -> None:
        self._spark, self._folder = spark, folder
        self.client = client
        self.settings = {"folder": Folder(spark, folder).uri, "run": uuid.uuid4().hex}

    def read(self) -> DataFrame:
        """Return the current contents of the store."""
        log_df = self._spark.read.schema(from_arrow_schema(self.client.schema)).parquet(
            self._folder
        )
        return self.client.contents(log_df)
