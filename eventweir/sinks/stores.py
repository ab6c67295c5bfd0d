"""Delivery to outside stores.

Each writer takes ``connect``, a function that opens a client. Every task opens one client, sends its rows in
batches and closes it. The calls are those of the stores' usual Python clients, none of which is a dependency
of this package. A task that is lost runs again, so each writer says what a repeat does.
"""

from __future__ import annotations

import itertools
import re
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, suppress
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, max_by, struct, to_json

ConnectionFactory = Callable[[], Any]
Batches = Iterator[list[tuple]]

BATCH_ROWS = 1_000
MAX_RETRIES = 5
NUM_WRITERS = 8
_SQL_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*")


def write_partitions(
    df: DataFrame,
    connect: ConnectionFactory,
    send: Callable[[Any, Batches], None],
    batch_rows: int,
) -> None:
    """Call ``send(client, batches)`` once per non-empty partition, with its rows as lists of tuples."""
    if batch_rows < 1:
        raise ValueError("a batch must hold at least one row")

    def task(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        batches = iter(lambda: list(itertools.islice(rows, batch_rows)), [])
        if first := next(batches, None):
            with closing(connect()) as client:
                send(client, itertools.chain([first], batches))
        return iter(())

    df.mapInArrow(task, "unused int").write.format("noop").mode("append").save()


def write_messages(
    df: DataFrame, topic: str, value: str, connect: ConnectionFactory
) -> None:
    """Publish the text column ``value`` as messages without a key, at least once, through a Kafka producer."""

    def send(producer: Any, batches: Batches) -> None:
        for batch in batches:
            receipts = [producer.send(topic, value=payload) for (payload,) in batch]
            producer.flush()
            for receipt in receipts:
                receipt.get()

    write_partitions(df.select(col(value).cast("binary")), connect, send, BATCH_ROWS)


def write_rows(
    df: DataFrame,
    table: str,
    connect: ConnectionFactory,
    delivery: str,
    writers: int = NUM_WRITERS,
    batch_rows: int = BATCH_ROWS,
    retries: int = MAX_RETRIES,
    placeholder: str = "?",
    backoff_seconds: float = 0.2,
) -> None:
    """Insert all columns but ``seq`` into a relational table, through ``writers`` DB-API connections.

    Each batch is one transaction, which also enters its id in the table ``<table>_batches``. A batch that fails for
    any reason is tried again on a new connection, up to ``retries`` times, unless its id shows that it was committed.
    The same rows, ``writers`` and ``batch_rows`` always form the same batches, so a repeated task, or a repeated call
    with the same ``delivery`` name, adds nothing twice.
    """
    columns = df.drop("seq").columns
    if unsafe := [name for name in [table, *columns] if not _SQL_NAME.fullmatch(name)]:
        raise ValueError(f"not plain SQL names: {unsafe}")
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([placeholder] * len(columns))})"
    ledger = f"{table}_batches"

    def connect_to_ledger() -> Any:
        with ExitStack() as on_failure:
            connection = on_failure.enter_context(closing(connect()))
            connection.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {ledger} (batch_id VARCHAR(190) PRIMARY KEY)"
            )
            connection.commit()
            on_failure.pop_all()
        return connection

    def insert_once(connection: Any, batch: list[tuple]) -> None:
        cursor = connection.cursor()
        batch_id = (f"{delivery}:{batch[0][0]}",)
        cursor.execute(
            f"SELECT 1 FROM {ledger} WHERE batch_id = {placeholder}", batch_id
        )
        if not cursor.fetchall():
            cursor.execute(
                f"INSERT INTO {ledger} (batch_id) VALUES ({placeholder})", batch_id
            )
            cursor.executemany(insert, [row[1:] for row in batch])
        connection.commit()

    def send(link: _ReconnectingConnection, batches: Batches) -> None:
        for batch in batches:
            link.attempt(partial(insert_once, batch=batch), retries, backoff_seconds)

    rows = (
        df.select("seq", *columns)
        .repartition(writers, "seq")
        .sortWithinPartitions("seq")
    )
    write_partitions(
        rows, lambda: _ReconnectingConnection(connect_to_ledger), send, batch_rows
    )


class _ReconnectingConnection:
    """A connection that is given up after any failure, which rolls back its transaction, and opened again."""

    def __init__(self, connect: ConnectionFactory) -> None:
        self._connect, self._connection = connect, None

    def attempt(
        self, work: Callable[[Any], None], retries: int, backoff_seconds: float
    ) -> None:
        for failures in range(retries + 1):
            try:
                if self._connection is None:
                    self._connection = self._connect()
                return work(self._connection)
            except Exception:
                # DB-API clients share no base class for their errors.
                self.close()
                if failures == retries:
                    raise
                time.sleep(backoff_seconds * 2**failures)

    def close(self) -> None:
        connection, self._connection = self._connection, None
        if connection is not None:
            # A connection that is lost may refuse even this.
            with suppress(Exception):
                connection.close()


def write_hash(
    df: DataFrame, name: str, field: str, value: str, connect: ConnectionFactory
) -> None:
    """Set each ``field`` of a map to its ``value`` of highest ``seq``, through a Redis client.

    Only the winning value is sent, so a busy field costs one write, and a repeat sets the same entries.
    """

    def send(client: Any, batches: Batches) -> None:
        for batch in batches:
            client.hset(name, mapping=dict(batch))

    latest = df.dropna(subset=[field, value]).groupBy(field).agg(max_by(value, "seq"))
    write_partitions(latest, connect, send, BATCH_ROWS)


def write_documents(
    df: DataFrame, index: str, document: Column, connect: ConnectionFactory
) -> None:
    """Index one JSON text per row in bulk requests, through an Elasticsearch client.

    ``seq`` is the document's id, so a repeat replaces documents instead of doubling them.
    """

    def send(client: Any, batches: Batches) -> None:
        for batch in batches:
            response = client.bulk(
                operations=[line for lines in batch for line in lines]
            )
            if response["errors"]:
                errors = [
                    item["index"]["error"]
                    for item in response["items"]
                    if "error" in item["index"]
                ]
                raise RuntimeError(
                    f"index {index} refused {len(errors)} documents, the first with {errors[0]}"
                )

    target = struct(lit(index).alias("_index"), col("seq").cast("string").alias("_id"))
    action = to_json(struct(target.alias("index")))
    write_partitions(
        df.select(action.alias("action"), document.alias("document")),
        connect,
        send,
        BATCH_ROWS,
    )


def write_cells(
    df: DataFrame,
    table: str,
    row_key: Column,
    family: str,
    qualifier: Column,
    value: Column,
    connect: ConnectionFactory,
) -> None:
    """Put text as UTF-8 cells into a wide-column table, through an HBase connection.

    Equal cells are sent once, and a repeat puts the same cells again.
    """

    def send(connection: Any, batches: Batches) -> None:
        target = connection.table(table)
        for batch in batches:
            puts = target.batch()
            for row, column, cell in batch:
                puts.put(row, {column: cell})
            puts.send()

    parts = {
        "row": row_key,
        "column": concat(lit(f"{family}:"), qualifier),
        "cell": value,
    }
    cells = df.select(
        *(part.cast("binary").alias(name) for name, part in parts.items())
    )
    write_partitions(cells.dropna().distinct(), connect, send, BATCH_ROWS)


def write_buffered(
    df: DataFrame, size: int, writers: int, connect: ConnectionFactory
) -> None:
    """Hand all rows to ``writers`` parallel writers, by ``flush(flush_id, rows)`` calls of ``size`` rows.

    Each writer's short tail is flushed too. The same rows always form the same flushes under the same ids, so
    a writer that ignores ids it has seen receives every row exactly once.
    """
    seq = df.columns.index("seq")

    def send(writer: Any, batches: Batches) -> None:
        for batch in batches:
            writer.flush(f"from-{batch[0][seq]}", batch)

    write_partitions(
        df.repartition(writers, "seq").sortWithinPartitions("seq"), connect, send, size
    )
