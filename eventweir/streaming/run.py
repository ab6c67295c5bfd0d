"""Utilities for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from eventweir.session import parallelism, with_settings
from eventweir.sinks.tables import VersionedTable, append_batch
from eventweir.sources.feeds import Feed
from eventweir.sources.landing import FEED_CLOSED_COLUMN, drop_close_marker, stream_feed
from eventweir.storage import Folder

BatchHandler = Callable[[DataFrame, int], None]
BatchFilter = Callable[[DataFrame, int], DataFrame]
"""Takes a micro-batch and its batch ID, and returns the rows that the job should process."""
ProgressReports = list[StreamingQueryProgress]

_log = logging.getLogger(__name__)
_POLL_INTERVAL_SECONDS = 30
# A query copies the session config on startup, so jobs in different threads must start one at a time.
_QUERY_START_LOCK = threading.Lock()

# RocksDB keeps state on disk, so it can exceed executor memory, and each batch checkpoints only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows in state costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    ``checkpoint`` is the checkpoint location on shared storage; each job needs its own. With a ``trigger`` interval
    such as ``"5 seconds"`` the job runs until it is stopped; without one it processes the available input and exits.
    ``files_per_batch`` limits the size of a micro-batch. Jobs that revise their results for late rows do so every
    ``repair_every`` micro-batches and when their feeds close; less frequent repairs cost less overall.
    """

    checkpoint: str
    trigger: str | None = None
    files_per_batch: int | None = None
    repair_every: int = 1

    def feed(
        self, spark: SparkSession, feed: Feed, folder: str, *columns: str
    ) -> DataFrame:
        """Read a landing folder as a stream, including its close marker.

        Spark cannot prune columns through a batch handler, so it reads all of them unless ``columns`` is given.
        """
        stream = stream_feed(spark, feed, folder, self.files_per_batch)
        return (
            stream.select(*dict.fromkeys(columns), FEED_CLOSED_COLUMN)
            if columns
            else stream
        )

    def events(self, spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
        """Read a landing folder as a stream of events, without the close marker."""
        return drop_close_marker(self.feed(spark, feed, folder))

    def append_to(
        self, stream: DataFrame, folder: str, idle_batches: bool = True
    ) -> ProgressReports:
        """Append a stream to a Parquet table exactly once, and return the recent progress reports.

        ``idle_batches`` enables no-data micro-batches, which Spark runs when the watermark has advanced.
        A stream that would only evict state in them can defer that until the next input.
        """
        return self._run(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", folder),
            idle_batches,
        )

    def each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        cache: bool = True,
    ) -> ProgressReports:
        """Call ``handler(rows, batch_id)`` for each micro-batch. The last batch may be replayed after a restart.

        ``cache`` persists the batch for a handler that uses it more than once.
        """

        def handle_cached(rows: DataFrame, batch_id: int) -> None:
            with cached(rows):
                handler(rows, batch_id)

        writer = stream.writeStream.outputMode(mode).foreachBatch(
            handle_cached if cache else handler
        )
        return self._run(stream.sparkSession, writer)

    def remembered(
        self, spark: SparkSession, name: str, compute_value: Callable[[], Any]
    ) -> Any:
        """Return a JSON value that is computed on the job's first start and checkpointed for reuse across restarts."""
        checkpoint = Folder(spark, self.checkpoint)
        value_folder = checkpoint.child(name)
        if not value_folder.exists():
            staging = checkpoint.new_child(f"_{name}")
            staging.write_json("value.json", compute_value())
            staging.commit_as(value_folder)
        return value_folder.read_json("value.json")

    def _run(
        self, spark: SparkSession, writer: DataStreamWriter, idle_batches: bool = True
    ) -> ProgressReports:
        reports = self._work_off(spark, writer, idle_batches)
        while self._has_more():
            reports += self._work_off(spark, writer, idle_batches)
        return reports

    def _has_more(self) -> bool:
        """Return whether more input has been delivered since the job processed the available input."""
        return False

    def _work_off(
        self, spark: SparkSession, writer: DataStreamWriter, idle_batches: bool
    ) -> ProgressReports:
        trigger = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        defaults = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
        }
        with _QUERY_START_LOCK:
            settings = {
                name: value
                for name, value in defaults.items()
                if spark.conf.get(name, None) is None
            }
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
                idle_batches
            )
            with with_settings(spark, settings):
                query = (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger)
                    .start()
                )
        try:
            _await_termination(query)
        except KeyboardInterrupt:
            query.stop()
            raise
        return query.recentProgress


class BatchMetadataStore:
    """Stores a small JSON value passed from each micro-batch to the next, in the checkpoint subfolder ``name``."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, name: str, initial: Any
    ) -> None:
        self._versions = VersionedTable(spark, f"{run.checkpoint}/{name}")
        self._initial = initial
        self._spark = spark

    def before(self, batch_id: int) -> Any:
        if not batch_id:
            return self._initial
        return Folder(self._spark, self._versions.path(batch_id - 1)).read_json(
            "value.json"
        )

    def save(self, value: Any, batch_id: int) -> Any:
        """Save a value and return the committed one. If the batch is retried, the first commit wins."""
        self._versions.commit(
            lambda folder: folder.write_json("value.json", value), batch_id
        )
        self._versions.discard(batch_id - 2)
        return self.before(batch_id + 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def keep_all(rows: DataFrame, batch_id: int) -> DataFrame:
    """Return the batch unchanged (a no-op ``BatchFilter``)."""
    return rows


def make_append_handler(
    folder: str, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> BatchHandler:
    """Return a handler that applies ``transform`` to each micro-batch and appends it to a table exactly once."""
    return lambda rows, batch_id: append_batch(transform(rows), folder, batch_id)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging a warning for each micro-batch in which Spark dropped late rows."""
    is_terminated, last_checked_batch_id = False, -1
    while not is_terminated:
        is_terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_checked_batch_id and progress.numInputRows:
                last_checked_batch_id = progress.batchId
                if any(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ):
                    _log.warning(
                        "batch %d of query %s dropped rows that came later than the delay",
                        last_checked_batch_id,
                        query.id,
                    )
