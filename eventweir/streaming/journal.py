"""An append-only Parquet journal of a streaming job's input, partitioned by event-time period."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from eventweir.functions.time import Duration, floor_to_multiple, millis
from eventweir.sources.feeds import from_rows
from eventweir.storage import Folder
from eventweir.streaming.clocks import is_below
from eventweir.streaming.run import StreamRun

PARTITION_PERIOD = "1 hour"
# Metadata columns that the journal adds to each row.
BATCH = "journal_batch"
LATE = "journal_late"
TIME = "journal_time"


class Journal:
    """An input log in a checkpoint's ``journal`` folder. Queries list and read only the partitions they need.

    Each partition covers at least ``min_period``. Rows are returned with their micro-batch ID in ``BATCH``, their
    event time in milliseconds in ``TIME``, and a ``LATE`` flag. A job must call ``append`` before reading.
    """

    def __init__(
        self, spark: SparkSession, run: StreamRun, min_period: Duration
    ) -> None:
        self._folder = Folder(spark, f"{run.checkpoint}/journal")
        self._width = max(millis(PARTITION_PERIOD), millis(min_period))
        self._schema = ""

    def append(self, df: DataFrame, batch_id: int, is_late: Column) -> set[int]:
        """Idempotently append a micro-batch and return the periods of its late rows. ``ts`` must be non-null."""
        event_time_ms = unix_millis("ts")
        annotated_df = df.withColumns(
            {
                TIME: event_time_ms,
                "period": floor_to_multiple(event_time_ms, self._width),
                LATE: is_late.cast("int"),
            }
        )
        self._schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*annotated_df.dtypes, (BATCH, "long")]
        )
        staging = self._folder.new_child("_staging")
        # Sorting lets readers skip row groups outside the requested time range.
        sorted_df = annotated_df.sortWithinPartitions("period", LATE, TIME)
        sorted_df.write.mode("append").partitionBy("period", LATE).parquet(staging.path)
        late_periods = set()
        for name in staging.names():
            if staging.child(f"{name}/{LATE}=1").exists():
                late_periods.add(_parse_period_start(name))
            staging.own_child(name).commit_as(
                self._folder.child(f"{name}/{BATCH}={batch_id}")
            )
        staging.remove()
        return late_periods

    def between(self, start_ms: int, end_ms: int) -> DataFrame:
        """Read the rows with an event time in ``[start_ms, end_ms)``, given in epoch milliseconds."""
        df = self._read(lambda period: start_ms - self._width < period < end_ms)
        return df.where(is_below(col(TIME), end_ms) & ~is_below(col(TIME), start_ms))

    def around(self, periods: Collection[int], margin_ms: int = 0) -> DataFrame:
        """Read one or more periods, extended on both sides by ``margin_ms``, which must not exceed ``min_period``."""
        offsets = (-self._width, 0, self._width) if margin_ms else (0,)
        df = self._read(
            {period + offset for period in periods for offset in offsets}.__contains__
        )
        predicates = (
            f"{TIME} >= {period - margin_ms} AND {TIME} < {period + self._width + margin_ms}"
            for period in periods
        )
        return df.where(" OR ".join(predicates))

    def _read(self, partition_filter: Callable[[int], bool]) -> DataFrame:
        spark = self._folder.spark
        base_path = self._folder.path
        paths = [
            f"{base_path}/{name}"
            for name in self._folder.names()
            if partition_filter(_parse_period_start(name))
        ]
        reader = spark.read.schema(self._schema).option("basePath", base_path)
        df = reader.parquet(*paths) if paths else from_rows(spark, [], self._schema)
        return df.withColumn(LATE, col(LATE) == 1).drop("period")


def drop_journal_columns(df: DataFrame) -> DataFrame:
    """Drop the metadata columns added by the journal."""
    return df.drop(BATCH, LATE, TIME)


def _parse_period_start(folder_name: str) -> int:
    return int(folder_name.removeprefix("period="))
