"""Processing-time timers that fire even while a feed is idle.

A run without a trigger interval processes the available input, resumes whenever timers are due, and exits after the
micro-batch that fires the last one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    timestamp_millis,
    unix_millis,
)

from eventweir.functions.time import Duration, to_positive_millis
from eventweir.operators.routing import union_by_name
from eventweir.operators.timers import ARRIVAL, FOLLOW_UP
from eventweir.sinks.tables import BATCH, append_batch
from eventweir.sources.landing import FEED_CLOSED_COLUMN, stream_heartbeat
from eventweir.storage import Folder
from eventweir.streaming.clocks import WatermarkSpec, WatermarkProgress
from eventweir.streaming.incremental import run_incremental
from eventweir.streaming.run import (
    BatchMetadataStore,
    ProgressReports,
    StreamRun,
    make_append_handler,
)


def stream_follow_ups(
    events: DataFrame, after: Duration, output: str, run: StreamRun
) -> None:
    """Append a record of ``kind`` arrival when each ``seq`` is processed, and a follow-up once ``after`` has elapsed.

    ``clock_time`` is the processing time of the micro-batch that emitted the record. A batch's rows are all due
    together, so the job keeps one timer per batch, and reads the arrivals back from ``output`` when it fires.
    """
    spark = events.sparkSession
    delay_ms = to_positive_millis(after)
    timer_store = BatchMetadataStore(spark, run, "timers", {})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        now_ms, has_events = batch_df.select(
            coalesce(F.max("_now"), lit(0)), bool_or("_is_event")
        ).first()
        pending_timers = timer_store.before(batch_id) | (
            {batch_id: now_ms + delay_ms} if has_events else {}
        )
        records = batch_df.where("_is_event").select(lit(ARRIVAL).alias("kind"), "seq")
        if due_paths := [
            f"{output}/{BATCH}={batch}"
            for batch, due_ms in pending_timers.items()
            if due_ms <= now_ms
        ]:
            arrivals = (
                spark.read.schema(records.schema)
                .parquet(*due_paths)
                .where(col("kind") == ARRIVAL)
            )
            records = union_by_name(
                records, arrivals.withColumn("kind", lit(FOLLOW_UP))
            )
        clock_time = timestamp_millis(lit(now_ms)).alias("clock_time")
        append_batch(records.select("kind", clock_time, "seq"), output, batch_id)
        timer_store.save(
            {
                batch: due_ms
                for batch, due_ms in pending_timers.items()
                if due_ms > now_ms
            },
            batch_id,
        )

    _run_until_timers_fire(
        events.select("seq"),
        lambda stream: run.each_batch(stream, process_batch),
        delay_ms,
        run,
    )


def stream_count_reports(
    events: DataFrame,
    keys: Sequence[str],
    period: Duration,
    output: str,
    run: StreamRun,
) -> None:
    """Append reports of each key's cumulative row count, ``cnt``, as of ``report_ts``.

    A row whose key has no pending report schedules one for ``period`` later. Counts are never reset. They are kept
    in Spark's state store, so the job only buffers keys with a pending report.
    """
    processor = _PendingReportProcessor(keys, to_positive_millis(period))

    def run_report_query(stream: DataFrame) -> ProgressReports:
        totals_df = stream.groupBy(*keys, "_is_event").agg(
            count("*").alias("cnt"), F.max("_now").alias("_now")
        )
        feed = totals_df.withColumn(FEED_CLOSED_COLUMN, lit(False))
        return run_incremental(
            feed,
            processor,
            WatermarkSpec.ascending("_now"),
            make_append_handler(output),
            run,
        )

    _run_until_timers_fire(events, run_report_query, processor.wait, run)


@dataclass(frozen=True)
class _PendingReportProcessor:
    """Emits each key's latest count ``wait`` milliseconds after the first change since its last report."""

    keys: Sequence[str]
    wait: int

    def evaluate(self, df: DataFrame) -> DataFrame:
        updates_by_key = df.where("_is_event").groupBy(*self.keys, "_is_event")
        return updates_by_key.agg(
            F.max("cnt").alias("cnt"), F.min("_now").alias("_now")
        )

    def settled(self, results: DataFrame, progress: WatermarkProgress) -> DataFrame:
        batch_time = timestamp_millis(lit(progress.now - 1))
        return results.where(self._is_due(progress)).select(
            *self.keys, "cnt", batch_time.alias("report_ts")
        )

    def still_needed(
        self, df: DataFrame, results: DataFrame, progress: WatermarkProgress
    ) -> DataFrame:
        return results.where(~self._is_due(progress))

    def _is_due(self, progress: WatermarkProgress) -> Column:
        return progress.has_passed(col("_now") + self.wait)


def _run_until_timers_fire(
    events: DataFrame,
    job: Callable[[DataFrame], ProgressReports],
    delay_ms: int,
    run: StreamRun,
) -> None:
    """Run ``job``, whose timers fire ``delay_ms`` after an event, until no timers are pending.

    The job receives events and heartbeat rows, distinguished by ``_is_event``, with the micro-batch timestamp in
    ``_now``. That timestamp stays the same if the batch is retried.
    """
    spark = events.sparkSession
    metadata_columns = {
        "_is_event": isnull("_pulse"),
        "_now": unix_millis(current_timestamp()),
    }
    stream = union_by_name(events, stream_heartbeat(spark)).withColumns(
        metadata_columns
    )
    stream = stream.observe(
        "batch", F.max("_now").alias("now"), bool_or("_is_event").alias("has_events")
    )

    # A previous run may have left pending timers in the checkpoint.
    deadlines = (
        [time.time() * 1_000 + delay_ms]
        if Folder(spark, run.checkpoint).names()
        else []
    )
    while True:
        for progress in job(stream):
            metrics = progress.observedMetrics.get("batch")
            if metrics and metrics.now:
                deadlines = [
                    deadline for deadline in deadlines if deadline >= metrics.now
                ]
                if metrics.has_events:
                    deadlines.append(metrics.now + delay_ms)
        if run.trigger or not deadlines:
            return
        time.sleep(max(min(deadlines) / 1_000 - time.time(), 0))
