"""Incremental streaming operators that keep state only for pending results and evict it once they are emitted.

Each micro-batch runs the batch version of the operator over its own rows and those buffered by the previous batch.
The state is fully rewritten every time, so this suits operators that buffer a few seconds of data. For long-lived
state, see ``eventweir.streaming.keyed``.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventweir.operators.routing import union_feeds, union_by_name
from eventweir.sinks.tables import VersionedTable, append_batch
from eventweir.sources.landing import drop_close_marker
from eventweir.streaming.clocks import (
    WatermarkSpec,
    WatermarkTracker,
    WatermarkProgress,
)
from eventweir.streaming.run import (
    BatchHandler,
    ProgressReports,
    BatchFilter,
    StreamRun,
    cached,
    keep_all,
)


class IncrementalOperator(Protocol):
    """The operator interface required by ``run_incremental``."""

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Compute results over the available rows below the watermark, treating them as the complete input."""

    def settled(self, results: DataFrame, progress: WatermarkProgress) -> DataFrame:
        """Return the finalized results that have not been emitted yet."""

    def still_needed(
        self, df: DataFrame, results: DataFrame, progress: WatermarkProgress
    ) -> DataFrame:
        """Return the state that later results depend on: input rows, or summaries with a compatible schema."""


def run_incremental(
    stream: DataFrame,
    operator: IncrementalOperator,
    watermark_spec: WatermarkSpec,
    write_batch: BatchHandler,
    run: StreamRun,
    late_folder: str | None = None,
    batch_filter: BatchFilter = keep_all,
) -> ProgressReports:
    """Run ``operator`` over a stream, passing each micro-batch's output to ``write_batch``.

    Rows that arrive behind the watermark go to the table at ``late_folder`` if set, and to the operator otherwise.
    """
    tracker = WatermarkTracker(stream.sparkSession, run, ["only"], watermark_spec)
    state_table = VersionedTable(stream.sparkSession, f"{run.checkpoint}/held")
    position = expr(watermark_spec.reading)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = tracker.advance(batch, batch_id)
        df = batch_filter(drop_close_marker(batch).drop("feed"), batch_id)
        if late_folder and progress.has_late_rows:
            append_batch(df.where(progress.had_passed(position)), late_folder, batch_id)
            df = df.where(~progress.had_passed(position))
        if batch_id:
            df = union_by_name(df, state_table.read(batch_id - 1))
        ready_df = df.where(progress.has_passed(position))
        pending_df = df.where(~progress.has_passed(position))
        with cached(operator.evaluate(ready_df)) as results:
            write_batch(operator.settled(results, progress), batch_id)
            state_table.replace(
                union_by_name(
                    pending_df, operator.still_needed(ready_df, results, progress)
                ),
                batch_id,
            )
        # Retain the previous state version in case this batch is retried.
        state_table.discard(batch_id - 2)

    return run.each_batch(union_feeds({"only": stream}), process_batch, mode="update")
