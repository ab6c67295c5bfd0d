"""Event-time results that are emitted after a fixed delay and revised when late rows arrive.

A job appends its input to a journal and keeps no rows in memory or in a state store. Each micro-batch runs the batch
version of an operator over the journal range that the watermark has just passed. Late rows are never dropped: the
operator runs over the affected range with and without them, and the difference is emitted as retractions and
corrections. ``eventweir.sinks.tables.read_revised`` returns the current results, which converge to the operator's
batch results over the whole feed, regardless of the delay, the batch boundaries or the timestamps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from eventweir.functions.time import (
    Duration,
    floor_to_multiple,
    millis,
    to_positive_millis,
    shift_time,
)
from eventweir.operators.routing import union_feeds, union_by_name
from eventweir.sinks.tables import CORRECTION, RESULT, RETRACTION, REVISION
from eventweir.sources.landing import drop_close_marker
from eventweir.storage import temporary_table
from eventweir.streaming.clocks import (
    BEGINNING,
    WatermarkSpec,
    WatermarkTracker,
    WatermarkProgress,
)
from eventweir.streaming.journal import BATCH, LATE, Journal, drop_journal_columns
from eventweir.streaming.keyed import KeyedOperator, SummaryStore, filter_by_keys
from eventweir.streaming.run import (
    BatchHandler,
    BatchMetadataStore,
    BatchFilter,
    StreamRun,
    keep_all,
)


@dataclass(frozen=True)
class BoundedLookbackOperator:
    """A batch operator whose results are each emitted once the watermark passes their ``due`` time.

    A result depends only on rows with the same ``keys`` within the ``span`` ending at that millisecond, inclusive.
    """

    evaluate: Callable[[DataFrame], DataFrame]
    due: Column
    span: Duration
    keys: Sequence[str] = ()

    @classmethod
    def windows(
        cls,
        evaluate: Callable[[DataFrame], DataFrame],
        size: Duration,
        keys: Sequence[str] = (),
    ) -> BoundedLookbackOperator:
        """Create an operator over windows that are at most ``size`` long and end at ``window_end``, exclusive."""
        return cls(evaluate, shift_time("window_end", -1), size, keys)


@dataclass(frozen=True)
class UnboundedLookbackOperator:
    """A keyed operator that emits each result at its ``due`` time, at most ``wait`` after its last input row."""

    operator: KeyedOperator
    due: Column
    wait: Duration = 0


def run_bounded_lookback(
    feeds: Mapping[str, DataFrame],
    lookback_op: BoundedLookbackOperator,
    write_batch: BatchHandler,
    delay: Duration,
    run: StreamRun,
    batch_filter: BatchFilter = keep_all,
) -> None:
    """Run an operator with bounded lookback. A micro-batch reads only the time ranges that it emits or revises.

    Rows carry their feed's name in ``feed``, and the watermark follows the slowest feed. ``batch_filter`` may filter
    or pre-aggregate a batch's rows. Rows with a null ``ts`` are dropped, and future-dated rows wait for the watermark.
    """
    span_ms = to_positive_millis(lookback_op.span)
    due_ms = unix_millis(lookback_op.due)

    def bucket_key(offset_ms: int) -> Column:
        return struct(
            *lookback_op.keys,
            (floor_to_multiple(unix_millis("ts"), span_ms) + offset_ms).alias("start"),
        )

    def compute_changes(snapshot: _JournalSnapshot) -> list[DataFrame]:
        results = lookback_op.evaluate(
            snapshot.since(snapshot.progress.before - span_ms + 1)
        )
        due_results = _mark_as_results(
            results.where(snapshot.progress.just_passed(due_ms))
        )
        if not snapshot.repairs:
            return [due_results]
        late_df = snapshot.late_rows()
        affected_buckets = late_df.select(
            explode(array(bucket_key(-span_ms), bucket_key(0), bucket_key(span_ms)))
        )
        affected_df = filter_by_keys(
            snapshot.known_before(snapshot.journal.around(snapshot.repairs, span_ms)),
            bucket_key(0),
            affected_buckets,
        )
        old_and_new = map(
            lookback_op.evaluate, snapshot.without_and_with(late_df, affected_df)
        )
        return [
            due_results,
            _compute_revisions(
                *(df.where(snapshot.progress.had_passed(due_ms)) for df in old_and_new)
            ),
        ]

    _run(feeds, compute_changes, write_batch, delay, span_ms, run, batch_filter)


def run_unbounded_lookback(
    feeds: Mapping[str, DataFrame],
    lookback_op: UnboundedLookbackOperator,
    write_batch: BatchHandler,
    delay: Duration,
    run: StreamRun,
    batch_filter: BatchFilter = keep_all,
) -> None:
    """Like ``run_bounded_lookback``, but for an operator with unbounded lookback.

    On-time rows are evaluated with their keys' summaries. Only keys with late rows are replayed from their history.
    """
    operator = lookback_op.operator
    due_ms = unix_millis(lookback_op.due)
    wait_ms = millis(lookback_op.wait)
    summary_store = SummaryStore(
        next(iter(feeds.values())).sparkSession, run, operator.keys
    )

    def evaluate_and_summarize(
        snapshot: _JournalSnapshot, df: DataFrame, version: int
    ) -> DataFrame:
        results = snapshot.store(operator.evaluate(df))
        summary_store.add(operator.summarize(df, results), version)
        return results

    def replay_late_keys(snapshot: _JournalSnapshot) -> DataFrame:
        key = struct(*operator.keys)
        late_df = snapshot.late_rows()
        history_df = snapshot.known_before(
            snapshot.journal.between(BEGINNING, snapshot.progress.before)
        )
        without_late_df, with_late_df = snapshot.without_and_with(
            late_df, filter_by_keys(history_df, key, late_df.select(key))
        )
        old_and_new = operator.evaluate(without_late_df), evaluate_and_summarize(
            snapshot, with_late_df, 2 * snapshot.batch_id
        )
        return _compute_revisions(
            *(df.where(snapshot.progress.had_passed(due_ms)) for df in old_and_new)
        )

    def compute_changes(snapshot: _JournalSnapshot) -> list[DataFrame]:
        revisions = [replay_late_keys(snapshot)] if snapshot.repairs else []
        version = 2 * snapshot.batch_id + 1
        input_df = summary_store.joined_to(
            snapshot.since(snapshot.progress.before),
            snapshot.since(snapshot.progress.before - wait_ms),
            version,
        )
        return [
            _mark_as_results(
                evaluate_and_summarize(
                    snapshot, snapshot.store(input_df), version
                ).where(snapshot.progress.just_passed(due_ms))
            ),
            *revisions,
        ]

    _run(feeds, compute_changes, write_batch, delay, wait_ms, run, batch_filter)


@dataclass(frozen=True)
class _JournalSnapshot:
    """A view of the journal as of one micro-batch.

    Late rows become visible once a repair processes them. Those up to batch ``repaired`` are already processed;
    later ones are processed in this batch if ``repairs`` lists their periods.
    """

    journal: Journal
    progress: WatermarkProgress
    batch_id: int
    repaired: int
    repairs: Sequence[int]
    cleanup: ExitStack

    def since(self, start_ms: int) -> DataFrame:
        """Return the visible rows from the epoch time ``start_ms`` up to the current watermark."""
        df = self.journal.between(start_ms, self.progress.now)
        return drop_journal_columns(
            df if self.repairs else df.where(~self._is_waiting())
        )

    def late_rows(self) -> DataFrame:
        return drop_journal_columns(
            self.journal.around(self.repairs).where(self._is_waiting())
        )

    def known_before(self, df: DataFrame) -> DataFrame:
        """Filter journal rows to those that the results emitted before this batch were based on."""
        return drop_journal_columns(
            df.where(~self._is_waiting() & (col(BATCH) < self.batch_id))
        )

    def without_and_with(
        self, late: DataFrame, known_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        combined_df = self.store(
            union_by_name(known_df, late.withColumn(LATE, lit(True)))
        )
        return combined_df.where(isnull(LATE)).drop(LATE), combined_df.drop(LATE)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for this batch. An operator that slices hot keys would otherwise repeat its plan many times."""
        return self.cleanup.enter_context(temporary_table(df))

    def _is_waiting(self) -> Column:
        return col(LATE) & (col(BATCH) > self.repaired)


def _run(
    feeds: Mapping[str, DataFrame],
    compute_changes: Callable[[_JournalSnapshot], list[DataFrame]],
    write_batch: BatchHandler,
    delay: Duration,
    span_ms: int,
    run: StreamRun,
    batch_filter: BatchFilter,
) -> None:
    stream = union_feeds(feeds)
    spark = stream.sparkSession
    watermark_tracker = WatermarkTracker(
        spark, run, feeds, WatermarkSpec.plausible_event_time(delay)
    )
    journal = Journal(spark, run, span_ms)
    repair_store = BatchMetadataStore(
        spark, run, "repairs", {"repaired": -1, "periods": []}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = watermark_tracker.advance(batch_df, batch_id)
        prev_state = repair_store.before(batch_id)
        filtered_df = batch_filter(drop_close_marker(batch_df), batch_id).dropna(
            subset="ts"
        )
        late_periods = journal.append(
            filtered_df, batch_id, is_late=progress.had_passed(unix_millis("ts"))
        )
        pending_periods = sorted(late_periods.union(prev_state["periods"]))
        is_repair_due = (
            progress.is_final or batch_id - prev_state["repaired"] >= run.repair_every
        )
        next_state = (
            {"repaired": batch_id, "periods": []}
            if is_repair_due
            else prev_state | {"periods": pending_periods}
        )
        repair_periods = (
            pending_periods
            if repair_store.save(next_state, batch_id)["repaired"] == batch_id
            else []
        )
        with ExitStack() as cleanup:
            write_batch(
                union_by_name(
                    *compute_changes(
                        _JournalSnapshot(
                            journal,
                            progress,
                            batch_id,
                            prev_state["repaired"],
                            repair_periods,
                            cleanup,
                        )
                    )
                ),
                batch_id,
            )

    run.each_batch(stream, process_batch, cache=False)


def _mark_as_results(results: DataFrame) -> DataFrame:
    return results.withColumn(REVISION, lit(RESULT))


def _compute_revisions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the retractions and corrections that turn ``old_df`` into ``new_df``."""
    signed_df = union_by_name(
        old_df.withColumn("_sign", lit(-1)), new_df.withColumn("_sign", lit(1))
    )
    diff_df = (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum("_sign").cast("int").alias("_sign"))
        .where("_sign != 0")
    )
    revision_type = when(col("_sign") > 0, CORRECTION).otherwise(RETRACTION)
    return diff_df.withColumn(
        REVISION, explode(array_repeat(revision_type, F.abs("_sign")))
    ).drop("_sign")
