"""Stateful prefix scans over a timeline, for recurrences that window functions cannot express.

Hot keys are still processed in parallel. Each slice is reduced to a summary of its state transition, the
summaries are chained to find each slice's start state, and then all slices are scanned in parallel.
All three steps process one Arrow batch at a time using vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, row_number

from eventweir.plans.timeline import HOT_KEY, SLICE, Timeline


class Recurrence(Protocol):
    """An integer state that starts at ``initial`` and is updated by each integer value."""

    initial: int

    def run(
        self, values: np.ndarray, starts: np.ndarray, start_states: np.ndarray
    ) -> np.ndarray:
        """Return the state after each value. Segments begin at ``starts`` (the first is 0) with ``start_states``."""

    def summarize(self, values: np.ndarray) -> np.ndarray:
        """Return a compact summary of a segment's state transition."""

    def join(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Merge the summaries of two consecutive segments."""

    def skip(self, states: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Return ``states`` advanced past the entire segment described by ``summary``."""


def scan(
    timeline: Timeline, value_col: str, recurrence: Recurrence, output_col: str
) -> DataFrame:
    """Scan the non-null long column ``value_col`` within each key, adding the state after each row as ``output_col``."""
    df = timeline.frame.withColumn(
        "_begins", row_number().over(timeline.within_slice()) == 1
    )
    start_state = lit(recurrence.initial).cast("long")
    if timeline.is_sliced:
        df = df.join(
            broadcast(_compute_slice_start_states(timeline, value_col, recurrence)),
            SLICE,
            "left",
        )
        start_state = coalesce("_entry", start_state)
    sorted_df = df.sortWithinPartitions(*timeline.groups, *timeline.order)
    df = sorted_df.select(
        *timeline.rows.columns, "_begins", start_state.alias(output_col)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_state = recurrence.initial
        for batch in batches:
            is_start = batch["_begins"].to_numpy(zero_copy_only=False)
            starts = np.union1d(0, np.flatnonzero(is_start))
            start_states = np.where(
                is_start[starts], batch[output_col].to_numpy()[starts], last_state
            )
            states = recurrence.run(batch[value_col].to_numpy(), starts, start_states)
            last_state = states[-1]
            yield batch.drop_columns(output_col).append_column(
                output_col, pa.array(states, pa.int64())
            )

    return df.mapInArrow(scan_partition, df.schema).drop("_begins")


def _compute_slice_start_states(
    timeline: Timeline, value_col: str, recurrence: Recurrence
) -> DataFrame:
    """Return one row per slice with its start state, so at most ``MAX_SLICES`` rows."""

    def summarize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            keys, slice_ids, values = (column.to_numpy() for column in batch.columns)
            starts = np.append(0, np.flatnonzero(np.diff(slice_ids)) + 1)
            yield from zip(
                keys[starts],
                slice_ids[starts],
                map(recurrence.summarize, np.split(values, starts[1:])),
            )

    def summarize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, slice_id), chunks in groupby(
            summarize_chunks(batches), itemgetter(0, 1)
        ):
            summary = reduce(recurrence.join, map(itemgetter(2), chunks))
            yield pa.record_batch(
                {HOT_KEY: [key], SLICE: [slice_id], "summary": [summary]}
            )

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_by_key: dict[int, np.ndarray] = {}
        for batch in batches:
            start_states = []
            for key, summary in zip(batch[HOT_KEY].to_pylist(), batch["summary"]):
                start_states.append(
                    state_by_key.get(key, np.array([recurrence.initial]))
                )
                state_by_key[key] = recurrence.skip(
                    start_states[-1], summary.values.to_numpy()
                )
            yield pa.record_batch(
                {SLICE: batch[SLICE], "_entry": np.concatenate(start_states)}
            )

    sorted_df = timeline.hot_rows.repartition(SLICE).sortWithinPartitions(
        SLICE, *timeline.order
    )
    schema = f"{HOT_KEY} int, {SLICE} int, summary array<long>"
    summary_df = sorted_df.select(HOT_KEY, SLICE, value_col).mapInArrow(
        summarize_slices, schema
    )
    return (
        summary_df.repartition(HOT_KEY)
        .sortWithinPartitions(SLICE)
        .mapInArrow(propagate_states, f"{SLICE} int, _entry long")
    )
