"""Batch operators that reproduce the output of timer-driven jobs.

``clock`` names the timestamp column that drives the timers: ``ts`` for event time, or a recorded arrival time
to replay a processing-time job. Rows where that column is null are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_millis, unix_millis

from eventweir.functions.time import Duration, to_positive_millis, shift_time
from eventweir.operators.routing import union_by_name
from eventweir.plans.scan import scan
from eventweir.plans.timeline import Timeline

ARRIVAL, FOLLOW_UP = "arrival", "follow_up"
_NEVER_SET = -(2**63)


def follow_ups(
    df: DataFrame, keys: Sequence[str], after: Duration, clock: str = "ts"
) -> DataFrame:
    """Emit an ``arrival`` record per row, and a ``follow_up`` record with a null ``seq`` delayed by ``after``.

    Follow-ups are deduplicated by key and timestamp.
    """
    events_df = df.dropna(subset=clock)
    timestamps_df = events_df.groupBy(*keys, clock).count()
    return union_by_name(
        events_df.select(
            lit(ARRIVAL).alias("kind"), *keys, shift_time(clock, 0).alias(clock), "seq"
        ),
        timestamps_df.select(
            lit(FOLLOW_UP).alias("kind"), *keys, shift_time(clock, after).alias(clock)
        ),
    )


def periodic_counts(
    df: DataFrame,
    keys: Sequence[str],
    period: Duration,
    clock: str = "ts",
    weight: Column | None = None,
) -> DataFrame:
    """Report each key's cumulative row count ``cnt`` as of ``report_ts``, the time its timer fires.

    A row sets a timer for ``period`` later unless one is already pending. Counts are never reset. Each row adds
    ``weight`` to the count, or 1 by default.
    """
    amount = lit(1) if weight is None else weight
    events = df.dropna(subset=clock).select(
        *keys, "seq", unix_millis(clock).alias("time"), amount.alias("amount")
    )
    scanned = scan(
        Timeline.of(events, keys, ["time", "seq"]),
        "time",
        _PendingTimer(to_positive_millis(period)),
        "due",
    )
    # Even a hot key has at most one report per period.
    reports = scanned.groupBy(*keys, "due").agg(F.sum("amount").alias("amount"))
    running_total = F.sum("amount").over(Window.partitionBy(*keys).orderBy("due"))
    return reports.select(
        *keys, timestamp_millis("due").alias("report_ts"), running_total.alias("cnt")
    )


@dataclass(frozen=True)
class _PendingTimer:
    """A recurrence over a key's ascending timestamps that tracks the due time of its latest timer.

    A summary holds the timestamps that could set a segment's first timer, followed by the final due time for each.
    """

    period: int
    initial: int = _NEVER_SET

    def run(
        self, values: np.ndarray, starts: np.ndarray, start_states: np.ndarray
    ) -> np.ndarray:
        """Return each row's due time, using pointer doubling on next-timer links to find the rows that set a timer."""
        indices = np.arange(len(values))
        segment_ids = np.searchsorted(starts, indices, "right") - 1
        # Map all segments onto one ascending axis, spaced so that no timer carries over into the next segment.
        gaps = np.minimum(np.diff(values, prepend=values[0]), self.period + 1)
        gaps[starts] = self.period + 1
        time_axis = np.cumsum(gaps)
        successors = np.append(
            np.searchsorted(time_axis, time_axis + self.period, "right"), len(values)
        )
        successors[np.isin(successors, starts)] = len(values)
        initial_expired = values > start_states[segment_ids]
        sets_timer = np.append(
            initial_expired
            & ((indices == starts[segment_ids]) | ~np.roll(initial_expired, 1)),
            True,
        )
        while not sets_timer[reachable := successors[sets_timer]].all():
            sets_timer[reachable] = True
            successors = successors[successors]
        timer_indices = np.maximum.accumulate(np.where(sets_timer[:-1], indices, 0))
        return np.where(
            initial_expired,
            values[timer_indices] + self.period,
            start_states[segment_ids],
        )

    def summarize(self, values: np.ndarray) -> np.ndarray:
        times = np.unique(values)
        successors = np.searchsorted(times, times + self.period, "right")
        last_indices = np.where(
            successors < len(times), successors, np.arange(len(times))
        )
        while not np.array_equal(
            next_indices := last_indices[last_indices], last_indices
        ):
            last_indices = next_indices
        return self._summary(times, times[last_indices] + self.period)

    def join(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        (times, due_times), (later_times, later_due_times) = np.split(
            earlier, 2
        ), np.split(later, 2)
        is_new = later_times > times[-1]
        return self._summary(
            np.append(times, later_times[is_new]),
            np.append(self.skip(due_times, later), later_due_times[is_new]),
        )

    def skip(self, states: np.ndarray, summary: np.ndarray) -> np.ndarray:
        times, due_times = np.split(summary, 2)
        return np.where(
            states < times[-1],
            due_times.take(np.searchsorted(times, states, "right"), mode="clip"),
            states,
        )

    def _summary(self, times: np.ndarray, due_times: np.ndarray) -> np.ndarray:
        # A timer set before the segment is due within one period of the segment's start.
        num_candidates = np.searchsorted(times, times[0] + self.period, "right") + 1
        return np.concatenate([times[:num_candidates], due_times[:num_candidates]])
