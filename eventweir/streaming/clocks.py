"""Watermark tracking for streaming jobs, by event time or arrival order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, when

from eventweir.functions.time import Duration, millis
from eventweir.sources.landing import FEED_CLOSED_COLUMN
from eventweir.streaming.run import BatchMetadataStore, StreamRun

DEFAULT_WATERMARK_DELAY = "5 seconds"
# Maximum clock skew: how far an event's timestamp may be ahead of processing time and still be trusted.
MAX_LEAD = "1 minute"

_MAX_LONG = 2**63 - 1
# Sentinel watermarks for a feed with no rows yet and for a closed feed.
BEGINNING, END = -_MAX_LONG - 1, 2 * _MAX_LONG


@dataclass(frozen=True)
class WatermarkSpec:
    """Defines a watermark as the maximum of the SQL ordering expression ``reading``, minus ``lag``.

    Only rows matching the SQL predicate ``trusted`` advance the watermark. Others are buffered until it passes them.
    """

    reading: str
    lag: int
    trusted: str = "true"

    @classmethod
    def event_time(cls, delay: Duration) -> WatermarkSpec:
        return cls("unix_millis(ts)", millis(delay))

    @classmethod
    def plausible_event_time(cls, delay: Duration) -> WatermarkSpec:
        """Track event time, ignoring future-dated rows. One such row would otherwise make all subsequent rows late."""
        return cls(
            "unix_millis(ts)",
            millis(delay),
            f"unix_millis(ts) <= unix_millis(now()) + {millis(MAX_LEAD)}",
        )

    @classmethod
    def ascending(cls, column: str) -> WatermarkSpec:
        """Track a column that strictly increases across batches, placing the watermark just past its maximum."""
        return cls(column, -1)

    @classmethod
    def arrival(cls) -> WatermarkSpec:
        return cls.ascending("seq")


@dataclass(frozen=True)
class WatermarkProgress:
    """A batch's previous (``before``) and current (``now``) watermarks. All rows below each should have arrived.

    ``has_late_rows`` indicates whether the batch contains rows below the previous watermark.
    """

    before: int
    now: int
    has_late_rows: bool

    @property
    def is_final(self) -> bool:
        """Whether all feeds are closed."""
        return self.now == END

    def has_passed(self, position: Column) -> Column:
        return is_below(position, self.now)

    def had_passed(self, position: Column) -> Column:
        return is_below(position, self.before)

    def just_passed(self, position: Column) -> Column:
        return self.has_passed(position) & ~self.had_passed(position)


class WatermarkTracker:
    """Tracks a watermark per feed in the job's checkpoint. The global watermark is the minimum across feeds."""

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        feed_names: Iterable[str],
        clock: WatermarkSpec,
    ) -> None:
        self._clock = clock
        self._notes = BatchMetadataStore(
            spark, run, "clocks", dict.fromkeys(feed_names, BEGINNING)
        )

    def advance(self, batch: DataFrame, batch_id: int) -> WatermarkProgress:
        """Advance the watermarks from a micro-batch whose ``feed`` column identifies each row's source."""
        position = expr(self._clock.reading)
        previous = self._notes.before(batch_id)
        trusted_position = when(expr(self._clock.trusted), position)
        feed_stats = (
            batch.groupBy("feed")
            .agg(F.min(position), F.max(trusted_position), bool_or(FEED_CLOSED_COLUMN))
            .collect()
        )
        current = dict(previous)
        for feed, _, feed_max, is_closed in feed_stats:
            if is_closed:
                current[feed] = END
            elif feed_max is not None:
                current[feed] = max(current[feed], feed_max - self._clock.lag)
        # A retried batch may trust more rows than its first attempt did, so the first saved watermarks take precedence.
        current = self._notes.save(current, batch_id)
        batch_min = min(
            (feed_min for _, feed_min, _, _ in feed_stats if feed_min is not None),
            default=END,
        )
        return WatermarkProgress(
            min(previous.values()),
            min(current.values()),
            batch_min < min(previous.values()),
        )


def is_below(column: Column, bound: int) -> Column:
    """Return ``column < bound``, allowing for bounds outside the range of a long."""
    return column.isNotNull() if bound > _MAX_LONG else column < max(bound, BEGINNING)
