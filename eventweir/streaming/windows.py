"""Event-time windows in Spark's state store, emitted once when they close and then evicted.

Use this for consumers that cannot handle corrections. To avoid dropping late rows, see ``eventweir.streaming.revising``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_millis, when

from eventweir.functions.time import (
    Duration,
    format_interval,
    to_positive_millis,
    shift_time,
)
from eventweir.operators.routing import union_by_name
from eventweir.sources.landing import FEED_CLOSED_COLUMN, stream_heartbeat

_YEAR_MS = 366 * 86_400_000
# Event time of the close marker: far enough ahead that the watermark passes every real timestamp, for any delay.
_END_OF_TIME_MS = 100_000 * _YEAR_MS


def apply_with_watermark(
    operator: Callable[[DataFrame], DataFrame],
    feed: DataFrame,
    grid: Duration,
    delay: Duration,
) -> DataFrame:
    """Apply a window operator to a feed, closing each window ``delay`` after event time has passed its end.

    Rows that arrive later than that may be dropped. Closing the feed flushes the remaining windows. ``grid`` is an
    interval at which the window boundaries repeat.

    Spark's watermark starts at the Unix epoch and would silently drop earlier rows, so all input timestamps are shifted
    forward by a multiple of ``grid``. The operator must return timestamps as top-level columns, which are shifted back.
    """
    offset_ms = 2_000 * _YEAR_MS // to_positive_millis(grid) * to_positive_millis(grid)
    close_marker_ts = timestamp_millis(lit(_END_OF_TIME_MS))
    shifted_df = _shift_time_columns(feed, offset_ms).withColumn(
        "ts", when(col(FEED_CLOSED_COLUMN), close_marker_ts).otherwise(col("ts"))
    )
    # observe() blocks predicate pushdown, so the operator's filters cannot hide rows from the watermark.
    watermarked_df = shifted_df.withWatermark("ts", format_interval(delay)).observe(
        "input", count("*").alias("rows")
    )
    result = _shift_time_columns(
        operator(
            watermarked_df.where(col("ts") < close_marker_ts).drop(FEED_CLOSED_COLUMN)
        ),
        -offset_ms,
    )
    # Windows are emitted one micro-batch after they close. After a restart that batch needs input, so add a heartbeat.
    return (
        union_by_name(result, stream_heartbeat(result.sparkSession))
        .where("_pulse IS NULL")
        .drop("_pulse")
    )


def _shift_time_columns(df: DataFrame, offset_ms: int) -> DataFrame:
    time_columns = {name: dtype for name, dtype in df.dtypes if "timestamp" in dtype}
    if nested := [name for name, dtype in time_columns.items() if dtype != "timestamp"]:
        raise ValueError(f"the times in {nested} must be top-level timestamp columns")
    return df.withColumns({name: shift_time(name, offset_ms) for name in time_columns})
