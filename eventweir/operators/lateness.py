"""Simulate a watermark on a stored feed, replayed row by row in arrival order.

A watermark asserts that no more rows will arrive with an event time at or before it. It trails the maximum event
time seen by the delay plus one millisecond, and a window closes once it reaches the window's last millisecond.
Rows with a null ``ts`` are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from eventweir.functions.time import (
    Duration,
    floor_time,
    millis,
    millis_between,
    shift_time,
)
from eventweir.plans.timeline import Timeline, max_fold, lowest
from eventweir.storage import materialize

IN_ORDER = "in_order"
OUT_OF_ORDER = "out_of_order"
DROPPED = "dropped"


def audit_watermark(
    df: DataFrame, delay: Duration = 0, marker: Column | None = None
) -> DataFrame:
    """Add the ``watermark`` at each row's arrival, ``is_late``, and ``late_by_ms`` for late rows.

    If ``marker`` is given, only rows that satisfy it advance the watermark.
    """
    watermarked = _with_max_event_time(df, marker).withColumn(
        "watermark", shift_time("_seen", -millis(delay) - 1)
    )
    is_late = (col("ts") <= col("watermark")).eqNullSafe(True)
    late_by_ms = when(is_late, millis_between("ts", "watermark"))
    return watermarked.drop("_seen").withColumns(
        {"is_late": is_late, "late_by_ms": late_by_ms}
    )


def classify_lateness(df: DataFrame, size: Duration, delay: Duration) -> DataFrame:
    """Add ``window_end`` and a lateness ``status``.

    A row is ``dropped`` if its window had closed when it arrived. Otherwise it is ``out_of_order`` if a later
    event time had already been seen, and ``in_order`` if not.
    """
    return _with_lateness_status(df, size, delay).drop("_seen")


def delay_tradeoff(
    df: DataFrame, size: Duration, delays: Sequence[Duration]
) -> DataFrame:
    """Count the rows ``kept`` and ``dropped``, and the ``windows_affected`` by drops, per candidate ``delay_ms``."""
    events = _with_max_event_time(df).withColumn("window_end", _window_end("ts", size))
    events = events.withColumn("overdue", millis_between("window_end", "_seen"))
    drop_counts = array(
        *(count_if(col("overdue") >= millis(delay)) for delay in delays)
    )
    windows = events.groupBy("window_end").agg(
        count("*").alias("cnt"), drop_counts.alias("drops")
    )
    delay_metrics = (
        struct(
            lit(millis(delay)).cast("long").alias("delay_ms"),
            expr(f"coalesce(sum(cnt - drops[{index}]), 0) AS kept"),
            expr(f"coalesce(sum(drops[{index}]), 0) AS dropped"),
            expr(f"count_if(drops[{index}] > 0) AS windows_affected"),
        )
        for index, delay in enumerate(delays)
    )
    return windows.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def window_closing_report(
    df: DataFrame, keys: Sequence[str], size: Duration, delay: Duration
) -> DataFrame:
    """Return, per key and window, the ``cnt`` of rows that arrived before it closed and its ``closing_watermark``.

    ``closing_watermark`` is null if the feed ended with the window still open.
    """
    accepted = _with_lateness_status(df.select("seq", "ts", *keys), size, delay).where(
        col("status") != DROPPED
    )
    # Each row counts toward its own window. An in-order row also closes all windows ending at or before ts - delay.
    count_entry = struct(
        "window_end", lit(False).alias("closes"), struct(*keys).alias("key")
    )
    last_closed_end = floor_time(shift_time("ts", -millis(delay)), size)
    close_entry = struct(
        last_closed_end.alias("window_end"),
        lit(True).alias("closes"),
        lit(None).alias("key"),
    )
    entries = when(
        col("status") == IN_ORDER, array(count_entry, close_entry)
    ).otherwise(array(count_entry))
    aggregated = (
        accepted.select("ts", inline(entries))
        .groupBy("window_end", "closes", "key")
        .agg(
            count("*").alias("cnt"),
            F.min(when(col("closes"), col("ts"))).alias("closer"),
        )
    )
    timeline = Timeline.of(materialize(aggregated), [], ["window_end", "closes", "key"])
    with_closing_ts = timeline.running(
        {"closed_by": lowest(col("closer"))}, backwards=True
    ).rows
    return with_closing_ts.where("NOT closes").select(
        "key.*",
        shift_time("window_end", -millis(size)).alias("window_start"),
        "window_end",
        "cnt",
        shift_time("closed_by", -millis(delay) - 1).alias("closing_watermark"),
    )


def _with_max_event_time(df: DataFrame, marker: Column | None = None) -> DataFrame:
    """Add ``_seen``, the maximum event time of the rows that arrived earlier and satisfy ``marker``, if given."""
    ts = col("ts") if marker is None else when(marker, col("ts"))
    return (
        Timeline.of(df.dropna(subset="ts"), [], ["seq"])
        .running({"_seen": max_fold(ts)}, inclusive=False)
        .rows
    )


def _with_lateness_status(df: DataFrame, size: Duration, delay: Duration) -> DataFrame:
    max_ts = col("_seen")
    status = when(max_ts >= shift_time("window_end", delay), DROPPED).when(
        max_ts > col("ts"), OUT_OF_ORDER
    )
    events = _with_max_event_time(df).withColumn("window_end", _window_end("ts", size))
    return events.withColumn("status", status.otherwise(IN_ORDER))


def _window_end(time_col: str, size: Duration) -> Column:
    return shift_time(floor_time(time_col, size), size)
