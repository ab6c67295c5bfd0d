"""Event-time window aggregations.

Windows are half-open and epoch-aligned. Rows with a null ``ts`` are excluded, and empty windows produce no rows.
Results include ``window_start`` and ``window_end``. Unless stated otherwise, the functions support both batch
DataFrames and watermarked streams.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lag,
    lit,
    pmod,
    posexplode,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from eventweir.functions.time import (
    Duration,
    floor_time,
    millis,
    millis_between,
    to_positive_millis,
    shift_time,
    count_steps,
    time_window,
)
from eventweir.plans.skew import estimate_rows, estimate_task_count

# Sliding windows are counted in time segments, sized so that only one row in this many falls into two segments.
_OVERLAPS_PER_SEGMENT = 16


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` column with ``window_start`` and ``window_end``, preserving column order."""
    window_index = df.columns.index("window")
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return df.select(
        *df.columns[:window_index], *bounds, *df.columns[window_index + 1 :]
    )


def window_agg(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    size: Duration,
    slide: Duration | None = None,
) -> DataFrame:
    """Aggregate per key and window. Windows start every ``slide`` and are tumbling by default."""
    return with_window_bounds(
        df.groupBy(*keys, time_window(size, slide)).agg(*aggregates)
    )


def window_counts(
    df: DataFrame, keys: Sequence[str], size: Duration, slide: Duration | None = None
) -> DataFrame:
    """Count rows per key and window as ``cnt``."""
    return window_agg(df, keys, [count("*").alias("cnt")], size, slide)


def pane_counts(
    df: DataFrame,
    keys: Sequence[str],
    size: Duration,
    slide: Duration | None = None,
    counted: str = "*",
) -> DataFrame:
    """Count ``views`` per key and pane of length ``gcd(size, slide)``, with the pane's last millisecond as ``ts``.

    Panes never cross a window boundary, so summing them per window is equivalent to counting the raw rows.
    """
    pane_ms = math.gcd(millis(size), millis(slide or size))
    pane_max_ts = shift_time(floor_time("ts", pane_ms), pane_ms - 1)
    return df.groupBy(*keys, pane_max_ts.alias("ts")).agg(count(counted).alias("views"))


def views_per_visitor(
    df: DataFrame,
    user: str,
    size: Duration,
    slide: Duration | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the row count ``cnt``, exact distinct ``visitors`` and ``views_per_visitor`` for each window.

    Pre-aggregating by visitor avoids holding a window's full visitor set in one task. Each row counts once, or by
    the value of its ``weight`` column. If a visitor has millions of rows in one window, pass the output of
    ``pane_counts`` with ``views`` as the weight to avoid shuffling all of those rows to one task.
    """
    views = (F.sum(weight) if weight else count("*")).alias("views")
    if df.isStreaming:
        visits_df = df.groupBy(time_window(size, slide), user).agg(views)
    else:
        # Weighted rows can be far smaller on disk than raw events, so file size is a poor estimate of their count.
        num_tasks = estimate_task_count(
            df.sparkSession, df.count() if weight else estimate_rows(df)
        )
        visits_df = _aggregate_visitor_panes(
            df,
            user,
            views,
            to_positive_millis(size),
            to_positive_millis(slide or size),
            num_tasks,
        )
    windows_df = visits_df.groupBy("window").agg(
        F.sum("views").alias("cnt"), count(user).alias("visitors")
    )
    return with_window_bounds(windows_df).withColumn(
        "views_per_visitor", try_divide("cnt", "visitors")
    )


def unique_visitors(
    df: DataFrame, user: str, size: Duration, slide: Duration | None = None
) -> DataFrame:
    """Return the exact number of distinct ``visitors`` per window."""
    return views_per_visitor(df, user, size, slide).select(
        "window_start", "window_end", "visitors"
    )


def cumulate_agg(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    step: Duration,
    size: Duration,
) -> DataFrame:
    """Aggregate over cumulative windows that start with each period of ``size`` and grow by ``step`` to its end.

    A key appears in every step from its first row onward. In streaming, each step is emitted as it closes.
    """
    count_steps(size, step)
    # A row's sliding windows end at the same steps, so those ending within its period serve as its cumulative windows.
    steps_df = df.select(
        "*", floor_time("ts", size).alias("window_start"), time_window(size, step)
    )
    within_period_df = steps_df.where(
        col("window.end") <= shift_time("window_start", size)
    )
    result_df = within_period_df.groupBy(*keys, "window_start", "window").agg(
        *aggregates
    )
    return result_df.withColumn("window", col("window.end")).withColumnRenamed(
        "window", "window_end"
    )


def cumulative_visitors(
    df: DataFrame, user: str, step: Duration, size: Duration
) -> DataFrame:
    """Return the period-to-date row count ``cnt`` and exact distinct ``visitors`` after every ``step``.

    Each visitor is shuffled once per period, not once per step. In streaming, a period is emitted when it closes.
    """
    end_offsets = [
        millis(step) * step_num for step_num in range(1, count_steps(size, step) + 1)
    ]
    visitor_counts_df = _cumulative_counts_at_offsets(
        df, [user], size, [end - 1 for end in end_offsets]
    )
    step_aggs = (
        struct(
            shift_time("window.start", end).alias("window_end"),
            F.sum(col("counts")[index]).alias("cnt"),
            count(when(col("counts")[index] > 0, col(user))).alias("visitors"),
        )
        for index, end in enumerate(end_offsets)
    )
    periods_df = visitor_counts_df.groupBy("window").agg(
        array(*step_aggs).alias("steps")
    )
    return periods_df.select(
        col("window.start").alias("window_start"), inline("steps")
    ).where("cnt > 0")


def early_counts(
    df: DataFrame, keys: Sequence[str], size: Duration, every: Duration
) -> DataFrame:
    """Return the cumulative count ``cnt`` of rows at or before each ``tick``, per key and window.

    Ticks occur at the window's start, at intervals of ``every`` after it, and at its last millisecond. Zero counts
    are omitted. In streaming, a window's ticks are emitted when the window closes.
    """
    offsets = sorted(
        {*range(0, millis(size), to_positive_millis(every)), millis(size) - 1}
    )
    windows_df = with_window_bounds(
        _cumulative_counts_at_offsets(df, keys, size, offsets)
    )
    ticks_df = windows_df.select(
        *keys, "window_start", "window_end", posexplode("counts").alias("number", "cnt")
    )
    tick = timestamp_millis(unix_millis("window_start") + get(lit(offsets), "number"))
    return ticks_df.where("cnt > 0").select(
        *keys, "window_start", "window_end", tick.alias("tick"), "cnt"
    )


def sessionize(df: DataFrame, keys: Sequence[str], gap: Duration) -> DataFrame:
    """Group each key's rows into sessions that end after ``gap`` of inactivity. Batch only.

    Return one row per session with the keys, the ``first`` and ``last`` rows as structs, and the row count ``cnt``.
    """
    row = struct(
        "ts", "seq", *(name for name in df.columns if name not in ("ts", "seq", *keys))
    )
    # Rows in one period of length ``gap`` share a session, so even a hot key reduces to one row per period.
    periods_df = (
        df.dropna(subset="ts")
        .groupBy(*keys, floor_time("ts", gap).alias("period"))
        .agg(
            F.min(row).alias("first"), F.max(row).alias("last"), count("*").alias("cnt")
        )
    )
    window_spec = Window.partitionBy(*keys).orderBy("period")
    idle_ms = millis_between(lag("last.ts").over(window_spec), "first.ts")
    numbered_df = periods_df.withColumn("idle", idle_ms).withColumn(
        "session", count_if(col("idle") >= millis(gap)).over(window_spec)
    )
    return (
        numbered_df.groupBy(*keys, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("cnt").alias("cnt"),
        )
        .drop("session")
    )


def _aggregate_visitor_panes(
    df: DataFrame, user: str, views: Column, size: int, slide: int, num_tasks: int
) -> DataFrame:
    """Aggregate ``views`` per ``window``, visitor and pane, keeping ``user`` only on a visitor's first pane per window.

    Panes are expanded into their windows after the shuffle, so no task holds state per (window, visitor) pair.
    """
    segment_ms = slide + _OVERLAPS_PER_SEGMENT * (size - slide)
    window_starts = floor_time(shift_time("ts", slide - size), slide), floor_time(
        "ts", slide
    )
    segments = array_distinct(
        array(*(floor_time(start, segment_ms) for start in window_starts))
    )
    events_df = (
        df.dropna(subset="ts")
        .withColumn("_stretch", explode(segments))
        .repartition(num_tasks, user, "_stretch")
    )
    panes_df = events_df.groupBy(
        user, "_stretch", floor_time("ts", math.gcd(size, slide)).alias("ts")
    ).agg(views)
    panes_df = panes_df.withColumn(
        "_before", lag("ts").over(Window.partitionBy(user, "_stretch").orderBy("ts"))
    )
    windows_df = panes_df.select("*", time_window(size, slide))
    is_first_pane = isnull("_before") | (col("_before") < col("window.start"))
    segment_windows_df = windows_df.where(
        floor_time("window.start", segment_ms) == col("_stretch")
    )
    return segment_windows_df.select(
        "window", "views", when(is_first_pane, col(user)).alias(user)
    )


def _cumulative_counts_at_offsets(
    df: DataFrame, keys: Sequence[str], size: Duration, offsets: Sequence[int]
) -> DataFrame:
    """Return ``counts`` per key and window: the number of rows at or before each millisecond offset into the window."""
    events_df = df.withColumn("_offset", pmod(unix_millis("ts"), lit(millis(size))))
    counts = array(*(count_if(col("_offset") <= offset) for offset in offsets))
    return events_df.groupBy(*keys, time_window(size)).agg(counts.alias("counts"))
