"""Batch and streaming joins of two feeds on a key.

Results contain the join keys and each side's row as a struct, ``left`` and ``right``. Null keys never match,
and neither does a null ``ts`` in time-based joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    unix_millis,
)

from eventweir.functions.time import (
    Duration,
    floor_to_multiple,
    format_interval,
    millis,
    shift_time,
    time_window,
)
from eventweir.operators.routing import union_by_name
from eventweir.operators.windows import with_window_bounds


def history_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread: int = 1
) -> DataFrame:
    """Inner join on the keys with no time bound. In streaming, both sides stay in state indefinitely.

    Spark handles key skew automatically in batch joins, but not in streaming joins. ``spread`` salts each key over
    a square grid: a left row is replicated across one grid row and a right row across one grid column. This stores
    every row ``spread`` times and splits each key's pairs into ``spread ** 2`` buckets, whenever the skew appears.
    """
    left = _with_side_struct(left, "left")
    right = _with_side_struct(right, "right")
    keys = list(on)
    if spread > 1:
        salt = pmod(F.hash("seq"), lit(spread))
        all_salts = explode(lit(list(range(spread))))
        left = left.withColumn("_row", salt).withColumn("_column", all_salts)
        right = right.withColumn("_row", all_salts).withColumn("_column", salt)
        keys += ["_row", "_column"]
    return (
        left.select(*keys, "left")
        .join(right.select(*keys, "right"), keys)
        .select(*on, "left", "right")
    )


def window_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: Duration
) -> DataFrame:
    """Join rows with equal keys in the same tumbling window."""
    left = _with_side_struct(left, "left").select(*on, time_window(size), "left")
    right = _with_side_struct(right, "right").select(*on, time_window(size), "right")
    return with_window_bounds(left.join(right, [*on, "window"]))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    lower: Duration,
    upper: Duration,
) -> DataFrame:
    """Join rows with equal keys where ``lower <= right.ts - left.ts <= upper``.

    The join key includes a time bucket as wide as the interval, so a row is compared only with nearby rows of
    the same key. Left rows are replicated to up to two buckets, so pass the smaller feed as ``left``.
    """
    width = millis(upper) - millis(lower) + 1
    if width <= 0:
        raise ValueError(f"the interval from {lower!r} to {upper!r} is empty")
    first, last = (
        floor_to_multiple(unix_millis("ts") + millis(bound), width)
        for bound in (lower, upper)
    )
    left = _with_side_struct(left, "left").withColumn(
        "_period", explode(array_distinct(array(first, last)))
    )
    right = _with_side_struct(right, "right").withColumn(
        "_period", floor_to_multiple(unix_millis("ts"), width)
    )
    keys = [*on, "_period"]
    left = left.select(*keys, "ts", "left").alias("l")
    right = right.select(*keys, "ts", "right").alias("r")
    # Using INTERVAL literals lets a streaming join determine when a row can be evicted from state.
    in_range = expr(
        f"r.ts >= l.ts + INTERVAL {format_interval(lower)} AND r.ts <= l.ts + INTERVAL {format_interval(upper)}"
    )
    joined = left.join(
        right, [*(col(f"l.{key}") == col(f"r.{key}") for key in keys), in_range]
    )
    return joined.select(*(f"l.{key}" for key in on), "left", "right")


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size: Duration,
    value_col: str = "seq",
) -> DataFrame:
    """Collect each side's ``value_col`` into a sorted array per key and window, empty if that side has no rows.

    Unlike in the joins, null keys form their own group. Pass a struct column as ``value_col`` to collect whole rows.
    """
    sides = {"left": left, "right": right}
    combined = union_by_name(
        *(
            df.select(*on, "ts", col(value_col).alias(side))
            for side, df in sides.items()
        )
    )
    aggregates = (sort_array(collect_list(side)).alias(side) for side in sides)
    return with_window_bounds(combined.groupBy(*on, time_window(size)).agg(*aggregates))


def _with_side_struct(df: DataFrame, side: str) -> DataFrame:
    # A stream may have only one watermarked column, so the struct holds a computed copy of it.
    fields = (
        shift_time(name, 0).alias(name) if name == "ts" else name for name in df.columns
    )
    return df.withColumn(side, struct(*fields))
