"""Top-N rankings per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    timestamp_millis,
    unix_millis,
)

from eventweir.functions.time import (
    Duration,
    floor_to_multiple,
    millis,
    shift_time,
    count_steps,
)
from eventweir.operators.windows import window_counts


def top_per_window(
    scores: DataFrame, item_col: str, n: int, score_col: str = "cnt"
) -> DataFrame:
    """Return the ``n`` highest-scoring items in each window, ranked by ``row_num``.

    Ties are broken by item in ascending order, nulls last. Spark applies the limit before the shuffle, so a
    window with many items does not send them all to one task.
    """
    window_spec = Window.partitionBy("window_start", "window_end").orderBy(
        desc(score_col), asc_nulls_last(item_col)
    )
    other_cols = scores.drop("window_start", "window_end").columns
    ranked = scores.select(
        "window_start",
        "window_end",
        row_number().over(window_spec).alias("row_num"),
        *other_cols,
    )
    return ranked.where(col("row_num") <= n)


def top_items(
    df: DataFrame, item_col: str, n: int, size: Duration, slide: Duration | None = None
) -> DataFrame:
    """Return the ``n`` most frequent values of ``item_col`` in each window of a batch DataFrame."""
    return top_per_window(window_counts(df, [item_col], size, slide), item_col, n)


def trending_items(
    df: DataFrame, item_col: str, n: int, size: Duration, slide: Duration
) -> DataFrame:
    """Return the ``n`` items with the largest ``gain`` in ``cnt`` per sliding window.

    The gain is relative to ``previous_cnt``, the count in the preceding period of equal length. Items whose count
    did not increase are excluded.
    """
    num_panes = count_steps(size, slide)
    slide_ms = millis(slide)
    pane_counts = (
        df.dropna(subset="ts")
        .groupBy(item_col, floor_to_multiple(unix_millis("ts"), slide_ms).alias("pane"))
        .count()
    )
    # A pane adds to cnt in the windows that contain it, and to previous_cnt in the same number of later windows.
    # Repartition by item before exploding so that the replicated rows are aggregated without another shuffle.
    exploded = pane_counts.repartition(item_col).withColumn(
        "ahead", explode(sequence(lit(1 - num_panes), lit(num_panes)))
    )
    start = timestamp_millis(col("pane") + col("ahead").cast("long") * slide_ms)
    counts = exploded.groupBy(item_col, start.alias("window_start")).agg(
        expr("sum(if(ahead <= 0, count, 0))").alias("cnt"),
        expr("sum(if(ahead > 0, count, 0))").alias("previous_cnt"),
    )
    gains = counts.withColumns(
        {
            "window_end": shift_time("window_start", size),
            "gain": col("cnt") - col("previous_cnt"),
        }
    )
    return top_per_window(gains.where("gain > 0"), item_col, n, "gain")
