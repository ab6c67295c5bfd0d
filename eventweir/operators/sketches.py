"""Approximate aggregates using fixed-size, mergeable sketches, for when exact results need too much memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from eventweir.functions.time import Duration
from eventweir.operators.windows import window_agg

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The error of a frequent-items sketch with k counters is at most this factor times the row count, divided by k.
_FREQUENT_ITEMS_ERROR = 3.5


def hll_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_REGISTER_BITS
    )


def merged_distinct_count(sketch_col: str) -> Column:
    """Return an aggregate that merges stored sketches and estimates their distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_visitors(
    df: DataFrame, user: str, size: Duration, slide: Duration | None = None
) -> DataFrame:
    """Return the exact row count ``cnt`` and approximate distinct ``visitors`` per window, in batch or streaming."""
    visitors = hll_sketch_estimate(hll_sketch(user))
    return window_agg(
        df, [], [count("*").alias("cnt"), visitors.alias("visitors")], size, slide
    )


def frequent_items(
    df: DataFrame, item_col: str, size: Duration, share: float, error: float
) -> DataFrame:
    """Return the items that make up at least ``share`` of a window's ``total``, with their estimated ``cnt``.

    There are no false negatives, and no item below ``share - error`` is returned. Counts are within half that error.
    """
    if not 0 < error < share:
        raise ValueError("the error must lie between zero and the share")
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    top_k = call_function(
        "approx_top_k",
        col(item_col),
        lit(math.ceil(1 / (share - error))),
        lit(num_counters),
    )
    windows_df = window_agg(
        df.dropna(subset=item_col),
        [],
        [count("*").alias("total"), top_k.alias("top")],
        size,
    )
    items_df = windows_df.select(
        "window_start", "window_end", inline("top").alias(item_col, "cnt"), "total"
    )
    return items_df.where(col("cnt") >= col("total") * (share - error / 2))


def window_quantiles(
    df: DataFrame,
    value_col: str,
    size: Duration,
    per_mille: Sequence[int],
    rank_error: float = 0.0001,
) -> DataFrame:
    """Return the approximate quantile for each window and ``per_mille``, with the window's non-null count ``cnt``."""
    percentiles = percentile_approx(
        value_col, [level / 1000 for level in per_mille], math.ceil(1 / rank_error)
    )
    windows_df = window_agg(
        df, [], [count(value_col).alias("cnt"), percentiles.alias("found")], size
    )
    quantiles = inline(arrays_zip(lit(list(per_mille)), "found")).alias(
        "per_mille", value_col
    )
    return windows_df.select("window_start", "window_end", "cnt", quantiles)
