"""Time-range and as-of lookups against another table, without materializing all matching pairs.

The cost is proportional to the two tables' sizes, even when a hot key has many rows in one interval.
Intervals run from ``ts + lower`` to ``ts + upper``, inclusive. Null keys and timestamps never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    unix_millis,
)

from eventweir.functions.time import Duration, floor_to_multiple, millis
from eventweir.operators.routing import union_by_name
from eventweir.plans.search import with_count_at_most
from eventweir.plans.skew import join_lookup
from eventweir.plans.timeline import Fold, Timeline, max_fold

MAX_BROADCAST_VERSIONS = 10_000


def with_event_in_range(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    lower: Duration,
    upper: Duration,
    name: str,
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``events`` has a row with the same key in the row's interval."""
    width = millis(upper) - millis(lower) + 1
    if width <= 0:
        raise ValueError(f"the interval from {lower!r} to {upper!r} is empty")
    # Time buckets are as wide as the interval, so it spans at most two. It is enough to check the last event of
    # the first bucket and the first event of the next.
    ts_ms = unix_millis("ts")
    bucket_bounds = (
        events.dropna(subset=[*on, "ts"])
        .select(*on, ts_ms.alias("time"), explode(lit([0, width])).alias("back"))
        .groupBy(
            *on, (floor_to_multiple(col("time"), width) - col("back")).alias("_period")
        )
        .agg(
            expr("max(if(back = 0, time, NULL)) AS _last"),
            expr("min(if(back > 0, time, NULL)) AS _next"),
        )
    )
    start = ts_ms + millis(lower)
    end = ts_ms + millis(upper)
    has_event = ((col("_last") >= start) | (col("_next") <= end)).eqNullSafe(True)
    joined = join_lookup(
        df.withColumn("_period", floor_to_multiple(start, width)),
        bucket_bounds,
        [*on, "_period"],
        "left",
    )
    return joined.select(*df.columns, has_event.alias(name))


def aggregate_as_of(
    probes: DataFrame, events: DataFrame, on: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Add to each probe row the aggregates over ``events`` with the same key and ``ts`` at or before its own.

    An aggregate over no events is null. Subtract two running totals to get the total over an interval.
    """

    def build_sort_cols(df: DataFrame, is_probe: bool) -> list[Column]:
        # The tiebreaker does not affect results, but lets rows with the same timestamp be split across slices.
        return [
            lit(is_probe).alias("_is_probe"),
            F.hash(*df.columns).alias("_tiebreaker"),
        ]

    value_cols = (fold.value.alias(f"_{name}") for name, fold in folds.items())
    combined = union_by_name(
        probes.select("*", *build_sort_cols(probes, True)),
        events.dropna(subset=[*on, "ts"]).select(
            *on, "ts", *build_sort_cols(events, False), *value_cols
        ),
    )
    value_folds = {
        name: Fold(col(f"_{name}"), fold.aggregate, fold.combine)
        for name, fold in folds.items()
    }
    aggregated = (
        Timeline.of(combined, on, ["ts", "_is_probe", "_tiebreaker"])
        .running(value_folds)
        .rows
    )
    return aggregated.where("_is_probe").select(*probes.columns, *folds)


def join_as_of(
    df: DataFrame, versions: DataFrame, valid_from: str, tiebreaker: str, name: str
) -> DataFrame:
    """Add the struct ``name``: the row of ``versions`` with the latest ``valid_from`` at or before the row's ``ts``.

    Ties are resolved by the highest ``tiebreaker``. A history of up to ``MAX_BROADCAST_VERSIONS`` rows is broadcast
    and searched per row; a longer one is unioned and sorted with ``df`` instead.
    """
    versions = versions.dropna(subset=valid_from)
    version = struct(
        valid_from, tiebreaker, *versions.drop(valid_from, tiebreaker).columns
    )
    count = versions.count()
    if count > MAX_BROADCAST_VERSIONS:
        return aggregate_as_of(
            df,
            versions.withColumn("ts", col(valid_from)),
            [],
            {name: max_fold(version)},
        )
    history = versions.agg(sort_array(collect_list(version)).alias("versions"))
    lookup = history.select(
        struct("versions", col("versions")[valid_from].alias("times"))
    ).scalar()
    indexed = with_count_at_most(
        df.withColumn("_history", lookup), "_begun", "_history.times", col("ts"), count
    )
    return indexed.select(
        *df.columns, expr("get(_history.versions, _begun - 1)").alias(name)
    )
