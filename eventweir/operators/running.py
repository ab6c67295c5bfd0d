"""Running aggregates: one result per input row, in ``seq`` order. Null keys form their own group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from eventweir.plans.timeline import Fold, Timeline, max_fold, lowest, total

# Changelog operations: insert, retraction of the old value, and update to the new value.
INSERT, RETRACT, UPDATE = "+I", "-U", "+U"


def running(df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]) -> DataFrame:
    """Add a column per fold (``total``, ``lowest`` or ``max_fold``) over each key's rows through the current row."""
    return Timeline.of(df, keys, ["seq"]).running(folds).rows


def running_min(df: DataFrame, keys: Sequence[str], field: str) -> DataFrame:
    """Replace ``field`` with its running minimum, and the other value columns with those of the key's first row."""
    other_cols = [name for name in df.columns if name not in ("seq", field, *keys)]
    running_df = running(
        df,
        keys,
        {"_min": lowest(col(field)), "_first": lowest(struct("seq", *other_cols))},
    )
    replacements = {
        field: col("_min"),
        **{name: col("_first")[name] for name in other_cols},
    }
    return running_df.withColumns(replacements).select(*df.columns)


def min_row_fold(field: str, other_cols: Sequence[str]) -> Fold:
    """Build a fold for the minimum ``field`` with its ``seq`` and ``other_cols``. Ties go to the earliest row."""
    return lowest(when(col(field).isNotNull(), struct(field, "seq", *other_cols)))


def running_min_by(df: DataFrame, keys: Sequence[str], field: str) -> DataFrame:
    """Add ``best``, a struct of the row with the running minimum of ``field``. Ties go to the earliest row."""
    return running(
        df, keys, {"best": min_row_fold(field, df.drop("seq", field, *keys).columns)}
    )


def running_leader(df: DataFrame, key: str) -> DataFrame:
    """For each ``seq``, return the key with the highest running count as ``leader`` and its count as ``leader_cnt``.

    Ties go to the key that reached the count most recently.
    """
    return running_leader_from_counts(
        running(df, [key], {"_count": total(lit(1))}), key, "_count", like=df
    )


def running_leader_from_counts(
    counted: DataFrame, key: str, count_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Compute ``running_leader`` from ``count_col``. ``like`` has the same ``seq`` values but is cheaper to sample."""
    standings_df = counted.select(struct(count_col, "seq", key).alias("standing"))
    sampling_df = (counted if like is None else like).select(
        struct("seq").alias("standing")
    )
    timeline = Timeline.of(
        standings_df, [], ["standing.seq"], like=sampling_df
    ).shuffled()
    best_df = timeline.running({"best": max_fold(col("standing"))}).rows
    return best_df.select(
        "standing.seq",
        col("best")[key].alias("leader"),
        col("best")[count_col].alias("leader_cnt"),
    )


def versions_to_changelog(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Convert successive versions to a changelog with ``op``, skipping unchanged ones. Assumes few versions per key."""
    window_spec = Window.partitionBy(*keys).orderBy(order_col)
    old, new = col("_old"), col(value_col)

    def build_change(op: str, value: Column) -> Column:
        return struct(lit(op).alias("op"), value.alias(value_col))

    insert = array(build_change(INSERT, new))
    update = array(build_change(RETRACT, old), build_change(UPDATE, new))
    changes = when(col("_number") == 1, insert).when(~old.eqNullSafe(new), update)
    numbered_df = df.withColumns(
        {"_number": row_number().over(window_spec), "_old": lag(new).over(window_spec)}
    )
    return numbered_df.select(*keys, order_col, inline(changes))


@dataclass(frozen=True)
class RunningAggregate:
    """A per-row result derived from running sums per key.

    ``amounts`` maps column names to the non-null expressions to sum; ``finish`` transforms the rows with those sums
    into the result. Use ``apply`` for batch input and ``eventweir.streaming.tallies`` for streaming input.
    """

    keys: Sequence[str]
    amounts: Mapping[str, Column]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def apply(self, df: DataFrame) -> DataFrame:
        return self.finish(
            running(
                df,
                self.keys,
                {name: total(value) for name, value in self.amounts.items()},
            )
        )

    def then(self, step: Callable[[DataFrame], DataFrame]) -> RunningAggregate:
        """Return a copy of this aggregate with the row-wise transformation ``step`` applied to its result."""
        return RunningAggregate(
            self.keys, self.amounts, lambda df: step(self.finish(df))
        )


def occurrence_number(keys: Sequence[str], output_col: str = "cnt") -> RunningAggregate:
    """Add a 1-based row number within each key."""
    return RunningAggregate(keys, {output_col: lit(1)})


def every_nth(keys: Sequence[str], n: int) -> RunningAggregate:
    """Keep every ``n``-th row per key, adding the number of the block it completes as ``block_no``."""

    def filter_block_ends(df: DataFrame) -> DataFrame:
        row_num = col("_number")
        return (
            df.where(row_num % n == 0)
            .withColumn("block_no", _integer_divide(row_num, lit(n)))
            .drop("_number")
        )

    return occurrence_number(keys, "_number").then(filter_block_ends)


def mean_at_every_nth(keys: Sequence[str], value: Column, n: int) -> RunningAggregate:
    """Keep every ``n``-th row per key, with the running count ``cnt`` and the running ``mean``.

    ``value`` must be a non-null integer. The mean is computed exactly, then truncated toward zero.
    """

    def compute_mean(df: DataFrame) -> DataFrame:
        mean = _integer_divide(col("_sum"), col("cnt"))
        return df.where(col("cnt") % n == 0).withColumn("mean", mean).drop("_sum")

    return RunningAggregate(
        keys, {"cnt": lit(1), "_sum": _to_decimal(value)}, compute_mean
    )


def count_changelog(keys: Sequence[str], counted: str) -> RunningAggregate:
    """Build a changelog (``seq``, ``op``, the keys, ``cnt``) of the count of non-null ``counted`` values per key.

    A key's first row emits an insert. Each later row that increments the count emits a retraction and an update.
    """
    is_counted = col(counted).isNotNull()

    def build_change(op: str, cnt: Column) -> Column:
        return struct(lit(op).alias("op"), cnt.alias("cnt"))

    def to_changelog(df: DataFrame) -> DataFrame:
        cnt = col("cnt")
        insert = array(build_change(INSERT, cnt))
        update = array(build_change(RETRACT, cnt - 1), build_change(UPDATE, cnt))
        changes = when(col("_rows") == 1, insert).when(is_counted, update)
        return df.select("seq", *keys, inline(changes)).select(
            "seq", "op", *keys, "cnt"
        )

    return RunningAggregate(
        keys, {"_rows": lit(1), "cnt": is_counted.cast("int")}, to_changelog
    )


def mean_per_block(
    df: DataFrame, keys: Sequence[str], value: Column, n: int
) -> DataFrame:
    """Return ``block_no``, ``last_seq`` and the block's ``mean`` for each complete block of ``n`` rows per key."""
    numbered_df = running(
        df.select("seq", *keys, value.alias("_value")), keys, {"_number": total(lit(1))}
    )
    blocks_df = numbered_df.groupBy(
        *keys, _integer_divide(col("_number") + (n - 1), lit(n)).alias("block_no")
    ).agg(
        F.max("seq").alias("last_seq"),
        _integer_divide(F.sum(_to_decimal(col("_value"))), lit(n)).alias("mean"),
        count("*").alias("_rows"),
    )
    return blocks_df.where(col("_rows") == n).drop("_rows")


def _to_decimal(value: Column) -> Column:
    """Cast a long to decimal, since summing a few million epoch-millisecond values would overflow a long."""
    return value.cast("decimal(28,0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
