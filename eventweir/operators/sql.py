"""Register temporary views and user-defined functions for use in ``spark.sql``.

Scalar and table functions defined here have SQL bodies, so the optimizer can inline them. For Python functions, use
Spark's own ``spark.udf.register`` and ``spark.udtf.register``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, isnull, lit, struct

from eventweir.functions.time import Duration, format_interval
from eventweir.plans.skew import estimate_rows, estimate_task_count
from eventweir.plans.timeline import HOT_KEY, SLICE, Timeline

# Maximum rows per slice of a load. Much lower than for a table, since every later load re-aggregates these rows.
register_view = 10_000


def as_table(
    df: DataFrame,
    name: str,
    columns: Mapping[str, str] | None = None,
    event_time: str | None = None,
    watermark_delay: Duration | None = None,
) -> None:
    """Register a batch or streaming DataFrame as the temporary view ``name``.

    ``columns`` maps the view's column names to SQL expressions over ``df``. ``event_time`` names the view's
    event-time column; rows where it is null are dropped. ``watermark_delay`` sets a watermark on that column,
    so that a streaming query evicts the state of older windows.
    """
    if columns:
        df = df.select(
            *(expr(expression).alias(column) for column, expression in columns.items())
        )
    if event_time:
        df = df.dropna(subset=event_time)
        if watermark_delay is not None:
            df = df.withWatermark(event_time, format_interval(watermark_delay))
    df.createOrReplaceTempView(name)


def register_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    """Register a temporary SQL function for the current session.

    ``signature`` has the form ``"shout(text STRING)"``. For a scalar function, ``return_type`` is a data type and
    ``body`` an expression; for a table function, they are ``"TABLE (...)"`` and a query.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )


def register_aggregate(
    spark: SparkSession,
    name: str,
    return_type: str,
    agg_func: Callable[[pa.Array], Any],
) -> None:
    """Register the UDAF ``name(order, value)``, which applies ``agg_func`` to a group's values sorted by ``order``."""

    def aggregate(order: pa.Array, values: pa.Array) -> Any:
        return agg_func(values.take(pc.array_sort_indices(order)))

    spark.udf.register(name, arrow_udf(aggregate, return_type))


@dataclass(frozen=True)
class GroupedQuery:
    """A SQL query whose ``text`` has the form ``SELECT key, f(position, value) FROM table GROUP BY key``.

    ``key`` and ``value`` name input columns. Replacing a prefix of the values with its partial aggregate must not
    change the result. This allows the query to resume from an earlier result and to run in slices.
    """

    text: str
    table: str
    key: str
    value: str

    def over(
        self,
        df: DataFrame,
        group_key: Column,
        position: Column,
        num_tasks: int | None = None,
    ) -> DataFrame:
        """Run the query grouped by the expression ``group_key``, returning the ``key`` and ``value`` columns.

        By default, ``num_tasks`` is estimated from the size of ``df``.
        """
        spark = df.sparkSession
        view_df = df.select(
            group_key.alias(self.key), position.alias("position"), self.value
        )
        as_table(
            view_df.repartition(
                num_tasks or estimate_task_count(spark, estimate_rows(df)), self.key
            ),
            self.table,
        )
        return spark.sql(self.text).toDF(self.key, self.value)

    def condensed(self, loads_df: DataFrame, may_begin: Column) -> DataFrame:
        """Pre-aggregate ``loads_df`` to one row per slice wherever a key has many rows with the same ``ts``.

        Row order is defined by ``ts``, ``SLICE`` and ``seq``. A load's first slice is not aggregated, since its
        first row might not satisfy ``may_begin``.
        """
        group_cols = [self.key, "ts"]
        timeline = Timeline.of(
            loads_df,
            group_cols,
            ["seq"],
            cut_before=may_begin,
            max_slice_rows=register_view,
        )
        if not timeline.is_sliced:
            return timeline.frame
        is_later_slice = col(HOT_KEY).isNotNull() & (col(SLICE) > col(HOT_KEY))
        partials_df = self.over(
            timeline.frame.where(is_later_slice), struct(*group_cols, SLICE), col("seq")
        )
        unaggregated_df = timeline.frame.where(~is_later_slice).select(
            *group_cols, SLICE, "seq", self.value
        )
        return unaggregated_df.union(
            partials_df.select(f"{self.key}.*", lit(0), self.value)
        )

    def in_arrival_order(self, df: DataFrame, may_begin: Column) -> DataFrame:
        """Run the query on a batch DataFrame in ``seq`` order, pre-aggregating hot keys by slice.

        Slices start only at rows that satisfy ``may_begin``, from which a partial aggregate can replace its values.
        """
        key, seq = col(self.key), col("seq")
        timeline = Timeline.of(df, [self.key], ["seq"], cut_before=may_begin)
        if not timeline.is_sliced:
            return self.over(df, key, seq)
        partials_df = self.over(
            timeline.hot_rows, struct(key, col(SLICE).alias("seq")), seq
        )
        unaggregated_df = timeline.frame.where(isnull(HOT_KEY)).select(
            key, seq, self.value
        )
        return self.over(
            unaggregated_df.union(partials_df.select(f"{self.key}.*", self.value)),
            key,
            seq,
        )
