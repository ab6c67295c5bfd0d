"""Jobs that run user-supplied SQL over the click stream, exposed under the name given by ``table``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from eventweir.functions.time import Duration, floor_time
from eventweir.operators.sql import GroupedQuery, as_table
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.sources.landing import FEED_CLOSED_COLUMN
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY
from eventweir.streaming.operators import QueryChangelogOperator
from eventweir.streaming.revising import (
    UnboundedLookbackOperator,
    BoundedLookbackOperator,
    run_unbounded_lookback,
    run_bounded_lookback,
)
from eventweir.streaming.run import StreamRun, make_append_handler
from eventweir.streaming.windows import apply_with_watermark


def run_inserting_sql(
    spark: SparkSession,
    source: str,
    query: str,
    output: str,
    run: StreamRun,
    table: str = "clicks",
) -> None:
    """Run an insert-only query and append its rows to ``output``."""
    as_table(run.events(spark, PAGE_VIEWS, source), table)
    run.append_to(spark.sql(query), output)


def run_updating_sql(
    spark: SparkSession,
    source: str,
    query: str,
    output: str,
    run: StreamRun,
    table: str = "clicks",
) -> None:
    """Run an aggregation in update mode, appending changed groups; ``read_latest`` returns their current values."""
    as_table(run.events(spark, PAGE_VIEWS, source), table)
    run.each_batch(
        spark.sql(query), make_append_handler(output), mode="update", cache=False
    )


def run_closing_sql(
    spark: SparkSession,
    source: str,
    query: str,
    output: str,
    size: Duration,
    run: StreamRun,
    table: str = "clicks",
    delay: Duration = 0,
) -> None:
    """Append each window's query result once, when it closes, then evict its state. Late clicks are dropped.

    The query must group by windows on ``ts`` that repeat every ``size``. It runs on shifted timestamps, so it must
    not compare them with fixed dates.
    """
    clicks_df = run.feed(spark, PAGE_VIEWS, source)
    run.append_to(
        apply_with_watermark(
            lambda df: _run_query(df, table, query), clicks_df, size, delay
        ),
        output,
    )


def run_revising_sql(
    spark: SparkSession,
    source: str,
    query: str,
    output: str,
    size: Duration,
    run: StreamRun,
    table: str = "clicks",
    key: str | None = None,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Append each window's query result when it closes, and emit corrections for late clicks; see ``read_revised``.

    The query must return ``window_end`` for windows on ``ts`` no longer than ``size``. Set ``key`` to one of its
    grouping columns to recompute only the keys affected by late clicks.
    """
    operator = BoundedLookbackOperator.windows(
        lambda df: _run_query(df.drop("feed"), table, query), size, [key] if key else []
    )
    run_bounded_lookback(
        {"clicks": run.feed(spark, PAGE_VIEWS, source)},
        operator,
        make_append_handler(output),
        delay,
        run,
    )


def run_changelog_sql(
    spark: SparkSession,
    source: str,
    query: str,
    key: str,
    value: str,
    output: str,
    run: StreamRun,
    table: str = "clicks",
    load: Duration = "1 hour",
    may_begin: str | None = None,
) -> None:
    """Emit a user-defined aggregate's changelog (inserts, retractions, updates) after each arrival-time interval.

    The query has the form ``SELECT key, f(position, value) FROM table GROUP BY key``; see
    ``operators.sql.GroupedQuery``. Each change's ``ts`` is the start of its load interval.

    If any contiguous sequence of values can be replaced by its aggregate whenever its first value satisfies a SQL
    condition, pass that condition as ``may_begin``. Hot keys are then partially aggregated in chunks, which uses far
    less memory.
    """
    load_start = floor_time("arrived_at", load).alias("ts")
    clicks_df = run.feed(spark, PAGE_VIEWS, source).select(
        "seq", key, value, load_start, FEED_CLOSED_COLUMN
    )
    changelog_operator = QueryChangelogOperator(
        GroupedQuery(query, table, key, value), expr(may_begin) if may_begin else None
    )
    lookback_operator = UnboundedLookbackOperator(changelog_operator, due=col("ts"))
    run_unbounded_lookback(
        {"clicks": clicks_df}, lookback_operator, make_append_handler(output), 0, run
    )


def _run_query(clicks_df: DataFrame, table: str, query: str) -> DataFrame:
    as_table(clicks_df, table, event_time="ts")
    return clicks_df.sparkSession.sql(query)
