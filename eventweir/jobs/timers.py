"""Click follow-ups and reports triggered by event-time or processing-time timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventweir.functions.time import Duration, shift_time
from eventweir.operators.timers import ARRIVAL, FOLLOW_UP, follow_ups
from eventweir.sinks.tables import RESULT, REVISION, append_batch
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.sources.landing import drop_incomplete_events
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY
from eventweir.streaming.operators import PeriodicCountOperator
from eventweir.streaming.revising import (
    UnboundedLookbackOperator,
    BoundedLookbackOperator,
    run_unbounded_lookback,
    run_bounded_lookback,
)
from eventweir.streaming.run import StreamRun, make_append_handler
from eventweir.streaming.wall_clock import stream_count_reports, stream_follow_ups


def follow_up_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    after: Duration = "10 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Emit an arrival record for each click, and a follow-up once the watermark reaches its timestamp plus ``after``.

    A click that arrives after that point gets its follow-up immediately, marked as a correction. Nothing is retracted.
    """

    def build_records(clicks_df: DataFrame, kind: str) -> DataFrame:
        return (
            follow_ups(clicks_df, [], after)
            .where(col("kind") == kind)
            .withColumnRenamed("ts", "event_time")
        )

    def write_arrivals(clicks_df: DataFrame, batch_id: int) -> DataFrame:
        append_batch(
            build_records(clicks_df, ARRIVAL).withColumn(REVISION, lit(RESULT)),
            output,
            f"{batch_id}-arrivals",
        )
        return clicks_df.select("seq", "ts")

    operator = BoundedLookbackOperator(
        lambda df: build_records(df, FOLLOW_UP),
        shift_time("event_time", -1),
        after,
        ["ts"],
    )
    feeds = {"clicks": run.feed(spark, PAGE_VIEWS, source, "seq", "ts")}
    run_bounded_lookback(
        feeds, operator, make_append_handler(output), delay, run, write_arrivals
    )


def follow_up_clicks_by_wall_clock(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    after: Duration = "10 seconds",
) -> None:
    """Emit a record as each click is processed, and a follow-up on a processing-time timer even if the feed is idle."""
    stream_follow_ups(run.events(spark, PAGE_VIEWS, source), after, output, run)


def report_user_views(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    period: Duration = "10 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Report each user's total page views one ``period`` of event time after their activity resumes.

    A click that arrives later than ``delay`` corrects the user's subsequent reports; ``read_revised`` returns the
    current reports.
    """
    clicks_df = drop_incomplete_events(
        run.feed(spark, PAGE_VIEWS, source, "seq", "user_id", "ts"), "user_id", "ts"
    )
    operator = UnboundedLookbackOperator(
        PeriodicCountOperator(["user_id"], period), col("report_ts"), period
    )
    run_unbounded_lookback(
        {"clicks": clicks_df}, operator, make_append_handler(output), delay, run
    )


def report_user_views_by_wall_clock(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    period: Duration = "10 seconds",
) -> None:
    """Report each user's total page views one ``period`` of processing time after their activity resumes."""
    clicks_df = run.events(spark, PAGE_VIEWS, source).dropna(subset="user_id")
    stream_count_reports(clicks_df, ["user_id"], period, output, run)
