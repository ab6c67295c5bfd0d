"""Streaming login alerts. Event-time jobs write revision tables, which are read with ``read_revised``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from eventweir.analytics.logins import CONSECUTIVE_FAILURE_THRESHOLD, is_failure
from eventweir.functions.time import Duration
from eventweir.operators.machines import StateMachineSet
from eventweir.operators.patterns import PatternStep
from eventweir.sinks.tables import REVISION
from eventweir.sources.feeds import LOGIN_EVENTS, LOGIN_TRANSITIONS
from eventweir.sources.landing import drop_incomplete_events
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY
from eventweir.streaming.keyed import run_in_arrival_order
from eventweir.streaming.operators import StateMachineOperator, PatternMatchOperator
from eventweir.streaming.revising import (
    UnboundedLookbackOperator,
    run_unbounded_lookback,
)
from eventweir.streaming.run import BatchHandler, StreamRun, make_append_handler


def watch_login_failures(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Alert when a user has three consecutive failed logins in event-time order."""

    def format_alerts(matches_df: DataFrame) -> DataFrame:
        ts_exprs = (
            f"failures[{index}].ts AS {name}_ts"
            for index, name in enumerate(["first", "second", "third"])
        )
        return matches_df.selectExpr("user_id", *ts_exprs, "seq AS third_seq", REVISION)

    _watch_pattern(
        spark,
        source,
        {"failures": PatternStep(is_failure(), 3)},
        make_append_handler(output, format_alerts),
        delay,
        run,
    )


def watch_login_pattern(
    spark: SparkSession,
    source: str,
    output: str,
    steps: Mapping[str, Sequence],
    run: StreamRun,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Match a pattern of consecutive logins per user in event-time order, emitting each step's events as an array.

    ``steps`` maps each step name, in order, to a SQL condition and a repeat count. Matches invalidated by late
    events are retracted.
    """
    pattern = {
        name: PatternStep(expr(condition), repeats)
        for name, (condition, repeats) in steps.items()
    }
    _watch_pattern(spark, source, pattern, make_append_handler(output), delay, run)


def watch_login_states(
    spark: SparkSession,
    source: str,
    output: str,
    late: str,
    run: StreamRun,
    failures: int = CONSECUTIVE_FAILURE_THRESHOLD,
) -> None:
    """Alert immediately on each failed login once a user reaches ``failures`` consecutive failures in arrival order.

    Logins that arrive out of ``seq`` order are written to ``late``.
    """
    # Use a constant timestamp so that events are ordered by ``seq`` alone.
    logins_df = (
        _read_login_stream(spark, source, run).drop("ip").withColumn("ts", lit(0))
    )
    operator = PatternMatchOperator(
        ["user_id"], {"failures": PatternStep(is_failure(), failures)}
    )
    run_in_arrival_order(
        logins_df,
        operator,
        make_append_handler(output, lambda df: df.select("seq", "user_id")),
        late,
        run,
    )


def watch_login_machines(
    spark: SparkSession,
    source: str,
    transitions: str,
    output: str,
    late: str,
    run: StreamRun,
) -> None:
    """Run the state machines defined in the ``transitions`` table over each user's logins, alerting immediately.

    The table must not change between runs that share a checkpoint. Logins that arrive out of ``seq`` order are
    written to ``late``.
    """
    machines = StateMachineSet.from_table(LOGIN_TRANSITIONS.read(spark, transitions))
    logins_df = _read_login_stream(spark, source, run).drop("ip", "ts")
    operator = StateMachineOperator(machines, ["user_id"], "event_type")
    run_in_arrival_order(
        logins_df, operator, make_append_handler(output, machines.alerts_in), late, run
    )


def _read_login_stream(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    return drop_incomplete_events(run.feed(spark, LOGIN_EVENTS, source), "user_id")


def _watch_pattern(
    spark: SparkSession,
    source: str,
    steps: Mapping[str, PatternStep],
    write_batch: BatchHandler,
    delay: Duration,
    run: StreamRun,
) -> None:
    operator = UnboundedLookbackOperator(
        PatternMatchOperator(["user_id"], steps), due=col("ts")
    )
    feeds = {"logins": _read_login_stream(spark, source, run)}
    run_unbounded_lookback(
        feeds, operator, write_batch, delay, run, lambda df, _: df.drop("feed")
    )
