"""Queries that detect suspicious login activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.analytics.logins import find_failure_rings, find_consecutive_failures
from eventweir.analytics.orders import find_orders_after_alerts
from eventweir.jobs import logins
from eventweir.operators.machines import StateMachineSet
from eventweir.queries.fragments import LOGINS, ORDERS
from eventweir.sinks.tables import read_revised, read_table
from eventweir.sources.feeds import LOGIN_EVENTS, LOGIN_TRANSITIONS, ORDER_EVENTS
from eventweir.streaming.replay import Replay

_CONSECUTIVE_FAILURES = f"""(
    SELECT user_id, seq, ms, list(seq) OVER three AS seqs, list(ms) OVER three AS times
    FROM {LOGINS} WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW three AS (PARTITION BY user_id ORDER BY ts, seq ROWS 2 PRECEDING)
    QUALIFY count(if(event_type = 'fail', 1, NULL)) OVER three = 3)"""


def login_fail_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sequence of three consecutive failed logins per user, with its events as arrays."""
    return find_consecutive_failures(
        LOGIN_EVENTS.stored_in(spark, data_dir)
    ).selectExpr(
        "user_id",
        "element_at(events, -1).seq AS last_seq",
        "events.seq AS fail_seqs",
        "transform(events, event -> unix_millis(event.ts)) AS fail_millis",
    )


LOGIN_FAIL_LISTS_SQL = f"SELECT user_id, seq AS last_seq, seqs AS fail_seqs, times AS fail_millis FROM {_CONSECUTIVE_FAILURES}"


def stream_login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a user in the login stream has three consecutive failures in event-time order."""
    with Replay(spark, data_dir, LOGIN_EVENTS) as replay:
        logins.watch_login_failures(spark, replay.source, replay.output, replay.run)
    return read_revised(spark, replay.output)


STREAM_LOGIN_FAIL_ALERTS_SQL = f"""
SELECT user_id, epoch_ms(times[1]) AS first_ts, epoch_ms(times[2]) AS second_ts, epoch_ms(times[3]) AS third_ts,
       seq AS third_seq
FROM {_CONSECUTIVE_FAILURES}"""


def stream_login_break_in_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful login in the stream that directly follows three failures, with the failures as arrays."""
    pattern = {
        "failures": ("event_type = 'fail'", 3),
        "success": ("event_type = 'success'", 1),
    }
    with Replay(spark, data_dir, LOGIN_EVENTS) as replay:
        logins.watch_login_pattern(
            spark, replay.source, replay.output, pattern, replay.run
        )
    return read_revised(spark, replay.output).selectExpr(
        "user_id",
        "seq AS success_seq",
        "ts AS success_ts",
        "failures.seq AS fail_seqs",
        "transform(failures, event -> unix_millis(event.ts)) AS fail_millis",
    )


STREAM_LOGIN_BREAK_IN_LISTS_SQL = f"""
SELECT user_id, seq AS success_seq, ts AS success_ts,
       list(seq) OVER three_before AS fail_seqs, list(ms) OVER three_before AS fail_millis
FROM {LOGINS} WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW three_before AS (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
QUALIFY event_type = 'success' AND count(if(event_type = 'fail', 1, NULL)) OVER three_before = 3"""


def stream_login_state_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an immediate alert on a user's third and each subsequent consecutive failed login, in arrival order."""
    with Replay(spark, data_dir, LOGIN_EVENTS) as replay:
        logins.watch_login_states(
            spark, replay.source, replay.output, replay.folder("late"), replay.run
        )
    return read_table(spark, replay.output)


STREAM_LOGIN_STATE_MACHINE_SQL = """
SELECT seq, user_id FROM login_events WHERE user_id IS NOT NULL
QUALIFY count(if(event_type = 'fail', 1, NULL)) OVER (PARTITION BY user_id ORDER BY seq ROWS 2 PRECEDING) = 3"""


def transition_table_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state machines defined in the transition table over each user's logins and return their alerts."""
    machines = StateMachineSet.from_table(LOGIN_TRANSITIONS.stored_in(spark, data_dir))
    attempts = LOGIN_EVENTS.stored_in(spark, data_dir).dropna(subset="user_id")
    return machines.alerts(attempts, ["user_id"], "event_type").select(
        "machine", "seq", "user_id", "transition_id"
    )


def stream_transition_table_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state machines defined in the transition table over the login stream, emitting alerts immediately."""
    transitions_path = LOGIN_TRANSITIONS.path_in(data_dir)
    with Replay(spark, data_dir, LOGIN_EVENTS) as replay:
        logins.watch_login_machines(
            spark,
            replay.source,
            transitions_path,
            replay.output,
            replay.folder("late"),
            replay.run,
        )
    return read_table(spark, replay.output).select(
        "machine", "seq", "user_id", "transition_id"
    )


TRANSITION_TABLE_MATCHES_SQL = """
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT * FROM login_transitions
    QUALIFY transition_id = min(transition_id) OVER (PARTITION BY machine, from_state, symbol)),
events AS MATERIALIZED (
    SELECT seq, user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS number
    FROM login_events WHERE user_id IS NOT NULL),
walk(machine, user_id, number, state, seq, alert_id) AS (
    SELECT machine, user_id, 0::BIGINT, 'start', NULL::BIGINT, NULL::BIGINT
    FROM (SELECT DISTINCT machine FROM moves), (SELECT DISTINCT user_id FROM events)
    UNION ALL
    SELECT walk.machine, walk.user_id, events.number,
           if(to_state = 'alert', state, coalesce(to_state, 'start')),
           events.seq, if(to_state = 'alert', transition_id, NULL)
    FROM walk JOIN events ON events.user_id = walk.user_id AND events.number = walk.number + 1
    LEFT JOIN moves ON moves.machine = walk.machine AND from_state = state AND symbol = event_type)
SELECT machine, seq, user_id, alert_id AS transition_id FROM walk WHERE alert_id IS NOT NULL"""
STREAM_TRANSITION_TABLE_MATCHES_SQL = TRANSITION_TABLE_MATCHES_SQL


def orders_after_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed less than 15 minutes after three consecutive failed logins on the same account."""
    failures = find_consecutive_failures(LOGIN_EVENTS.stored_in(spark, data_dir))
    alerts = failures.selectExpr("user_id", "element_at(events, -1) AS last").select(
        "user_id", "last.seq", "last.ts"
    )
    return find_orders_after_alerts(
        ORDER_EVENTS.stored_in(spark, data_dir), alerts, within="15 minutes"
    )


ORDERS_AFTER_LOGIN_ALERTS_SQL = f"""
SELECT orders.seq AS create_seq, order_id, orders.user_id, orders.ts AS create_ts,
       count(*) AS alerts, epoch_ms(max(runs.ms)) AS last_alert_ts
FROM {ORDERS} orders JOIN {_CONSECUTIVE_FAILURES} runs ON runs.user_id = orders.user_id AND orders.ms - runs.ms BETWEEN 0 AND 899999
WHERE event_type = 'create' GROUP BY ALL"""


def login_failure_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account with failed logins to a ring: a connected component of accounts that share addresses."""
    return find_failure_rings(LOGIN_EVENTS.stored_in(spark, data_dir))
