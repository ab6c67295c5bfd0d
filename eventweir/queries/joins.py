"""Queries that join or cogroup two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.analytics.navigation import join_actions_with_clicks
from eventweir.analytics.orders import cogroup_orders_with_clicks
from eventweir.jobs import joins
from eventweir.queries.fragments import CLICKS, ORDERS, with_event_time, with_windows
from eventweir.sinks.tables import read_revised, read_table
from eventweir.sources.feeds import (
    APP_PAYMENTS,
    ORDER_EVENTS,
    PAGE_VIEWS,
    PROVIDER_PAYMENTS,
    USER_ACTIONS,
)
from eventweir.streaming.replay import Replay


def stream_order_click_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join each streamed order with its user's clicks from 5 seconds before to 10 seconds after it."""
    with Replay(spark, data_dir, ORDER_EVENTS, PAGE_VIEWS) as replay:
        joins.join_orders_to_clicks(spark, *replay.sources, replay.output, replay.run)
    return read_revised(spark, replay.output)


STREAM_ORDER_CLICK_JOIN_SQL = f"""
SELECT placed.user_id, placed.seq AS order_seq, order_id, placed.ts AS order_ts,
       click.seq AS click_seq, url, click.ts AS click_ts
FROM {ORDERS} placed JOIN {CLICKS} click
  ON click.user_id = placed.user_id AND click.ms - placed.ms BETWEEN -5000 AND 10000
WHERE event_type = 'create'"""


def action_click_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actions with clicks on user and 5-second tumbling window."""
    actions = USER_ACTIONS.stored_in(spark, data_dir)
    clicks = PAGE_VIEWS.stored_in(spark, data_dir)
    return join_actions_with_clicks(actions, clicks, "5 seconds")


def stream_action_click_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the action and click streams on user and 5-second tumbling window."""
    with Replay(spark, data_dir, USER_ACTIONS, PAGE_VIEWS) as replay:
        joins.join_actions_to_clicks(spark, *replay.sources, replay.output, replay.run)
    return read_revised(spark, replay.output)


ACTION_CLICK_WINDOW_JOIN_SQL = f"""
SELECT user_id, window_start, window_end, step.seq AS action_seq, action, click.seq AS click_seq, url
FROM {with_windows(with_event_time("user_actions"), 5_000)} step
JOIN {with_windows(CLICKS, 5_000)} click USING (user_id, window_start, window_end)"""
STREAM_ACTION_CLICK_WINDOW_JOIN_SQL = ACTION_CLICK_WINDOW_JOIN_SQL


def order_click_window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup order events and clicks by user and 5-second window, including groups where one side is empty."""
    inputs = (
        feed.stored_in(spark, data_dir).dropna(subset="user_id")
        for feed in (ORDER_EVENTS, PAGE_VIEWS)
    )
    return cogroup_orders_with_clicks(*inputs, "5 seconds")


def stream_order_click_window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the order event and click streams by user and 5-second window."""
    with Replay(spark, data_dir, ORDER_EVENTS, PAGE_VIEWS) as replay:
        joins.cogroup_orders_and_clicks(
            spark, *replay.sources, replay.output, replay.run
        )
    return read_revised(spark, replay.output)


ORDER_CLICK_WINDOW_COGROUP_SQL = f"""
SELECT user_id, window_start, window_end, coalesce(list(seq ORDER BY seq) FILTER (is_order), []) AS order_seqs,
       coalesce(list(seq ORDER BY seq) FILTER (NOT is_order), []) AS click_seqs
FROM (SELECT true AS is_order, * FROM {with_windows(ORDERS, 5_000)}
      UNION ALL BY NAME SELECT false AS is_order, * FROM {with_windows(CLICKS, 5_000)})
WHERE user_id IS NOT NULL GROUP BY user_id, window_start, window_end"""
STREAM_ORDER_CLICK_WINDOW_COGROUP_SQL = ORDER_CLICK_WINDOW_COGROUP_SQL


def stream_payment_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed app payment with every provider notification for the same order."""
    with Replay(spark, data_dir, APP_PAYMENTS, PROVIDER_PAYMENTS) as replay:
        joins.join_payment_histories(spark, *replay.sources, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_PAYMENT_HISTORY_JOIN_SQL = f"""
SELECT order_id, app.seq AS app_seq, app.channel AS app_channel, app.ts AS app_ts,
       provider.seq AS provider_seq, provider.channel AS provider_channel, status, provider.ts AS provider_ts
FROM {with_event_time("app_payments")} app JOIN {with_event_time("provider_payments")} provider USING (order_id)"""
