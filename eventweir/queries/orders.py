"""Order queries: payment timeouts, click attribution, purchase funnel and settlement audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.analytics.orders import (
    classify_payment_outcomes,
    compute_purchase_funnel,
    audit_settlements,
    attribute_orders_to_urls,
)
from eventweir.jobs import orders
from eventweir.queries.fragments import CLICKS, ORDERS, with_event_time, with_windows
from eventweir.sinks.tables import read_revised
from eventweir.sources.feeds import (
    APP_PAYMENTS,
    ORDER_EVENTS,
    PAGE_VIEWS,
    PROVIDER_PAYMENTS,
)
from eventweir.streaming.replay import Replay

# Left-join each create event to the first subsequent pay event for the same order.
_CREATES_AND_PAYS = f"""(
    SELECT created.seq AS create_seq, created.order_id, created.user_id, created.ts AS create_ts,
           pay.seq AS pay_seq, pay.ts AS pay_ts, pay.ms - created.ms AS wait_ms
    FROM {ORDERS} created LEFT JOIN (SELECT * FROM {ORDERS} WHERE event_type = 'pay' AND ts IS NOT NULL) pay
      ON pay.order_id = created.order_id AND (pay.ms, pay.seq) > (created.ms, created.seq)
    WHERE created.event_type = 'create' AND created.order_id IS NOT NULL AND created.ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY created.seq ORDER BY pay.ms, pay.seq) = 1)"""

# Flag whether each create event is the first for its order and whether a payment follows within 15 minutes.
_CREATES = f"""(
    SELECT *, order_id IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY ms, seq) = 1 AS is_first,
           EXISTS (FROM {ORDERS} pay WHERE pay.event_type = 'pay' AND pay.order_id = created.order_id
                   AND pay.ms - created.ms BETWEEN 0 AND 899999) AS paid
    FROM {ORDERS} created WHERE event_type = 'create' AND ts IS NOT NULL)"""


def order_timeouts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each historical order as paid within 15 minutes, paid late or unpaid."""
    return classify_payment_outcomes(ORDER_EVENTS.stored_in(spark, data_dir))


ORDER_TIMEOUTS_HISTORY_SQL = f"""
SELECT create_seq, order_id, user_id,
       CASE WHEN wait_ms IS NULL THEN 'unpaid' WHEN wait_ms < 900000 THEN 'paid' ELSE 'paid_late' END AS outcome,
       pay_seq, wait_ms
FROM {_CREATES_AND_PAYS}"""


def stream_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streamed orders as paid within 15 minutes or timed out, and union the job's main and side outputs."""
    with Replay(spark, data_dir, ORDER_EVENTS) as replay:
        paid_path = replay.output
        timed_out_path = replay.folder("timed_out")
        orders.watch_order_timeouts(
            spark, replay.source, paid_path, timed_out_path, replay.run
        )
    return read_revised(spark, paid_path).unionByName(
        read_revised(spark, timed_out_path)
    )


STREAM_ORDER_TIMEOUTS_SQL = f"""
SELECT create_seq, order_id, user_id, create_ts, if(wait_ms < 900000, 'paid', 'timeout') AS outcome,
       if(wait_ms < 900000, pay_seq, NULL) AS pay_seq, if(wait_ms < 900000, pay_ts, NULL) AS pay_ts
FROM {_CREATES_AND_PAYS}"""


def url_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each URL, count the orders with a view in their attribution window, and how many were paid on time."""
    return attribute_orders_to_urls(
        ORDER_EVENTS.stored_in(spark, data_dir), PAGE_VIEWS.stored_in(spark, data_dir)
    )


URL_ORDER_ATTRIBUTION_SQL = f"""
SELECT url, count(DISTINCT order_id) AS order_cnt, count(DISTINCT order_id) FILTER (paid) AS paid_cnt
FROM {_CREATES} placed JOIN {CLICKS} click
  ON click.user_id = placed.user_id AND click.ms - placed.ms BETWEEN -5000 AND 10000
WHERE is_first AND url IS NOT NULL GROUP BY url"""


def hourly_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per hour at each funnel stage: visited, ordered and paid on time."""
    return compute_purchase_funnel(
        PAGE_VIEWS.stored_in(spark, data_dir), ORDER_EVENTS.stored_in(spark, data_dir)
    )


HOURLY_PURCHASE_FUNNEL_SQL = f"""
SELECT visit.window_start, count(DISTINCT visit.user_id) AS visitors, count(DISTINCT placed.user_id) AS ordering_users,
       count(DISTINCT placed.user_id) FILTER (paid) AS paying_users
FROM (SELECT window_start, user_id, min(ms) AS ms FROM {with_windows(CLICKS, 3_600_000)} GROUP BY ALL) visit
LEFT JOIN {with_windows(_CREATES, 3_600_000)} placed
  ON placed.user_id = visit.user_id AND placed.window_start = visit.window_start AND placed.ms >= visit.ms
WHERE visit.user_id IS NOT NULL GROUP BY ALL"""


def order_settlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit orders against both payment feeds, flagging paid orders with no confirmed payment and vice versa."""
    feeds = ORDER_EVENTS, APP_PAYMENTS, PROVIDER_PAYMENTS
    return audit_settlements(*(feed.stored_in(spark, data_dir) for feed in feeds))


ORDER_SETTLEMENT_AUDIT_SQL = f"""
WITH app AS (FROM {with_event_time("app_payments")} WHERE ts IS NOT NULL),
provider AS (FROM {with_event_time("provider_payments")} WHERE ts IS NOT NULL),
known AS (SELECT order_id FROM order_events WHERE ts IS NOT NULL
          UNION SELECT order_id FROM app UNION SELECT order_id FROM provider),
audit AS (
    SELECT known.order_id, placed.ts AS create_ts, coalesce(paid, false) AS paid_in_time,
           (SELECT count(*) FROM app WHERE app.order_id = known.order_id) AS app_rows,
           (SELECT count(*) FROM provider WHERE provider.order_id = known.order_id) AS provider_rows,
           EXISTS (FROM app JOIN provider USING (order_id)
                   WHERE order_id = known.order_id AND abs(app.ms - provider.ms) <= 5000) AS confirmed
    FROM known LEFT JOIN {_CREATES} placed ON placed.order_id = known.order_id AND is_first
    WHERE known.order_id IS NOT NULL)
SELECT *, paid_in_time != confirmed AS needs_review FROM audit"""
