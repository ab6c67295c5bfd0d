"""Queries that reconcile app payments against provider notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs import payments
from eventweir.queries.fragments import with_event_time
from eventweir.sinks.tables import read_revised
from eventweir.sources.feeds import APP_PAYMENTS, PROVIDER_PAYMENTS
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay

# Greedily match each order's rows in event-time order: a pending row pairs with the next row if it comes
# from the other feed within 5 seconds, and matching resumes after the pair.
_OUTCOMES = f"""
WITH RECURSIVE payments AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS number,
           if(lead(feed) OVER in_order != feed AND lead(ms) OVER in_order - ms <= 5000,
              lead(seq) OVER in_order, NULL) AS partner_seq
    FROM (SELECT 'app' AS feed, seq, order_id, ms FROM {with_event_time("app_payments")}
          UNION ALL SELECT 'provider', seq, order_id, ms FROM {with_event_time("provider_payments")})
    WHERE order_id IS NOT NULL AND ms IS NOT NULL WINDOW in_order AS (PARTITION BY order_id ORDER BY ms, feed, seq)),
waiting AS (
    SELECT * FROM payments WHERE number = 1
    UNION ALL SELECT payments.* FROM waiting JOIN payments ON payments.order_id = waiting.order_id
      AND payments.number = waiting.number + if(waiting.partner_seq IS NULL, 1, 2)),
outcomes AS (
    SELECT waiting.order_id, if(partner_seq IS NULL, feed || '_only', 'matched') AS outcome,
           app.seq AS app_seq, app.ts AS app_ts, provider.seq AS provider_seq, provider.ts AS provider_ts,
           provider.status, provider.ms - app.ms AS gap_ms
    FROM waiting LEFT JOIN {with_event_time("app_payments")} app ON app.seq = if(feed = 'app', waiting.seq, partner_seq)
    LEFT JOIN {with_event_time("provider_payments")} provider ON provider.seq = if(feed = 'app', partner_seq, waiting.seq))"""


def payment_reconciliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match historical payments one-to-one within 5 seconds, returning both matched and unmatched records."""
    work_dir = create_work_folder(spark, "reconciliation")
    source_paths = APP_PAYMENTS.path_in(data_dir), PROVIDER_PAYMENTS.path_in(data_dir)
    return payments.reconcile_payments(
        spark,
        *source_paths,
        f"{work_dir}/books",
        f"{work_dir}/unmatched",
        f"{work_dir}/set_aside",
    )


PAYMENT_RECONCILIATION_HISTORY_SQL = f"""
{_OUTCOMES} SELECT order_id, outcome, app_seq, provider_seq, status, gap_ms FROM outcomes"""


def stream_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed payments one-to-one within 5 seconds, returning both matched and unmatched records."""
    with Replay(spark, data_dir, APP_PAYMENTS, PROVIDER_PAYMENTS) as replay:
        payments.watch_payments(
            spark,
            *replay.sources,
            replay.output,
            replay.folder("set_aside"),
            replay.run,
        )
    return read_revised(spark, replay.output)


STREAM_PAYMENT_RECONCILIATION_SQL = f"""
{_OUTCOMES} SELECT order_id, outcome, app_seq, app_ts, provider_seq, provider_ts FROM outcomes"""
