"""Streaming detection of order payment timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from eventweir.analytics.orders import PAYMENT_TIMEOUT, is_create, is_pay
from eventweir.functions.time import Duration, millis, shift_time
from eventweir.operators.patterns import followed_by
from eventweir.sinks.tables import append_batch
from eventweir.sources.feeds import ORDER_EVENTS
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY
from eventweir.streaming.revising import BoundedLookbackOperator, run_bounded_lookback
from eventweir.streaming.run import StreamRun, cached


def watch_order_timeouts(
    spark: SparkSession,
    source: str,
    paid: str,
    timed_out: str,
    run: StreamRun,
    limit: Duration = PAYMENT_TIMEOUT,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Append each created order to the ``paid`` table if it is paid within ``limit``, otherwise to ``timed_out``.

    An on-time payment whose event arrives later than ``delay`` retracts the timeout. Read both tables with
    ``read_revised``.
    """

    def filter_order_events(events_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            events_df.where(is_create() | is_pay())
            .dropna(subset="order_id")
            .drop("feed")
        )

    def classify_orders(events_df: DataFrame) -> DataFrame:
        return followed_by(
            events_df, ["order_id"], is_create(), is_pay(), limit
        ).selectExpr(
            "first.seq AS create_seq",
            "order_id",
            "first.user_id",
            "first.ts AS create_ts",
            "if(in_time, 'paid', 'timeout') AS outcome",
            "if(in_time, then.seq, NULL) AS pay_seq",
            "if(in_time, then.ts, NULL) AS pay_ts",
        )

    def write_batch(orders_df: DataFrame, batch_id: int) -> None:
        with cached(orders_df):
            append_batch(orders_df.where("outcome = 'paid'"), paid, batch_id)
            append_batch(orders_df.where("outcome = 'timeout'"), timed_out, batch_id)

    emit_time = coalesce("pay_ts", shift_time("create_ts", millis(limit) - 1))
    feeds = {"orders": run.feed(spark, ORDER_EVENTS, source)}
    run_bounded_lookback(
        feeds,
        BoundedLookbackOperator(classify_orders, emit_time, limit, ["order_id"]),
        write_batch,
        delay,
        run,
        filter_order_events,
    )
