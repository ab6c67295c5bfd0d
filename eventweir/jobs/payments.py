"""Jobs that reconcile app payments with notifications from external payment providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.analytics.orders import PAYMENT_TOLERANCE
from eventweir.functions.time import Duration
from eventweir.operators.reconcile import MATCHED, reconcile
from eventweir.operators.routing import union_feeds
from eventweir.sinks.tables import REVISION, append_batch, replace_table
from eventweir.sources.feeds import APP_PAYMENTS, PROVIDER_PAYMENTS
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY
from eventweir.streaming.operators import ReconciliationOperator
from eventweir.streaming.revising import (
    UnboundedLookbackOperator,
    run_unbounded_lookback,
)
from eventweir.streaming.run import StreamRun, make_append_handler

_FEEDS = ("app", "provider")
_IS_USABLE = "order_id IS NOT NULL AND ts IS NOT NULL"


def watch_payments(
    spark: SparkSession,
    app: str,
    provider: str,
    output: str,
    set_aside: str,
    run: StreamRun,
    tolerance: Duration = PAYMENT_TOLERANCE,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Reconcile app and provider payment streams one-to-one, flagging records with no match within ``tolerance``.

    Rows that arrive later than ``delay`` trigger corrections; ``read_revised`` returns the current outcomes.
    """

    def validate_payments(payments_df: DataFrame, batch_id: int) -> DataFrame:
        append_batch(payments_df.where(f"NOT ({_IS_USABLE})"), set_aside, batch_id)
        return payments_df.where(_IS_USABLE).select("feed", "seq", "order_id", "ts")

    def flatten_results(results_df: DataFrame) -> DataFrame:
        feed_exprs = (
            f"{feed}.{field} AS {feed}_{field}"
            for feed in _FEEDS
            for field in ("seq", "ts")
        )
        return results_df.selectExpr("order_id", "outcome", *feed_exprs, REVISION)

    feeds = {
        "app": run.feed(spark, APP_PAYMENTS, app),
        "provider": run.feed(spark, PROVIDER_PAYMENTS, provider),
    }
    operator = ReconciliationOperator(["order_id"], _FEEDS, tolerance)
    run_unbounded_lookback(
        feeds,
        UnboundedLookbackOperator(operator, operator.due, tolerance),
        make_append_handler(output, flatten_results),
        delay,
        run,
        validate_payments,
    )


def reconcile_payments(
    spark: SparkSession,
    app: str,
    provider: str,
    output: str,
    unmatched: str,
    set_aside: str,
    tolerance: Duration = PAYMENT_TOLERANCE,
) -> DataFrame:
    """Reconcile stored payments one-to-one for financial close, replacing all three output tables."""
    payments_df = union_feeds(
        {
            "app": APP_PAYMENTS.read(spark, app),
            "provider": PROVIDER_PAYMENTS.read(spark, provider),
        }
    )
    replace_table(payments_df.where(f"NOT ({_IS_USABLE})"), set_aside)
    results_df = reconcile(
        payments_df.where(_IS_USABLE).drop("channel"), ["order_id"], _FEEDS, tolerance
    ).selectExpr(
        "order_id",
        "outcome",
        "app.seq AS app_seq",
        "provider.seq AS provider_seq",
        "provider.status",
        "unix_millis(provider.ts) - unix_millis(app.ts) AS gap_ms",
    )
    output_df = replace_table(results_df, output)
    replace_table(output_df.where(col("outcome") != MATCHED), unmatched)
    return output_df
