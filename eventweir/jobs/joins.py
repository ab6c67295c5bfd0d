"""Stream-stream joins. Event-time joins write revision tables, which are read with ``read_revised``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from eventweir.analytics.navigation import join_actions_with_clicks
from eventweir.analytics.orders import (
    CLICKS_FROM,
    CLICKS_UNTIL,
    is_create,
    cogroup_orders_with_clicks,
)
from eventweir.functions.time import Duration, millis
from eventweir.operators.joins import history_join, interval_join
from eventweir.sources.feeds import (
    APP_PAYMENTS,
    ORDER_EVENTS,
    PAGE_VIEWS,
    PROVIDER_PAYMENTS,
    USER_ACTIONS,
    Feed,
)
from eventweir.sources.landing import drop_incomplete_events
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY
from eventweir.streaming.revising import BoundedLookbackOperator, run_bounded_lookback
from eventweir.streaming.run import StreamRun, make_append_handler


def join_orders_to_clicks(
    spark: SparkSession,
    orders: str,
    clicks: str,
    output: str,
    run: StreamRun,
    lower: Duration = CLICKS_FROM,
    upper: Duration = CLICKS_UNTIL,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Interval-join created orders to clicks by user, emitting each pair once the watermark passes both events."""

    def join_events(df: DataFrame) -> DataFrame:
        orders_df, clicks_df = _split_by_feed(df)
        return interval_join(
            orders_df.where(is_create()), clicks_df, ["user_id"], lower, upper
        ).selectExpr(
            "user_id",
            "left.seq AS order_seq",
            "left.order_id",
            "left.ts AS order_ts",
            "right.seq AS click_seq",
            "right.url",
            "right.ts AS click_ts",
        )

    lookback_ms = max(abs(millis(lower)), abs(millis(upper))) + 1
    operator = BoundedLookbackOperator(
        join_events, greatest("order_ts", "click_ts"), lookback_ms, ["user_id"]
    )
    run_bounded_lookback(
        _feeds(spark, ORDER_EVENTS, orders, clicks, run),
        operator,
        make_append_handler(output),
        delay,
        run,
    )


def join_payment_histories(
    spark: SparkSession,
    app: str,
    provider: str,
    output: str,
    run: StreamRun,
    spread: int = 4,
) -> None:
    """Join the app and provider payment streams on ``order_id`` with no time bound.

    Each order's pairs are distributed across ``spread ** 2`` groups. The first run's ``spread`` is stored with the
    checkpoint and reused on restart.
    """
    streams = run.events(spark, APP_PAYMENTS, app), run.events(
        spark, PROVIDER_PAYMENTS, provider
    )
    joined_df = history_join(
        *streams, ["order_id"], run.remembered(spark, "spread", lambda: spread)
    ).selectExpr(
        "order_id",
        "left.seq AS app_seq",
        "left.channel AS app_channel",
        "left.ts AS app_ts",
        "right.seq AS provider_seq",
        "right.channel AS provider_channel",
        "right.status",
        "right.ts AS provider_ts",
    )
    run.append_to(joined_df, output)


def join_actions_to_clicks(
    spark: SparkSession,
    actions: str,
    clicks: str,
    output: str,
    run: StreamRun,
    size: Duration = "5 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Join the action and click streams by user and window, emitting results when the window closes."""
    operator = BoundedLookbackOperator.windows(
        lambda df: join_actions_with_clicks(*_split_by_feed(df), size),
        size,
        ["user_id"],
    )
    run_bounded_lookback(
        _feeds(spark, USER_ACTIONS, actions, clicks, run),
        operator,
        make_append_handler(output),
        delay,
        run,
    )


def cogroup_orders_and_clicks(
    spark: SparkSession,
    orders: str,
    clicks: str,
    output: str,
    run: StreamRun,
    size: Duration = "5 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Cogroup the order and click streams by user and window, emitting results when the window closes."""
    operator = BoundedLookbackOperator.windows(
        lambda df: cogroup_orders_with_clicks(*_split_by_feed(df), size),
        size,
        ["user_id"],
    )
    run_bounded_lookback(
        _feeds(spark, ORDER_EVENTS, orders, clicks, run),
        operator,
        make_append_handler(output),
        delay,
        run,
    )


def _feeds(
    spark: SparkSession, feed: Feed, events_path: str, clicks_path: str, run: StreamRun
) -> dict[str, DataFrame]:
    streams = {
        "events": run.feed(spark, feed, events_path),
        "clicks": run.feed(spark, PAGE_VIEWS, clicks_path),
    }
    return {
        name: drop_incomplete_events(stream.drop("arrived_at"), "user_id")
        for name, stream in streams.items()
    }


def _split_by_feed(df: DataFrame) -> list[DataFrame]:
    return [df.where(col("feed") == name).drop("feed") for name in ("events", "clicks")]
