"""Queries that split a feed across outputs and read them back, or union multiple feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.text import format_labelled
from eventweir.jobs import routing
from eventweir.operators.routing import union_feeds
from eventweir.queries.fragments import CLICKS, with_event_time
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import (
    APP_PAYMENTS,
    PAGE_VIEWS,
    PRICE_OFFERS,
    PROVIDER_PAYMENTS,
)
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay

# "guest" is the shared account and "probe" is the site monitor.
_WATCHED_USER_FILTERS = {"guest": "user_id = 'guest'", "probe": "user_id = 'probe'"}


def split_clicks_by_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clicks into one ``branch`` per watched user and one for all others. Null user IDs match no branch."""
    output_path = f"{create_work_folder(spark, 'split')}/branches"
    conditions = {**_WATCHED_USER_FILTERS, "other": "user_id NOT IN ('guest', 'probe')"}
    branches = routing.split_clicks(
        spark, PAGE_VIEWS.path_in(data_dir), output_path, conditions
    )
    return branches.select("branch", "seq", "user_id", "url", "ts")


SPLIT_CLICKS_BY_FILTERS_SQL = f"""
SELECT if(user_id IN ('guest', 'probe'), user_id, 'other') AS branch, seq, user_id, url, ts
FROM {CLICKS} WHERE user_id IS NOT NULL"""


def stream_route_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed click to exactly one ``route``: a watched user's side output or the main output."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        routing.route_clicks(
            spark,
            replay.source,
            replay.output,
            _WATCHED_USER_FILTERS,
            replay.run,
            main="other",
        )
    routed_clicks = union_feeds(
        {
            route: read_table(spark, f"{replay.output}/{route}")
            for route in [*_WATCHED_USER_FILTERS, "other"]
        }
    )
    return routed_clicks.withColumnRenamed("feed", "route").drop("arrived_at")


STREAM_ROUTE_CLICKS_SQL = f"""
SELECT if(user_id IN ('guest', 'probe'), user_id, 'other') AS route, seq, user_id, url, ts FROM {CLICKS}"""


def rebalance_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute clicks evenly across eight outputs and return each click with its assigned ``slot``."""
    output_path = f"{create_work_folder(spark, 'rebalance')}/slots"
    return routing.rebalance_clicks(
        spark, PAGE_VIEWS.path_in(data_dir), output_path, slots=8
    ).drop("arrived_at")


def shard_offers_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with its assigned ``shard``: 1 for an odd price, otherwise 0."""
    output_path = f"{create_work_folder(spark, 'shard')}/shards"
    return routing.shard_offers(
        spark, PRICE_OFFERS.path_in(data_dir), output_path, rule="price_cents", shards=2
    )


SHARD_OFFERS_BY_PARITY_SQL = """
SELECT seq, sku, price_cents, seller, coalesce(price_cents & 1, 0) AS shard FROM price_offers"""


def merge_payment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both payment feeds, labelling each record with its source."""
    feeds = {
        "app": APP_PAYMENTS.stored_in(spark, data_dir),
        "provider": PROVIDER_PAYMENTS.stored_in(spark, data_dir),
    }
    label = format_labelled(col("feed"), col("order_id")).alias("label")
    return union_feeds(feeds).select(
        "feed", "seq", "order_id", "channel", "status", "ts", label
    )


MERGE_PAYMENT_FEEDS_SQL = f"""
SELECT feed, seq, order_id, channel, status, ts, feed || ': ' || coalesce(order_id, 'null') AS label
FROM (SELECT 'app' AS feed, * FROM {with_event_time("app_payments")}
      UNION ALL BY NAME SELECT 'provider' AS feed, * FROM {with_event_time("provider_payments")})"""
