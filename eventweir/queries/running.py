"""Running aggregate queries, updated for each row in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, timestamp_millis, unix_millis

from eventweir.jobs import activity
from eventweir.operators.running import (
    every_nth,
    mean_per_block,
    occurrence_number,
    running_leader,
    running_min,
    running_min_by,
)
from eventweir.queries.fragments import CLICKS
from eventweir.sinks.tables import VersionedTable, read_table
from eventweir.sources.feeds import PAGE_VIEWS, PRICE_OFFERS, USER_ACTIONS
from eventweir.streaming.replay import Replay
from eventweir.streaming.run import StreamRun

# End of the backfill and start of the stream. The two ranges intentionally overlap at the cutover.
_HISTORY_UNTIL = "2024-05-18 00:00:00+00:00"
_LIVE_FROM = "2024-05-17 23:45:00+00:00"


def running_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its user's running page-view count."""
    return occurrence_number(["user_id"]).apply(
        PAGE_VIEWS.stored_in(spark, data_dir).select("seq", "user_id").dropna()
    )


RUNNING_USER_VIEWS_SQL = """
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS cnt
FROM page_views WHERE user_id IS NOT NULL"""


def stream_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each user's running page-view count from a backfill, skipping streamed clicks it already contains."""
    with Replay(
        spark, data_dir, PAGE_VIEWS, where=f"arrived_at >= TIMESTAMP '{_LIVE_FROM}'"
    ) as replay:
        history_path = replay.scratch("history")
        PAGE_VIEWS.stored_in(spark, data_dir).where(
            f"arrived_at < TIMESTAMP '{_HISTORY_UNTIL}'"
        ).write.parquet(history_path)
        activity.continue_user_views(
            spark,
            history_path,
            replay.source,
            replay.output,
            replay.folder("late"),
            replay.run,
        )
    return read_table(spark, replay.output)


STREAM_BACKFILL_HANDOVER_SQL = f"""
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY is_new, seq) AS cnt
FROM (SELECT *, epoch_ms(arrived_at) >= epoch_ms(TIMESTAMPTZ '{_HISTORY_UNTIL}') AS is_new FROM page_views)
WHERE user_id IS NOT NULL QUALIFY is_new"""


def most_active_user_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most page views as of each click. Ties go to the last user to reach that count."""
    return running_leader(
        PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="user_id"), "user_id"
    )


MOST_ACTIVE_USER_SO_FAR_SQL = f"""
SELECT seq, last_value(if(cnt = leader_cnt, user_id, NULL) IGNORE NULLS) OVER (ORDER BY seq) AS leader, leader_cnt
FROM (SELECT *, max(cnt) OVER (ORDER BY seq) AS leader_cnt FROM ({RUNNING_USER_VIEWS_SQL}))"""


def stream_most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most page views as of each streamed click."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        activity.watch_most_active_user(spark, replay.source, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_MOST_ACTIVE_USER_SQL = MOST_ACTIVE_USER_SO_FAR_SQL


def running_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, return its SKU's running minimum price and the seller of that SKU's first offer."""
    min_prices = running_min(
        _read_priced_offers(spark, data_dir), ["sku"], "price_cents"
    )
    return min_prices.withColumnsRenamed(
        {"price_cents": "min_price_cents", "seller": "first_seller"}
    )


RUNNING_MIN_PRICE_SQL = """
SELECT seq, sku, min(price_cents) OVER so_far AS min_price_cents, first_value(seller) OVER so_far AS first_seller
FROM price_offers WHERE sku IS NOT NULL AND price_cents IS NOT NULL WINDOW so_far AS (PARTITION BY sku ORDER BY seq)"""


def running_cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, return the full record of the cheapest offer seen so far for its SKU."""
    return _flatten_best_offer(
        running_min_by(_read_priced_offers(spark, data_dir), ["sku"], "price_cents")
    )


def stream_cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each streamed offer, return the full record of the cheapest offer seen so far for its SKU."""
    with Replay(spark, data_dir, PRICE_OFFERS) as replay:
        activity.watch_cheapest_offers(
            spark, replay.source, replay.output, replay.folder("late"), replay.run
        )
    return _flatten_best_offer(read_table(spark, replay.output))


RUNNING_CHEAPEST_OFFER_SQL = """
SELECT so_far.seq, so_far.sku, best.seq AS best_seq, best.price_cents AS best_price_cents, best.seller AS best_seller
FROM (SELECT seq, sku, min([price_cents, seq]) OVER (PARTITION BY sku ORDER BY seq) AS lowest
      FROM price_offers WHERE sku IS NOT NULL AND price_cents IS NOT NULL) so_far
JOIN price_offers best ON best.seq = so_far.lowest[2]"""
STREAM_CHEAPEST_OFFER_SQL = RUNNING_CHEAPEST_OFFER_SQL


def stream_item_price_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running minimum price and first seller on every tenth streamed offer per SKU."""
    with Replay(spark, data_dir, PRICE_OFFERS) as replay:
        activity.watch_item_prices(
            spark, replay.source, replay.output, replay.folder("late"), replay.run
        )
    return read_table(spark, replay.output)


STREAM_ITEM_PRICE_DIGEST_SQL = f"""
SELECT seq, sku, number // 10 AS block_no, min_price_cents, first_seller
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY seq) AS number FROM ({RUNNING_MIN_PRICE_SQL}))
WHERE number % 10 = 0"""


def every_tenth_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tenth offer per key, where the key is the price modulo 10."""
    offers = (
        PRICE_OFFERS.stored_in(spark, data_dir).select("seq", "price_cents").dropna()
    )
    return every_nth(["remainder"], 10).apply(
        offers.withColumn("remainder", pmod("price_cents", lit(10)))
    )


EVERY_TENTH_OFFER_SQL = """
SELECT seq, price_cents, remainder, number // 10 AS block_no
FROM (SELECT *, (price_cents % 10 + 10) % 10 AS remainder,
             row_number() OVER (PARTITION BY remainder ORDER BY seq) AS number
      FROM price_offers WHERE price_cents IS NOT NULL)
WHERE number % 10 = 0"""


def mean_click_time_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event time of each block of five clicks per user."""
    clicks = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset=["user_id", "ts"])
    block_means = mean_per_block(clicks, ["user_id"], unix_millis("ts"), 5)
    return block_means.withColumn("mean_ts", timestamp_millis("mean")).drop("mean")


_NUMBERED_CLICKS = f"""(
    SELECT *, row_number() OVER so_far AS cnt, sum(ms) OVER so_far AS sum_ms
    FROM {CLICKS} WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW so_far AS (PARTITION BY user_id ORDER BY seq))"""

MEAN_CLICK_TIME_PER_BLOCK_SQL = f"""
SELECT user_id, (cnt + 4) // 5 AS block_no, max(seq) AS last_seq, epoch_ms((sum(ms) // 5)::BIGINT) AS mean_ts
FROM {_NUMBERED_CLICKS} GROUP BY user_id, block_no HAVING count(*) = 5"""


def stream_mean_click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the cumulative mean event time on every fifth streamed click per user."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        activity.watch_mean_click_time(spark, replay.source, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_MEAN_CLICK_TIME_SQL = f"""
SELECT seq, user_id, cnt, epoch_ms((sum_ms // cnt)::BIGINT) AS mean_ts FROM {_NUMBERED_CLICKS} WHERE cnt % 5 = 0"""


def stream_occurrence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed action with its running occurrence count."""
    with Replay(spark, data_dir, USER_ACTIONS) as replay:
        activity.number_actions(spark, replay.source, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_OCCURRENCE_NUMBERS_SQL = """
SELECT seq, action, row_number() OVER (PARTITION BY action ORDER BY seq) AS occurrence,
       action || ': ' || occurrence AS label
FROM user_actions WHERE action IS NOT NULL"""


def stream_user_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of per-user URL counts: inserts (``+I``), retractions (``-U``) and updates (``+U``)."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        activity.publish_count_changes(spark, replay.source, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_USER_COUNT_CHANGELOG_SQL = """
WITH counted AS (
    SELECT *, row_number() OVER so_far AS number, count(url) OVER so_far AS cnt
    FROM page_views WINDOW so_far AS (PARTITION BY user_id ORDER BY seq))
SELECT seq, '+I' AS op, user_id, cnt FROM counted WHERE number = 1
UNION ALL SELECT seq, '-U', user_id, cnt - 1 FROM counted WHERE number > 1 AND url IS NOT NULL
UNION ALL SELECT seq, '+U', user_id, cnt FROM counted WHERE number > 1 AND url IS NOT NULL"""


def stream_changelog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by URL count in a downstream job that consumes only the upstream job's changelog."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        changelog_path = replay.folder("changes")
        publish_run, rollup_run = (
            StreamRun(replay.scratch(name)) for name in ("publishing", "rolling-up")
        )
        for _ in replay.parts():
            activity.publish_count_changes(
                spark, replay.source, changelog_path, publish_run
            )
            activity.roll_up_count_changes(
                spark, changelog_path, replay.output, rollup_run
            )
    return VersionedTable(spark, replay.output).read()


STREAM_CHANGELOG_ROLLUP_SQL = """
SELECT cnt, count(*) AS users FROM (SELECT count(url) AS cnt FROM page_views GROUP BY user_id) GROUP BY cnt"""


def _read_priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return PRICE_OFFERS.stored_in(spark, data_dir).dropna(subset=["sku", "price_cents"])


def _flatten_best_offer(offers: DataFrame) -> DataFrame:
    fields = (
        f"best.{name} AS best_{name}" for name in ("seq", "price_cents", "seller")
    )
    return offers.selectExpr("seq", "sku", *fields)
