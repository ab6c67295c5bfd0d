"""Streaming jobs that compute running aggregates and rule matches for each incoming row.

Feeds must arrive in ``seq`` order. Jobs that take a ``late`` table write out-of-order rows to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_millis, unix_millis, when

from eventweir.functions.text import format_labelled
from eventweir.operators.running import (
    RETRACT,
    count_changelog,
    min_row_fold,
    mean_at_every_nth,
    occurrence_number,
)
from eventweir.plans.timeline import lowest, total
from eventweir.sinks.tables import VersionedTable
from eventweir.sources.feeds import (
    ACTION_RULES,
    PAGE_VIEWS,
    PRICE_OFFERS,
    USER_ACTIONS,
    Feed,
)
from eventweir.sources.landing import drop_incomplete_events
from eventweir.streaming.keyed import run_in_arrival_order
from eventweir.streaming.operators import RuleMatchOperator, RunningAggregateOperator
from eventweir.streaming.run import StreamRun, make_append_handler
from eventweir.streaming.tallies import stream_leader, stream_tally

_COUNT_CHANGES = Feed("count_changes", "seq bigint, op string, cnt bigint")


def number_actions(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> None:
    """Label each incoming action with its running occurrence count."""

    def add_label(df: DataFrame) -> DataFrame:
        return df.withColumn("label", format_labelled(col("action"), col("occurrence")))

    actions = run.events(spark, USER_ACTIONS, source).select("seq", "action").dropna()
    stream_tally(
        actions,
        occurrence_number(["action"], "occurrence").then(add_label),
        make_append_handler(output),
        run,
    )


def watch_mean_click_time(
    spark: SparkSession, source: str, output: str, run: StreamRun, every: int = 5
) -> None:
    """Emit each user's running mean click timestamp on every nth click, where n is ``every``."""

    def mean_to_timestamp(df: DataFrame) -> DataFrame:
        return df.select(
            "seq", "user_id", "cnt", timestamp_millis("mean").alias("mean_ts")
        )

    clicks = (
        run.events(spark, PAGE_VIEWS, source).select("seq", "user_id", "ts").dropna()
    )
    running_mean = mean_at_every_nth(["user_id"], unix_millis("ts"), every)
    stream_tally(
        clicks, running_mean.then(mean_to_timestamp), make_append_handler(output), run
    )


def publish_count_changes(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> None:
    """Publish each user's URL count as a changelog of inserts, retractions and updates."""
    clicks = run.events(spark, PAGE_VIEWS, source).select("seq", "user_id", "url")
    stream_tally(
        clicks, count_changelog(["user_id"], "url"), make_append_handler(output), run
    )


def roll_up_count_changes(
    spark: SparkSession, changes: str, table: str, run: StreamRun
) -> None:
    """Maintain a versioned histogram of ``users`` per ``cnt``, using only the ``publish-count-changes`` changelog.

    Counts with no users are omitted, so n clicks produce at most sqrt(2n) rows.
    """
    histogram = VersionedTable(spark, table)

    def apply_changes(changelog: DataFrame, batch_id: int) -> None:
        deltas = changelog.select(
            "cnt", when(col("op") == RETRACT, -1).otherwise(1).alias("users")
        )
        combined = histogram.read(batch_id - 1).union(deltas) if batch_id else deltas
        histogram.replace(
            combined.groupBy("cnt")
            .agg(F.sum("users").alias("users"))
            .where("users != 0"),
            batch_id,
        )
        histogram.discard(batch_id - 2)

    run.each_batch(
        run.events(spark, _COUNT_CHANGES, changes), apply_changes, cache=False
    )


def continue_user_views(
    spark: SparkSession,
    history: str,
    source: str,
    output: str,
    late: str,
    run: StreamRun,
) -> None:
    """Emit the user's running page view count for each click, bootstrapped from history that may overlap the stream.

    The history is aggregated once, on first start. Incoming clicks whose ``seq`` is already in the history are skipped.
    """
    historical_clicks = (
        PAGE_VIEWS.read(spark, history).select("seq", "user_id").dropna()
    )
    max_history_seq = run.remembered(
        spark, "last_stored", lambda: historical_clicks.select(F.max("seq")).first()[0]
    )

    def drop_overlap(clicks: DataFrame, batch_id: int) -> DataFrame:
        min_seq, max_seq = clicks.select(F.min("seq"), F.max("seq")).first()
        if None in (min_seq, max_history_seq) or min_seq > max_history_seq:
            return clicks
        return clicks.join(
            historical_clicks.where(col("seq").between(min_seq, max_seq)),
            "seq",
            "left_anti",
        )

    clicks = drop_incomplete_events(
        run.feed(spark, PAGE_VIEWS, source, "seq", "user_id"), "user_id"
    )
    operator = RunningAggregateOperator(["user_id"], {"cnt": total(lit(1))})
    write_batch = make_append_handler(
        output, lambda totals: totals.select("seq", "user_id", "cnt")
    )
    run_in_arrival_order(
        clicks,
        operator,
        write_batch,
        late,
        run,
        drop_overlap,
        start_from=operator.summarize(historical_clicks),
    )


def watch_most_active_user(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> None:
    """Emit the user with the highest running page view count after each incoming click."""
    stream_leader(
        run.events(spark, PAGE_VIEWS, source).dropna(subset="user_id"),
        "user_id",
        output,
        run,
    )


def watch_cheapest_offers(
    spark: SparkSession, source: str, output: str, late: str, run: StreamRun
) -> None:
    """Append each incoming offer with a ``best`` struct containing the cheapest offer so far for its SKU."""
    offers = drop_incomplete_events(
        run.feed(spark, PRICE_OFFERS, source), "sku", "price_cents"
    )
    operator = RunningAggregateOperator(
        ["sku"], {"best": min_row_fold("price_cents", ["seller"])}
    )
    run_in_arrival_order(offers, operator, make_append_handler(output), late, run)


def watch_item_prices(
    spark: SparkSession,
    source: str,
    output: str,
    late: str,
    run: StreamRun,
    every: int = 10,
) -> None:
    """Emit each SKU's running minimum price and first seller on every nth offer, where n is ``every``."""

    def build_report(offers: DataFrame) -> DataFrame:
        return offers.where(col("number") % every == 0).selectExpr(
            "seq",
            "sku",
            f"number DIV {every} AS block_no",
            "min_price_cents",
            "first.seller AS first_seller",
        )

    offers = drop_incomplete_events(
        run.feed(spark, PRICE_OFFERS, source), "sku", "price_cents"
    )
    aggregates = {
        "number": total(lit(1)),
        "min_price_cents": lowest(col("price_cents")),
        "first": lowest(struct("seq", "seller")),
    }
    run_in_arrival_order(
        offers,
        RunningAggregateOperator(["sku"], aggregates),
        make_append_handler(output, build_report),
        late,
        run,
    )


def watch_rules(
    spark: SparkSession, source: str, rules: str, output: str, late: str, run: StreamRun
) -> None:
    """Detect users whose last two actions match the active rule.

    Rules added to the ``rules`` table take effect in the next micro-batch.
    """
    ACTION_RULES.check(spark, rules)
    operator = RuleMatchOperator(
        lambda: spark.read.schema(ACTION_RULES.schema).parquet(rules)
    )
    actions = drop_incomplete_events(run.feed(spark, USER_ACTIONS, source), "user_id")
    run_in_arrival_order(actions, operator, make_append_handler(output), late, run)
