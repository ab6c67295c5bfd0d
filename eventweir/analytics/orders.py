"""Analytics that correlate orders with payments, clicks and logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    stack,
    struct,
    when,
)

from eventweir.functions.time import (
    Duration,
    floor_time,
    millis,
    millis_between,
    shift_time,
)
from eventweir.operators.joins import window_cogroup
from eventweir.operators.patterns import followed_by
from eventweir.operators.ranges import with_event_in_range, aggregate_as_of
from eventweir.operators.routing import union_by_name
from eventweir.plans.timeline import Timeline, max_fold, total
from eventweir.storage import materialize

PAYMENT_TIMEOUT = "15 minutes"
PAYMENT_TOLERANCE = "5 seconds"
# Click attribution window, as offsets from the order's creation time.
CLICKS_FROM = "-5 seconds"
CLICKS_UNTIL = "10 seconds"


def is_create() -> Column:
    return col("event_type") == "create"


def is_pay() -> Column:
    return col("event_type") == "pay"


def classify_payment_outcomes(
    order_events: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each create event as ``paid``, ``paid_late`` or ``unpaid``, with its next pay event and wait time."""
    matches = followed_by(
        order_events.dropna(subset="order_id"),
        ["order_id"],
        is_create(),
        is_pay(),
        timeout,
    )
    outcome = (
        when(col("in_time"), "paid")
        .when(col("then").isNotNull(), "paid_late")
        .otherwise("unpaid")
    )
    return matches.select(
        col("first.seq").alias("create_seq"),
        "order_id",
        "first.user_id",
        outcome.alias("outcome"),
        col("then.seq").alias("pay_seq"),
        millis_between("first.ts", "then.ts").alias("wait_ms"),
    )


def get_placed_orders(
    order_events: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return the first create event's ``ts`` and ``user_id`` per ``order_id``, and whether it was ``paid`` in time."""
    creates = order_events.where(is_create()).dropna(subset=["order_id", "ts"])
    first_creates = creates.groupBy("order_id").agg(
        F.min(struct("ts", "seq", "user_id")).alias("first")
    )
    return _with_paid_flag(
        first_creates.select("order_id", "first.ts", "first.user_id"),
        order_events,
        timeout,
    )


def audit_settlements(
    order_events: DataFrame,
    app_payments: DataFrame,
    provider_payments: DataFrame,
    timeout: Duration = PAYMENT_TIMEOUT,
    tolerance: Duration = PAYMENT_TOLERANCE,
) -> DataFrame:
    """Reconcile the payment status of every order found in any feed against both payment feeds.

    An order is ``confirmed`` if it has an app payment and a provider payment at most ``tolerance`` apart.
    ``needs_review`` is set when ``paid_in_time`` and ``confirmed`` disagree.
    """
    feeds = order_events, app_payments, provider_payments
    events, app, provider = (feed.dropna(subset=["order_id", "ts"]) for feed in feeds)
    orders = events.groupBy("order_id").agg(
        F.min(when(is_create(), col("ts"))).alias("ts")
    )
    app = with_event_in_range(
        app, provider, ["order_id"], -millis(tolerance), tolerance, "confirmed"
    )
    combined = union_by_name(
        _with_paid_flag(orders, events, timeout),
        app.select("order_id", "confirmed"),
        provider.select("order_id", lit(True).alias("from_provider")),
    )
    audit = combined.groupBy("order_id").agg(
        F.min("ts").alias("create_ts"),
        (count_if("paid") > 0).alias("paid_in_time"),
        count("confirmed").alias("app_rows"),
        count("from_provider").alias("provider_rows"),
        (count_if("confirmed") > 0).alias("confirmed"),
    )
    return audit.withColumn("needs_review", col("paid_in_time") != col("confirmed"))


def attribute_orders_to_urls(
    order_events: DataFrame,
    clicks: DataFrame,
    lower: Duration = CLICKS_FROM,
    upper: Duration = CLICKS_UNTIL,
) -> DataFrame:
    """Count the distinct orders (``order_cnt``) and paid orders (``paid_cnt``) attributed to each URL.

    An order is attributed to a URL if its user clicked it between offsets ``lower`` and ``upper`` from order creation.

    To avoid a pairwise join, each click is assigned the range of order times it covers, excluding those covered by
    the user's previous click on that URL. A range's order count is the difference of the running counts at its bounds.
    """
    orders = materialize(get_placed_orders(order_events))
    clicks = clicks.select("seq", "user_id", "url", "ts").dropna()
    matched = with_event_in_range(
        clicks, orders, ["user_id"], -millis(upper), -millis(lower), "is_near"
    ).where("is_near")
    click_timeline = Timeline.of(
        materialize(matched), ["user_id", "url"], ["ts", "seq"]
    )
    lagged_clicks = click_timeline.neighbours({"previous": (col("ts"), -1)}).rows.where(
        "previous IS DISTINCT FROM ts"
    )
    exclusive_start = greatest(
        shift_time("ts", -millis(upper) - 1), shift_time("previous", -millis(lower))
    )
    bounds = stack(
        lit(2), exclusive_start, lit(-1), shift_time("ts", -millis(lower)), lit(1)
    )
    probes = materialize(
        lagged_clicks.select("user_id", "url", bounds.alias("ts", "sign"))
    )
    aggregates = {
        "order_cnt": total(lit(1)),
        "paid_cnt": total(col("paid").cast("int")),
    }
    running_counts = aggregate_as_of(probes, orders, ["user_id"], aggregates)
    return running_counts.groupBy("url").agg(
        *(F.sum(col("sign") * col(name)).alias(name) for name in aggregates)
    )


def cogroup_orders_with_clicks(
    order_events: DataFrame, clicks: DataFrame, size: Duration
) -> DataFrame:
    """Collect order event and click ``seq`` values per user and window. Supports batch and streaming input."""
    groups = window_cogroup(order_events, clicks, ["user_id"], size)
    return groups.withColumnsRenamed({"left": "order_seqs", "right": "click_seqs"})


def compute_purchase_funnel(
    clicks: DataFrame,
    order_events: DataFrame,
    size: Duration = "1 hour",
    timeout: Duration = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Count funnel stages per window: ``visitors``, ``ordering_users`` who created an order in the window at or
    after their first click, and ``paying_users`` who paid for such an order in time."""
    creates = _with_paid_flag(order_events.where(is_create()), order_events, timeout)
    funnel_events = union_by_name(
        clicks.selectExpr("user_id", "ts", "ts AS clicked"),
        creates.selectExpr(
            "user_id", "ts", "ts AS ordered", "if(paid, ts, NULL) AS paid"
        ),
    )
    user_stages = (
        funnel_events.dropna(subset=["user_id", "ts"])
        .groupBy(floor_time("ts", size).alias("window_start"), "user_id")
        .agg(
            F.min("clicked").alias("clicked"),
            F.max("ordered").alias("ordered"),
            F.max("paid").alias("paid"),
        )
    )
    return (
        user_stages.dropna(subset="clicked")
        .groupBy("window_start")
        .agg(
            count("*").alias("visitors"),
            expr("count_if(ordered >= clicked) AS ordering_users"),
            expr("count_if(paid >= clicked) AS paying_users"),
        )
    )


def find_orders_after_alerts(
    order_events: DataFrame, alerts: DataFrame, within: Duration
) -> DataFrame:
    """Return create events whose user has ``alerts`` (``user_id``, ``ts``) in ``(create_ts - within, create_ts]``."""
    creates = order_events.where(is_create()).dropna(subset=["user_id", "ts"])
    bounds = stack(
        lit(2), shift_time("ts", -millis(within)), lit(-1), col("ts"), lit(1)
    )
    order_columns = [
        col("seq").alias("create_seq"),
        "order_id",
        "user_id",
        col("ts").alias("create_ts"),
    ]
    probes = creates.select(*order_columns, bounds.alias("ts", "sign"))
    aggregates = {"so_far": total(lit(1)), "latest": max_fold(col("ts"))}
    alert_counts = (
        aggregate_as_of(probes, materialize(alerts), ["user_id"], aggregates)
        .groupBy("create_seq", "order_id", "user_id", "create_ts")
        .agg(
            expr("sum(sign * so_far) AS alerts"), F.max("latest").alias("last_alert_ts")
        )
    )
    return alert_counts.where("alerts > 0")


def _with_paid_flag(
    orders: DataFrame, order_events: DataFrame, timeout: Duration
) -> DataFrame:
    """Add a ``paid`` column that is true if the order has a pay event in ``[ts, ts + timeout)``."""
    return with_event_in_range(
        orders,
        order_events.where(is_pay()),
        ["order_id"],
        0,
        millis(timeout) - 1,
        "paid",
    )
