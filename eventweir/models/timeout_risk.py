"""Predict an order's payment timeout risk using logistic regression on features available at creation time."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from eventweir.analytics.orders import PAYMENT_TIMEOUT, get_placed_orders
from eventweir.functions.time import Duration, millis, shift_time
from eventweir.operators.ranges import with_event_in_range, aggregate_as_of
from eventweir.operators.routing import union_by_name
from eventweir.plans.timeline import total
from eventweir.sources.feeds import from_rows
from eventweir.storage import materialize

# Feature name -> (URL, lookback). Each flags whether the user visited the URL within the lookback before ordering.
PAGE_FEATURES = {
    "from_checkout": ("/checkout", "5 seconds"),
    "saw_basket": ("/basket", "1 minute"),
}


def build_order_features(
    order_events: DataFrame, clicks: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return the creation ``ts``, ``timed_out`` label and point-in-time ``features`` for each ``order_id``."""
    orders = materialize(
        get_placed_orders(order_events, timeout).withColumn("timed_out", ~col("paid"))
    )
    # To avoid label leakage, an order counts toward the user's history only once its payment timeout has elapsed.
    outcomes = orders.select(
        "user_id", shift_time("ts", timeout).alias("ts"), "timed_out"
    )
    history_aggs = {
        "earlier": total(lit(1)),
        "earlier_timeouts": total(col("timed_out").cast("int")),
    }
    df = aggregate_as_of(orders, outcomes, ["user_id"], history_aggs).fillna(
        0, list(history_aggs)
    )
    for name, (url, lookback) in PAGE_FEATURES.items():
        df = with_event_in_range(
            df, clicks.where(col("url") == url), ["user_id"], -millis(lookback), 0, name
        )
    smoothed_timeout_rate = F.round(
        (col("earlier_timeouts") + 1) / (col("earlier") + 3), 2
    )
    features = array(
        smoothed_timeout_rate, *(col(name).cast("double") for name in PAGE_FEATURES)
    )
    return df.select("order_id", "ts", "timed_out", features.alias("features"))


def train(orders: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the output of ``build_order_features``."""
    # Features have low cardinality, so the optimizer iterates over weighted combinations instead of all orders.
    counts = orders.groupBy(
        "features", col("timed_out").cast("double").alias("label")
    ).count()
    # A pseudocount of 0.5 per class keeps the fit finite when the training data is empty or has only one class.
    zeros = [0.0] * (1 + len(PAGE_FEATURES))
    schema = "features array<double>, label double, count double"
    examples = materialize(
        union_by_name(
            counts,
            from_rows(
                orders.sparkSession, [(zeros, 0.0, 0.5), (zeros, 1.0, 0.5)], schema
            ),
        )
    )
    total_weight = examples.agg(F.sum("count")).first()[0]
    # This L1 penalty drops features whose coefficients are within about two standard errors of zero.
    estimator = LogisticRegression(
        weightCol="count",
        elasticNetParam=1.0,
        regParam=1 / math.sqrt(total_weight),
        tol=1e-4,
    )
    return estimator.fit(examples.withColumn("features", array_to_vector("features")))


def score(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Return each order's ``timed_out`` label and its predicted timeout probability as ``risk``."""
    scored = model.transform(orders.withColumn("features", array_to_vector("features")))
    return scored.select(
        "order_id", "timed_out", vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(scores: DataFrame) -> float:
    """Compute ROC AUC: the probability that a timed-out order has a higher risk score than a paid order."""
    labelled = scores.withColumn("label", col("timed_out").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
