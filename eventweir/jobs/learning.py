"""Jobs that train models on historical data, persist them, and run inference with the saved models.

``model`` and ``output`` are versioned tables, so models and results from previous runs are retained.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.analytics.navigation import moves
from eventweir.analytics.orders import PAYMENT_TIMEOUT
from eventweir.functions.time import Duration, shift_time
from eventweir.models import next_url, timeout_risk, traffic_anomalies
from eventweir.sinks.tables import VersionedTable, replace_table
from eventweir.sources.feeds import ORDER_EVENTS, PAGE_VIEWS, from_rows
from eventweir.storage import materialize

_log = logging.getLogger(__name__)


def predict_next_urls(
    spark: SparkSession,
    source: str,
    cutoff: datetime,
    model: str,
    output: str,
    quality: str,
) -> DataFrame:
    """Train on page transitions ending before ``cutoff``, predict next URLs for later ones and report the hit rate."""
    transitions_df = materialize(moves(PAGE_VIEWS.read(spark, source)))
    saved_model = replace_table(
        next_url.train(transitions_df.where(col("next_ts") < cutoff)), model
    )
    test_df = transitions_df.where(col("ts") >= cutoff).select("seq", "url", "next_url")
    predictions_df = replace_table(next_url.predict(saved_model, test_df), output)
    _write_metric(spark, "hit_rate", next_url.hit_rate(predictions_df), quality)
    return predictions_df


def score_timeout_risk(
    spark: SparkSession,
    orders: str,
    clicks: str,
    cutoff: datetime,
    model: str,
    output: str,
    quality: str,
    limit: Duration = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Train on orders with a payment deadline before ``cutoff``, score orders created since and report ROC AUC."""
    features_df = timeout_risk.build_order_features(
        ORDER_EVENTS.read(spark, orders), PAGE_VIEWS.read(spark, clicks), limit
    )
    history_df = materialize(features_df)
    trained_model = timeout_risk.train(
        history_df.where(shift_time("ts", limit) < cutoff)
    )
    version_path = VersionedTable(spark, model).commit(
        lambda staging: trained_model.save(f"{staging.path}/regression")
    )
    saved_model = LogisticRegressionModel.load(f"{version_path}/regression")
    scores_df = replace_table(
        timeout_risk.score(saved_model, history_df.where(col("ts") >= cutoff)), output
    )
    _write_metric(
        spark, "area_under_roc", timeout_risk.area_under_roc(scores_df), quality
    )
    return scores_df


def flag_traffic_anomalies(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    size: Duration = "5 minutes",
    threshold: float = traffic_anomalies.THRESHOLD,
) -> DataFrame:
    """Fit each URL's baseline traffic share and flag windows with anomalous spikes or drops."""
    traffic_df = traffic_anomalies.aggregate_url_traffic(
        PAGE_VIEWS.read(spark, source), size
    )
    saved_model = replace_table(traffic_anomalies.train(traffic_df, threshold), model)
    return replace_table(
        traffic_anomalies.detect_anomalies(saved_model, traffic_df, threshold), output
    )


def _write_metric(
    spark: SparkSession, metric: str, value: float | None, path: str
) -> None:
    _log.info("%s on the held-out rows: %s", metric, value)
    replace_table(
        from_rows(spark, [(metric, value)], "metric string, value double"), path
    )
