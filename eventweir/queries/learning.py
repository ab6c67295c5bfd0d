"""Queries that train and apply models on the stored feeds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs import learning
from eventweir.sources.feeds import ORDER_EVENTS, PAGE_VIEWS
from eventweir.storage import create_work_folder

# Train/test split: predictive models are trained on data known before this time and evaluated on later data.
CUTOFF = datetime(2024, 5, 18, tzinfo=timezone.utc)


def next_url_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page transition after the cutoff with the next URL predicted from earlier transitions."""
    work_dir = create_work_folder(spark, "next-url")
    outputs = f"{work_dir}/model", f"{work_dir}/predictions", f"{work_dir}/quality"
    return learning.predict_next_urls(
        spark, PAGE_VIEWS.path_in(data_dir), CUTOFF, *outputs
    )


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders before the cutoff and return each later order's payment timeout risk and actual outcome."""
    work_dir = create_work_folder(spark, "timeout-risk")
    sources = ORDER_EVENTS.path_in(data_dir), PAGE_VIEWS.path_in(data_dir)
    return learning.score_timeout_risk(
        spark,
        *sources,
        CUTOFF,
        f"{work_dir}/model",
        f"{work_dir}/scores",
        f"{work_dir}/quality",
    )


def url_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-minute windows in which a URL's views were far above or below its baseline share of site traffic."""
    work_dir = create_work_folder(spark, "anomalies")
    return learning.flag_traffic_anomalies(
        spark, PAGE_VIEWS.path_in(data_dir), f"{work_dir}/model", f"{work_dir}/flags"
    )
