"""Approximate aggregations that run in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.time import millis_between
from eventweir.jobs import loads, traffic
from eventweir.operators.sketches import frequent_items, window_quantiles
from eventweir.sinks.tables import read_latest
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay


def stream_approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors in the click stream over a 1-hour window sliding every 10 minutes."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        traffic.estimate_visitors(spark, replay.source, replay.output, replay.run)
    return read_latest(spark, replay.output, ["window_start"])


def approx_url_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily visitors per URL by rolling up stored hourly sketches."""
    work_dir = create_work_folder(spark, "visitor-rollup")
    loads.summarize_url_visitors(
        spark, PAGE_VIEWS.path_in(data_dir), f"{work_dir}/hourly"
    )
    return loads.roll_up_url_visitors(spark, f"{work_dir}/hourly", f"{work_dir}/daily")


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs with at least 1% of an hour's views (0.2% error bound) and their estimated counts."""
    frequent = frequent_items(
        PAGE_VIEWS.stored_in(spark, data_dir), "url", "1 hour", share=0.01, error=0.002
    )
    return frequent.selectExpr("window_start", "url", "cnt", "total AS hour_cnt")


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90, p99 and p99.9 click arrival delay per arrival hour."""
    clicks = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="ts")
    delays = clicks.select(
        col("arrived_at").alias("ts"),
        millis_between("ts", "arrived_at").alias("delay_ms"),
    )
    quantiles = window_quantiles(
        delays, "delay_ms", "1 hour", per_mille=[500, 900, 990, 999]
    )
    return quantiles.select("window_start", "per_mille", "cnt", "delay_ms")
