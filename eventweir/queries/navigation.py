"""Queries that analyze how users navigate the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.analytics.navigation import compute_navigation_rank, visits
from eventweir.queries.fragments import CLICKS
from eventweir.sources.feeds import PAGE_VIEWS


def visits_by_idle_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks into visits with a 15-minute inactivity timeout."""
    return visits(PAGE_VIEWS.stored_in(spark, data_dir), idle="15 minutes")


VISITS_BY_IDLE_TIMEOUT_SQL = f"""
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end,
       first(url ORDER BY ms, seq) AS entry_url, last(url ORDER BY ms, seq) AS exit_url, count(*) AS cnt
FROM (SELECT *, count(*) FILTER (idle >= 900000) OVER (PARTITION BY user_id ORDER BY ms, seq) AS visit
      FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms, seq) AS idle
            FROM {CLICKS} WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, visit"""


def url_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each URL by its centrality in the graph of users' page transitions."""
    return compute_navigation_rank(PAGE_VIEWS.stored_in(spark, data_dir))
