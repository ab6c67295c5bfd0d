"""Clickstream analytics: page transitions, sessions and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventweir.functions.time import Duration
from eventweir.operators.centrality import page_rank
from eventweir.operators.joins import window_join
from eventweir.operators.ranking import top_items
from eventweir.operators.windows import sessionize, views_per_visitor
from eventweir.plans.timeline import Timeline


def moves(clicks: DataFrame) -> DataFrame:
    """Pair each click (``seq``, ``url``, ``ts``) with the same user's next click (``next_url``, ``next_ts``).

    Clicks with no next click are dropped.
    """
    user_timeline = Timeline.of(
        _drop_incomplete_clicks(clicks), ["user_id"], ["ts", "seq"]
    )
    transitions = user_timeline.neighbours(
        {"next_url": (col("url"), 1), "next_ts": (col("ts"), 1)}
    ).rows
    return transitions.dropna(subset="next_url").drop("user_id")


def compute_navigation_rank(clicks: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute a PageRank ``score`` for each ``url`` in the page transition graph."""
    nodes = _drop_incomplete_clicks(clicks).selectExpr("url AS node")
    edges = moves(clicks).selectExpr("url AS source", "next_url AS target")
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "url")


def visits(clicks: DataFrame, idle: Duration) -> DataFrame:
    """Sessionize each user's clicks, ending a session when no click follows within ``idle``."""
    user_clicks = clicks.select("seq", "user_id", "url", "ts").dropna(subset="user_id")
    return sessionize(user_clicks, ["user_id"], idle).selectExpr(
        "user_id",
        "first.ts AS visit_start",
        "last.ts AS visit_end",
        "first.url AS entry_url",
        "last.url AS exit_url",
        "cnt",
    )


def join_actions_with_clicks(
    actions: DataFrame, clicks: DataFrame, size: Duration
) -> DataFrame:
    """Join actions to clicks on user and window. Supports batch and streaming input."""
    return window_join(actions, clicks, ["user_id"], size).selectExpr(
        "user_id",
        "window_start",
        "window_end",
        "left.seq AS action_seq",
        "left.action",
        "right.seq AS click_seq",
        "right.url",
    )


def summarize_traffic(clicks: DataFrame, size: Duration) -> DataFrame:
    """Compute views, visitors, views per visitor, and the most clicked URL and its count for each window."""
    top_urls = top_items(clicks, "url", 1, size).selectExpr(
        "window_start", "url AS top_url", "cnt AS top_url_cnt"
    )
    return (
        views_per_visitor(clicks, "user_id", size)
        .drop("window_end")
        .join(top_urls, "window_start")
    )


def _drop_incomplete_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.select("seq", "user_id", "url", "ts").dropna()
