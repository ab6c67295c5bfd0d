"""Event-time window queries over streaming and stored click data."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.jobs import click_log, traffic
from eventweir.operators.measures import (
    PartialAggregation,
    RowMeasure,
    WindowMeasure,
    WindowRows,
    window_apply,
)
from eventweir.operators.ranking import trending_items
from eventweir.operators.windows import cumulative_visitors, early_counts
from eventweir.queries.fragments import (
    CLICKS,
    PARSED_LINES,
    with_cumulative_windows,
    with_windows,
)
from eventweir.sinks.tables import read_revised, read_table
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay


def stream_user_clicks_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user in 5-second tumbling windows."""
    return _replay_clicks(
        spark, data_dir, traffic.watch_counts, key="user_id", size="5 seconds"
    )


STREAM_USER_CLICKS_TUMBLING_SQL = f"""
SELECT user_id, window_start, window_end, count(*) AS cnt
FROM {with_windows(CLICKS, 5_000)} WHERE user_id IS NOT NULL GROUP BY ALL"""


def stream_url_views_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per URL in 10-second windows sliding every 5 seconds."""
    return _replay_clicks(
        spark,
        data_dir,
        traffic.watch_counts,
        key="url",
        size="10 seconds",
        slide="5 seconds",
    )


STREAM_URL_VIEWS_SLIDING_SQL = f"""
SELECT url, window_start, window_end, count(*) AS cnt
FROM {with_windows(CLICKS, 10_000, 5_000)} WHERE url IS NOT NULL GROUP BY ALL"""


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct visitors in 10-second tumbling windows."""
    return _replay_clicks(spark, data_dir, traffic.watch_visitors)


STREAM_UNIQUE_VISITORS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS visitors
FROM {with_windows(CLICKS, 10_000)} WHERE user_id IS NOT NULL GROUP BY ALL"""


def stream_views_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views per distinct visitor in 10-second windows sliding every 2 seconds."""
    return _replay_clicks(spark, data_dir, traffic.watch_views_per_visitor)


STREAM_VIEWS_PER_VISITOR_SQL = f"""
SELECT window_start, window_end, count(*) AS cnt, count(DISTINCT user_id) AS visitors,
       cnt / visitors AS views_per_visitor
FROM {with_windows(CLICKS, 10_000, 2_000)} WHERE user_id IS NOT NULL GROUP BY window_start, window_end"""


def stream_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's top two URLs by views in 10-second windows sliding every 5 seconds."""
    return _replay_clicks(spark, data_dir, traffic.watch_top_urls)


def top_urls_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top two URLs by views from stored clicks, in 10-second windows sliding every 5 seconds."""
    return traffic.backfill_top_urls(
        spark, PAGE_VIEWS.path_in(data_dir), create_work_folder(spark, "top-urls")
    )


TOP_URLS_HISTORY_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url)::INTEGER AS row_num, url, cnt
FROM ({STREAM_URL_VIEWS_SLIDING_SQL}) QUALIFY row_num <= 2"""
STREAM_TOP_URLS_SQL = TOP_URLS_HISTORY_SQL


def stream_top_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's three most active users per hour."""
    return _replay_clicks(spark, data_dir, traffic.watch_top_users)


STREAM_TOP_USERS_HOURLY_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(url) DESC, user_id NULLS LAST)::INTEGER AS row_num,
       user_id, count(url) AS cnt
FROM {with_windows(CLICKS, 3_600_000)} GROUP BY window_start, window_end, user_id QUALIFY row_num <= 3"""


def stream_url_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views per URL and 10-second bucket. ``reports`` counts the on-time result and updates for late clicks."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        traffic.watch_url_buckets(spark, replay.source, replay.output, replay.run)
    buckets = read_table(spark, replay.output).groupBy(
        "url", "window_start", "window_end"
    )
    return buckets.agg(F.sum("cnt").alias("cnt"), F.count("*").alias("reports"))


def stream_line_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a log stream's clicks per user and 10-second window. Clicks over 5 seconds late for it may be dropped."""
    with Replay(spark, data_dir, CLICK_LINES) as replay:
        click_log.watch_click_log(
            spark, replay.source, replay.output, replay.folder("quarantine"), replay.run
        )
    return read_table(spark, replay.output)


def stream_late_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user and 10-second window with a 5-second watermark, emitting a correction per late click."""
    with Replay(spark, data_dir, CLICK_LINES) as replay:
        click_log.watch_corrected_counts(
            spark, replay.source, replay.output, replay.folder("quarantine"), replay.run
        )
    return read_table(spark, replay.output)


STREAM_LATE_ROW_REPAIR_SQL = f"""
WITH clicks AS (
    SELECT *, max(ms) OVER (ORDER BY seq) >= start_ms + 15000 AS is_late,
           count(*) OVER (PARTITION BY user_id, start_ms ORDER BY seq) AS so_far
    FROM {with_windows(PARSED_LINES, 10_000)})
SELECT user_id, window_start, window_end, 'result' AS kind, NULL::BIGINT AS late_seq, count(*) AS cnt
FROM clicks WHERE NOT is_late GROUP BY ALL
UNION ALL SELECT user_id, window_start, window_end, 'correction', seq, so_far FROM clicks WHERE is_late"""


def url_window_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's running count at every second of a 10-second window and at its last millisecond."""
    clicks_df = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="url")
    return early_counts(clicks_df, ["url"], "10 seconds", every="1 second")


def stream_url_window_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each URL's running count as an early result at every second of a 10-second window."""
    return _replay_clicks(spark, data_dir, traffic.watch_url_progress)


URL_WINDOW_PROGRESS_SQL = f"""
SELECT url, window_start, window_end, epoch_ms(tick_ms) AS tick, count(*) AS cnt
FROM (SELECT *, start_ms + unnest(list_append(range(0, 10000, 1000), 9999)) AS tick_ms FROM {with_windows(CLICKS, 10_000)})
WHERE url IS NOT NULL AND ms <= tick_ms GROUP BY ALL"""
STREAM_URL_WINDOW_PROGRESS_SQL = URL_WINDOW_PROGRESS_SQL


def url_window_custom_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct visitors per URL and sliding window using two custom Python measures."""
    views = RowMeasure("cnt long", start=lambda: 0, add=lambda count, click: count + 1)
    visitors = WindowMeasure(
        "visitors long",
        lambda clicks: (len({click.user_id for click in clicks} - {None}),),
    )
    partial_agg = PartialAggregation("user_id", {"cnt": F.sum, "visitors": F.sum})
    clicks_df = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="url")
    return window_apply(
        clicks_df,
        ["url"],
        ["user_id"],
        [views, visitors],
        "10 seconds",
        "5 seconds",
        partial_agg,
    )


URL_WINDOW_CUSTOM_MEASURE_SQL = f"""
SELECT url, window_start, window_end, count(*) AS cnt, count(DISTINCT user_id) AS visitors
FROM {with_windows(CLICKS, 10_000, 5_000)} WHERE url IS NOT NULL GROUP BY ALL"""


def views_and_longest_gap() -> list[RowMeasure | WindowMeasure]:
    """Build two measures for ``watch-url-measures``: a window's click count and its longest gap without a click."""

    def compute_longest_gap(clicks: WindowRows) -> tuple[int]:
        timestamps = [
            clicks.start,
            *sorted({click.millis for click in clicks}),
            clicks.end,
        ]
        return (max(later - earlier for earlier, later in pairwise(timestamps)),)

    views = RowMeasure("cnt long", start=lambda: 0, add=lambda count, click: count + 1)
    return [views, WindowMeasure("longest_gap_ms long", compute_longest_gap)]


def stream_url_window_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view count and longest inactivity gap per URL and sliding window using custom Python measures."""
    return _replay_clicks(
        spark, data_dir, traffic.watch_url_measures, measures=views_and_longest_gap
    )


STREAM_URL_WINDOW_MEASURES_SQL = f"""
SELECT url, window_start, window_end, count(*) AS cnt, greatest(max(gap), min(start_ms + 10000 - ms)) AS longest_gap_ms
FROM (SELECT *, ms - lag(ms, 1, start_ms) OVER (PARTITION BY url, start_ms ORDER BY ms) AS gap
      FROM {with_windows(CLICKS, 10_000, 5_000)} WHERE url IS NOT NULL)
GROUP BY url, window_start, window_end"""


def cumulative_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cumulative page views and distinct visitors since the start of the hour, in 10-minute steps."""
    clicks_df = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="user_id")
    return cumulative_visitors(clicks_df, "user_id", step="10 minutes", size="1 hour")


CUMULATIVE_UNIQUE_VISITORS_SQL = f"""
SELECT window_start, window_end, count(*) AS cnt, count(DISTINCT user_id) AS visitors
FROM {with_cumulative_windows(CLICKS, 600_000, 3_600_000)} WHERE user_id IS NOT NULL GROUP BY ALL"""


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten URLs with the largest hour-over-hour increase in views, evaluated every 5 minutes."""
    clicks_df = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="url")
    return trending_items(clicks_df, "url", 10, size="1 hour", slide="5 minutes")


TRENDING_URLS_SQL = f"""
WITH hours AS (
    SELECT url, window_start, window_end, count(*) AS cnt
    FROM {with_windows(CLICKS, 3_600_000, 300_000)} WHERE url IS NOT NULL GROUP BY ALL),
gains AS (
    SELECT hours.*, coalesce(earlier.cnt, 0) AS previous_cnt, hours.cnt - previous_cnt AS gain
    FROM hours LEFT JOIN hours earlier ON earlier.url = hours.url AND earlier.window_end = hours.window_start)
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, url)::INTEGER AS row_num,
       url, cnt, previous_cnt, gain
FROM gains WHERE gain > 0 QUALIFY row_num <= 10"""


def traffic_summary_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw click log per minute: views, visitors, views per visitor and top URL."""
    work_dir = create_work_folder(spark, "summary")
    return click_log.summarize_click_log(
        spark,
        CLICK_LINES.path_in(data_dir),
        f"{work_dir}/report",
        f"{work_dir}/quarantine",
    )


TRAFFIC_SUMMARY_FROM_LOGS_SQL = f"""
SELECT window_start, count(*) AS cnt, count(DISTINCT user_id) AS visitors, cnt / visitors AS views_per_visitor,
       first(url ORDER BY url_cnt DESC, url) AS top_url, max(url_cnt) AS top_url_cnt
FROM (SELECT *, count(*) OVER (PARTITION BY window_start, url) AS url_cnt FROM {with_windows(PARSED_LINES, 60_000)})
GROUP BY window_start"""


def _replay_clicks(
    spark: SparkSession, data_dir: str, job: Callable[..., None], **options: Any
) -> DataFrame:
    """Replay page views through a windowed job and return its results with late-data corrections applied."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        job(spark, replay.source, replay.output, run=replay.run, **options)
    return read_revised(spark, replay.output)
