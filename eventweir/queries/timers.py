"""Timer queries that emit follow-ups and reports 10 seconds after a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from eventweir.jobs import timers
from eventweir.operators.timers import follow_ups, periodic_counts
from eventweir.sinks.tables import read_revised, read_table
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.streaming.replay import Replay

_FOLLOW_UPS = """
WITH clicks AS (SELECT seq, epoch_ms({clock}) AS ms FROM page_views WHERE {clock} IS NOT NULL)
SELECT 'arrival' AS kind, epoch_ms(ms) AS {name}, seq FROM clicks
UNION ALL SELECT DISTINCT 'follow_up', epoch_ms(ms + 10000), NULL FROM clicks"""

_REPORTS = """
WITH RECURSIVE totals AS MATERIALIZED (
    SELECT DISTINCT user_id, epoch_ms({clock}) AS ms, count(*) OVER (PARTITION BY user_id ORDER BY {clock}) AS cnt
    FROM page_views WHERE user_id IS NOT NULL AND {clock} IS NOT NULL),
possible AS MATERIALIZED (
    SELECT setter.user_id, setter.ms, last.cnt, last.next_ms
    FROM totals setter
    ASOF JOIN (SELECT *, lead(ms) OVER (PARTITION BY user_id ORDER BY ms) AS next_ms FROM totals) last
      ON setter.user_id = last.user_id AND setter.ms + 10000 >= last.ms),
reports AS (
    SELECT * FROM possible QUALIFY ms = min(ms) OVER (PARTITION BY user_id)
    UNION ALL SELECT possible.* FROM reports JOIN possible
      ON possible.user_id = reports.user_id AND possible.ms = reports.next_ms)
SELECT user_id, epoch_ms(ms + 10000) AS report_ts, cnt FROM reports"""


def stream_event_time_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a record per streamed click, and one follow-up per distinct timestamp 10 seconds later in event time."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        timers.follow_up_clicks(spark, replay.source, replay.output, replay.run)
    return read_revised(spark, replay.output)


STREAM_EVENT_TIME_FOLLOW_UPS_SQL = _FOLLOW_UPS.format(clock="ts", name="event_time")


def follow_ups_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a processing-time job's arrival and follow-up records from stored arrival times."""
    records = follow_ups(
        PAGE_VIEWS.stored_in(spark, data_dir), [], "10 seconds", clock="arrived_at"
    )
    return records.withColumnRenamed("arrived_at", "clock_time")


FOLLOW_UPS_BY_ARRIVAL_SQL = _FOLLOW_UPS.format(clock="arrived_at", name="clock_time")


def stream_wall_clock_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a record when each click is processed, and a follow-up 10 seconds later in processing time."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        timers.follow_up_clicks_by_wall_clock(
            spark, replay.source, replay.output, replay.run
        )
    return read_table(spark, replay.output)


def stream_periodic_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's total page views on an event-time timer that fires 10 seconds after activity resumes."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        timers.report_user_views(spark, replay.source, replay.output, replay.run)
    return read_revised(spark, replay.output)


STREAM_PERIODIC_USER_VIEWS_SQL = _REPORTS.format(clock="ts")


def periodic_views_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a processing-time job's page-view reports from stored arrival times."""
    clicks = PAGE_VIEWS.stored_in(spark, data_dir).dropna(subset="user_id")
    return periodic_counts(clicks, ["user_id"], "10 seconds", clock="arrived_at")


PERIODIC_VIEWS_BY_ARRIVAL_SQL = _REPORTS.format(clock="arrived_at")


def stream_wall_clock_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest page-view total, reported 10 seconds (processing time) after activity resumes."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        timers.report_user_views_by_wall_clock(
            spark, replay.source, replay.output, replay.run
        )
    reports_by_user = read_table(spark, replay.output).groupBy("user_id")
    return reports_by_user.agg(
        max_by("cnt", "report_ts").alias("cnt"), F.max("report_ts").alias("report_ts")
    )
