"""Queries that measure out-of-order arrival and the cost of different watermark strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.jobs import click_log, traffic
from eventweir.operators.lateness import audit_watermark, delay_tradeoff
from eventweir.queries.fragments import CLICKS, PARSED_LINES, with_windows
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay

_AUDIT_COLUMNS = ["seq", "ts", "watermark", "is_late", "late_by_ms"]
_OVER_PRECEDING_ROWS = (
    "OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_AUDIT_SELECT_LIST = """seq, ts, epoch_ms(mark) AS watermark, coalesce(ms <= mark, false) AS is_late,
       if(ms <= mark, mark - ms, NULL) AS late_by_ms"""
_CLICKS_WITH_MAX_EVENT_TIME = f"(SELECT *, max(ms) {_OVER_PRECEDING_ROWS} AS seen FROM {with_windows(CLICKS, 10_000)})"


def watermark_audit_fixed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clicks would be late, and by how much, with a 5-second watermark delay."""
    return audit_watermark(PAGE_VIEWS.stored_in(spark, data_dir), "5 seconds").select(
        *_AUDIT_COLUMNS
    )


WATERMARK_AUDIT_FIXED_DELAY_SQL = f"""
SELECT {_AUDIT_SELECT_LIST} FROM (SELECT *, max(ms) {_OVER_PRECEDING_ROWS} - 5001 AS mark FROM {CLICKS} WHERE ts IS NOT NULL)"""


def watermark_audit_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clicks would be late, and by how much, if only monitoring probe clicks advance the watermark."""
    clicks = PAGE_VIEWS.stored_in(spark, data_dir)
    return audit_watermark(clicks, marker=col("user_id") == "probe").select(
        *_AUDIT_COLUMNS
    )


WATERMARK_AUDIT_MARKER_SQL = f"""
SELECT {_AUDIT_SELECT_LIST}
FROM (SELECT *, max(if(user_id = 'probe', ms, NULL)) {_OVER_PRECEDING_ROWS} - 1 AS mark FROM {CLICKS} WHERE ts IS NOT NULL)"""


def watermark_audit_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks that violate a source's event-time ordering guarantee."""
    audit = audit_watermark(PAGE_VIEWS.stored_in(spark, data_dir)).select(
        *_AUDIT_COLUMNS
    )
    return audit.where("is_late").drop("is_late")


WATERMARK_AUDIT_PER_EVENT_SQL = f"""
SELECT seq, ts, epoch_ms(seen - 1) AS watermark, seen - 1 - ms AS late_by_ms FROM {_CLICKS_WITH_MAX_EVENT_TIME} WHERE ms < seen"""


def late_click_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify clicks as in order, out of order or dropped, given 10-second windows and a 5-second watermark delay."""
    work_dir = create_work_folder(spark, "late-clicks")
    clicks = traffic.split_late_clicks(
        spark, PAGE_VIEWS.path_in(data_dir), f"{work_dir}/all", f"{work_dir}/dropped"
    )
    return clicks.select("seq", "ts", "window_end", "status")


LATE_CLICK_SPLIT_SQL = f"""
SELECT seq, ts, window_end,
       CASE WHEN seen >= start_ms + 15000 THEN 'dropped'
            WHEN seen > ms THEN 'out_of_order' ELSE 'in_order' END AS status
FROM {_CLICKS_WITH_MAX_EVENT_TIME}"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks that each candidate watermark delay would drop from 10-second windows."""
    delays = ["0 seconds", "1 second", "5 seconds", "30 seconds", "5 minutes"]
    return delay_tradeoff(PAGE_VIEWS.stored_in(spark, data_dir), "10 seconds", delays)


WATERMARK_DELAY_TRADEOFF_SQL = f"""
WITH clicks AS {_CLICKS_WITH_MAX_EVENT_TIME}
SELECT delay_ms::BIGINT AS delay_ms, (SELECT count(*) FROM clicks) - count(seq) AS kept, count(seq) AS dropped,
       count(DISTINCT start_ms) AS windows_affected
FROM unnest([0, 1000, 5000, 30000, 300000]) delays(delay_ms) LEFT JOIN clicks ON seen - start_ms - 10000 >= delay_ms
GROUP BY delay_ms"""


def line_window_closing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click log events per user and 10-second window, with the watermark that closed the window."""
    work_dir = create_work_folder(spark, "closing")
    return click_log.report_window_closing(
        spark,
        CLICK_LINES.path_in(data_dir),
        f"{work_dir}/report",
        f"{work_dir}/quarantine",
    )


def stream_window_closing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed click log events per user and 10-second window, with the watermark that closed the window."""
    with Replay(spark, data_dir, CLICK_LINES) as replay:
        outputs = replay.output, replay.folder("quarantine"), replay.folder("late")
        click_log.watch_window_closing(spark, replay.source, *outputs, replay.run)
    return read_table(spark, replay.output)


LINE_WINDOW_CLOSING_REPORT_SQL = f"""
WITH clicks AS (
    SELECT *, max(ms) {_OVER_PRECEDING_ROWS} - 5001 AS mark_before, max(ms) OVER (ORDER BY seq) - 5001 AS mark
    FROM {with_windows(PARSED_LINES, 10_000)}),
counts AS (
    SELECT user_id, window_start, window_end, start_ms + 9999 AS last_ms, count(*) AS cnt
    FROM clicks WHERE mark_before IS NULL OR mark_before < start_ms + 9999 GROUP BY ALL)
SELECT user_id, window_start, window_end, cnt, epoch_ms(mark) AS closing_watermark
FROM counts ASOF LEFT JOIN (SELECT DISTINCT mark FROM clicks) ON last_ms <= mark"""
STREAM_WINDOW_CLOSING_REPORT_SQL = LINE_WINDOW_CLOSING_REPORT_SQL
