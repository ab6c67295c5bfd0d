"""Queries that ingest clicks into tables and archives, and merge incremental loads into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventweir.jobs import ingest, loads
from eventweir.operators.parsing import OK
from eventweir.operators.routing import union_by_name
from eventweir.queries.fragments import (
    CLICKS,
    PARSED_LINES,
    floor_to_multiple,
    with_windows,
)
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS, read_lines
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click stream into a table and return it. Clicks without an event time are quarantined."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        ingest.ingest_clicks(
            spark, replay.source, replay.output, replay.folder("quarantine"), replay.run
        )
    return read_table(spark, replay.output).drop("arrived_at")


STREAM_CLICK_INGEST_SQL = (
    f"SELECT seq, user_id, url, ts FROM {CLICKS} WHERE ts IS NOT NULL"
)


def stream_clicks_to_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the click stream to text files and return the archived lines."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        ingest.archive_clicks(
            spark, replay.source, replay.output, replay.folder("set_aside"), replay.run
        )
    return read_lines(spark, replay.output)


STREAM_CLICKS_TO_TEXT_FILES_SQL = rf"""
SELECT regexp_replace(
    'Event{{user=''' || coalesce(user_id, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
    || strftime(ts, '%Y-%m-%d %H:%M:%S.') || coalesce(nullif(rtrim(strftime(ts, '%g'), '0'), ''), '0') || '}}',
    '[\r\n]', ' ', 'g') AS line
FROM {CLICKS} WHERE ts IS NOT NULL"""


def click_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click log and return every line, either as a parsed click or with its quarantine reason."""
    work_dir = create_work_folder(spark, "click-log")
    ingest.load_click_log(
        spark,
        CLICK_LINES.path_in(data_dir),
        f"{work_dir}/clicks",
        f"{work_dir}/quarantine",
    )
    loaded = read_table(spark, f"{work_dir}/clicks").withColumn("status", lit(OK))
    return union_by_name(loaded, read_table(spark, f"{work_dir}/quarantine")).select(
        "seq", "status", "user_id", "url", "ts"
    )


CLICK_LOG_LOAD_SQL = f"""
SELECT seq, CASE WHEN field_count < 3 THEN 'too_few_fields' WHEN ms IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
       if(ms IS NULL, NULL, user_id) AS user_id, if(ms IS NULL, NULL, url) AS url, epoch_ms(ms) AS ts
FROM {PARSED_LINES}"""


def user_count_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all hourly loads into a table of URL counts per user and return it."""
    work_dir = _stage_hourly_loads(spark, data_dir)
    return loads.merge_user_counts(spark, f"{work_dir}/loads", f"{work_dir}/table")


USER_COUNT_TABLE_MERGE_SQL = "SELECT user_id, count(url) AS cnt, max(seq) AS last_seq FROM page_views GROUP BY user_id"


def click_resend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all hourly loads into a table of deduplicated clicks with their occurrence counts and return it."""
    work_dir = _stage_hourly_loads(spark, data_dir)
    return loads.merge_resent_clicks(
        spark, f"{work_dir}/loads", f"{work_dir}/table", f"{work_dir}/set_aside"
    )


CLICK_RESEND_MERGE_SQL = f"""
SELECT min(seq) AS seq, user_id, url, ts, count(*) AS copies FROM {CLICKS} WHERE ts IS NOT NULL GROUP BY ALL"""


def hourly_url_counts_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all hourly loads, including late-arriving clicks, into a table of views per URL and hour and return it."""
    work_dir = _stage_hourly_loads(spark, data_dir)
    return loads.merge_hourly_url_counts(
        spark, f"{work_dir}/loads", f"{work_dir}/table"
    )


HOURLY_URL_COUNTS_LATE_MERGE_SQL = f"""
SELECT url, window_start, count(*) AS cnt, count(DISTINCT load_ms) AS loads, epoch_ms(max(load_ms)) AS last_load
FROM (SELECT *, {floor_to_multiple("epoch_ms(arrived_at)", 3_600_000)} AS load_ms FROM {with_windows(CLICKS, 3_600_000)})
WHERE url IS NOT NULL GROUP BY ALL"""


def _stage_hourly_loads(spark: SparkSession, data_dir: str) -> str:
    """Return a new work directory with the stored clicks staged under ``loads``, partitioned by arrival hour."""
    work_dir = create_work_folder(spark, "merge")
    loads.cut_into_loads(spark, PAGE_VIEWS.path_in(data_dir), f"{work_dir}/loads")
    return work_dir
