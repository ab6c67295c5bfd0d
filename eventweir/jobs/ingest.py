"""Jobs that ingest clicks into tables and archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.text import format_record, format_quoted
from eventweir.functions.time import format_utc_timestamp
from eventweir.operators.parsing import (
    get_invalid_lines,
    get_valid_clicks,
    parse_clicks,
)
from eventweir.sinks.files import MAX_FILE_BYTES, append_lines
from eventweir.sinks.tables import append_batch, append_new_rows
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS
from eventweir.streaming.run import StreamRun


def ingest_clicks(
    spark: SparkSession, source: str, table: str, quarantine: str, run: StreamRun
) -> None:
    """Ingest the click stream into a table, quarantining clicks without an event time.

    A file with missing columns or mismatched types fails the job before any row of its micro-batch is written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        PAGE_VIEWS.check_files(batch, "file_path")
        clicks = batch.drop("file_path")
        append_batch(clicks.where("ts IS NOT NULL"), table, batch_id)
        append_batch(clicks.where("ts IS NULL"), quarantine, batch_id)

    run.each_batch(
        run.events(spark, PAGE_VIEWS, source).select("*", "_metadata.file_path"),
        write_batch,
    )


def load_click_log(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> None:
    """Load raw log lines into a typed table, quarantining malformed lines with their rejection reason.

    The load is idempotent on ``seq``, so reloading the same or overlapping input adds no duplicates.
    """
    parsed = parse_clicks(CLICK_LINES.read(spark, source))
    append_new_rows(get_valid_clicks(parsed), table)
    append_new_rows(get_invalid_lines(parsed), quarantine)


def archive_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    set_aside: str,
    run: StreamRun,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Archive the click stream as human-readable text files, quarantining clicks without an event time.

    Files roll over at ``max_file_bytes`` and are closed at the end of each micro-batch. No file stays open waiting
    for input, so no rollover interval or inactivity timeout is needed.
    """

    def write_batch(clicks: DataFrame, batch_id: int) -> None:
        append_lines(
            clicks.where("ts IS NOT NULL").select(_format_click_line()),
            output,
            batch_id,
            max_file_bytes,
        )
        append_batch(clicks.where("ts IS NULL"), set_aside, batch_id)

    run.each_batch(run.events(spark, PAGE_VIEWS, source), write_batch)


def _format_click_line() -> Column:
    """Format a click as an archive line: ``Event{user='ana', url='/start', timestamp=2024-05-17 20:00:01.25}``."""
    fields = {
        "user": format_quoted(col("user_id")),
        "url": format_quoted(col("url")),
        "timestamp": format_utc_timestamp("ts"),
    }
    return format_record("Event", fields).alias("line")
