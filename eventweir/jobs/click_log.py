"""Windowed reports over raw click logs. Malformed lines are written to a ``quarantine`` table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eventweir.analytics.navigation import summarize_traffic
from eventweir.functions.time import Duration
from eventweir.operators.lateness import window_closing_report
from eventweir.operators.parsing import (
    OK,
    get_invalid_lines,
    get_valid_clicks,
    parse_clicks,
)
from eventweir.operators.routing import union_by_name
from eventweir.operators.windows import window_counts
from eventweir.sinks.tables import append_batch, replace_table
from eventweir.sources.feeds import CLICK_LINES
from eventweir.sources.landing import drop_close_marker, drop_incomplete_events
from eventweir.storage import materialize
from eventweir.streaming.clocks import WatermarkSpec
from eventweir.streaming.corrections import stream_corrected_counts
from eventweir.streaming.incremental import run_incremental
from eventweir.streaming.operators import WindowClosingOperator
from eventweir.streaming.run import StreamRun, make_append_handler
from eventweir.streaming.windows import apply_with_watermark


def watch_click_log(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    delay: Duration = "5 seconds",
) -> None:
    """Parse a click log stream and count clicks per user and window, quarantining malformed lines."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            batch.where("cnt IS NOT NULL").select(*counts.columns), output, batch_id
        )
        append_batch(get_invalid_lines(batch), quarantine, batch_id)

    parsed = parse_clicks(run.feed(spark, CLICK_LINES, source))
    count_clicks = partial(window_counts, keys=["user_id"], size=size)
    counts = apply_with_watermark(
        count_clicks, drop_incomplete_events(parsed, "ts"), grid=size, delay=delay
    )
    run.each_batch(
        union_by_name(counts, get_invalid_lines(drop_close_marker(parsed))), write_batch
    )


def watch_window_closing(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    late: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    delay: Duration = "5 seconds",
) -> None:
    """Emit counts per user and window from a click log stream, with the watermark that closed each window.

    Lateness is evaluated per line, so the result is independent of micro-batch boundaries.
    Lines that arrive out of ``seq`` order are written to ``late``.
    """
    parsed = parse_clicks(run.feed(spark, CLICK_LINES, source))
    operator = WindowClosingOperator(["user_id"], size, delay)
    run_incremental(
        parsed,
        operator,
        WatermarkSpec.arrival(),
        make_append_handler(output),
        run,
        late,
        partial(_quarantine_bad_lines, quarantine),
    )


def watch_corrected_counts(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    delay: Duration = "5 seconds",
) -> None:
    """Emit counts per user and window from a click log stream after ``delay``, then a correction per late click."""
    parsed = parse_clicks(run.feed(spark, CLICK_LINES, source))
    stream_corrected_counts(
        parsed,
        ["user_id"],
        size,
        delay,
        output,
        run,
        partial(_quarantine_bad_lines, quarantine),
    )


def report_window_closing(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    size: Duration = "10 seconds",
    delay: Duration = "5 seconds",
) -> DataFrame:
    """Replay a stored click log and report counts per user and window, with the watermark that closed each window."""
    clicks = _read_click_log(spark, source, quarantine)
    return replace_table(
        window_closing_report(clicks, ["user_id"], size, delay), output
    )


def summarize_click_log(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    size: Duration = "1 minute",
) -> DataFrame:
    """Report views, visitors and the top URL per window from a stored click log, overwriting any previous output."""
    return replace_table(
        summarize_traffic(_read_click_log(spark, source, quarantine), size), output
    )


def _quarantine_bad_lines(
    quarantine: str, parsed: DataFrame, batch_id: int
) -> DataFrame:
    append_batch(get_invalid_lines(parsed), quarantine, batch_id)
    return get_valid_clicks(parsed)


def _read_click_log(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Return the valid clicks in a stored log and quarantine the rest, materializing first to avoid reparsing."""
    parsed = parse_clicks(CLICK_LINES.read(spark, source))
    parsed = materialize(
        parsed.withColumn("line", when(col("status") != OK, col("line")))
    )
    replace_table(get_invalid_lines(parsed), quarantine)
    return get_valid_clicks(parsed)
