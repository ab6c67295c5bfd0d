"""Page views, visitors and top URLs per event-time window.

Jobs that take a watermark ``delay`` emit a window's result that long after it ends, then emit corrections for late
clicks. Read their output with ``eventweir.sinks.tables.read_revised``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from eventweir.functions.time import Duration
from eventweir.operators.lateness import DROPPED, classify_lateness
from eventweir.operators.measures import window_apply
from eventweir.operators.ranking import top_items, top_per_window
from eventweir.operators.sketches import approx_visitors
from eventweir.operators.windows import (
    early_counts,
    pane_counts,
    unique_visitors,
    views_per_visitor,
    window_agg,
)
from eventweir.sinks.tables import replace_table
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.sources.landing import drop_incomplete_events
from eventweir.streaming.clocks import DEFAULT_WATERMARK_DELAY, WatermarkSpec
from eventweir.streaming.incremental import run_incremental
from eventweir.streaming.operators import WindowCountOperator
from eventweir.streaming.revising import BoundedLookbackOperator, run_bounded_lookback
from eventweir.streaming.run import StreamRun, make_append_handler


def watch_counts(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    size: Duration,
    run: StreamRun,
    slide: Duration | None = None,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Count streaming clicks grouped by window and the ``key`` column, such as ``user_id`` or ``url``."""
    operator = BoundedLookbackOperator.windows(
        lambda df: _sum_pane_counts(df, key, size, slide), size, [key]
    )
    _run_windowed_stream(
        spark,
        source,
        [key],
        _make_pane_counter(key, size, slide),
        operator,
        output,
        delay,
        run,
    )


def watch_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Compute the exact number of distinct visitors per window of the click stream."""
    operator = BoundedLookbackOperator.windows(
        partial(unique_visitors, user="user_id", size=size), size
    )
    _run_windowed_stream(
        spark,
        source,
        ["user_id"],
        _make_pane_counter("user_id", size),
        operator,
        output,
        delay,
        run,
    )


def watch_views_per_visitor(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    slide: Duration = "2 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Track page views per distinct visitor over sliding windows of the click stream."""
    operator = BoundedLookbackOperator.windows(
        partial(
            views_per_visitor, user="user_id", size=size, slide=slide, weight="views"
        ),
        size,
    )
    _run_windowed_stream(
        spark,
        source,
        ["user_id"],
        _make_pane_counter("user_id", size, slide),
        operator,
        output,
        delay,
        run,
    )


def estimate_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "1 hour",
    slide: Duration = "10 minutes",
) -> None:
    """Estimate distinct visitors over long windows of the click stream, using fixed-size state per window.

    An estimate is appended whenever it changes, with no lateness limit; ``read_latest`` returns the current value.
    """
    clicks_df = run.events(spark, PAGE_VIEWS, source).dropna(subset="user_id")
    run.each_batch(
        approx_visitors(clicks_df, "user_id", size, slide),
        make_append_handler(output),
        mode="update",
        cache=False,
    )


def watch_top_urls(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    slide: Duration = "5 seconds",
    top: int = 2,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Report the most viewed URLs in each sliding window of the click stream."""
    operator = BoundedLookbackOperator.windows(
        lambda df: top_per_window(_sum_pane_counts(df, "url", size, slide), "url", top),
        size,
    )
    _run_windowed_stream(
        spark,
        source,
        ["url"],
        _make_pane_counter("url", size, slide),
        operator,
        output,
        delay,
        run,
    )


def watch_top_users(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "1 hour",
    top: int = 3,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Rank the top users by URL visits in each window of the click stream. Null user IDs count as one user."""
    operator = BoundedLookbackOperator.windows(
        lambda df: top_per_window(
            _sum_pane_counts(df, "user_id", size), "user_id", top
        ),
        size,
    )
    count_per_pane = partial(pane_counts, keys=["user_id"], size=size, counted="url")
    _run_windowed_stream(
        spark, source, ["user_id", "url"], count_per_pane, operator, output, delay, run
    )


def watch_url_progress(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "10 seconds",
    every: Duration = "1 second",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Emit each URL's running count at intervals of ``every``, without waiting for the window to close."""
    operator = BoundedLookbackOperator(
        partial(early_counts, keys=["url"], size=size, every=every),
        col("tick"),
        size,
        ["url"],
    )
    _run_windowed_stream(
        spark,
        source,
        ["url"],
        lambda df: df.select("url", "ts").dropna(),
        operator,
        output,
        delay,
        run,
    )


def watch_url_measures(
    spark: SparkSession,
    source: str,
    output: str,
    measures: Callable,
    run: StreamRun,
    fields: str = "millis",
    size: Duration = "10 seconds",
    slide: Duration = "5 seconds",
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Compute user-defined measures per URL and sliding window of the click stream.

    ``measures`` is a factory that returns the measures; see ``operators.measures``. ``fields`` is a comma-separated
    list of their input columns, where ``millis`` is the event time in epoch milliseconds.
    """
    columns = fields.split(",")

    def select_inputs(clicks_df: DataFrame) -> DataFrame:
        with_millis_df = clicks_df.dropna(subset="url").withColumn(
            "millis", unix_millis("ts")
        )
        return with_millis_df.select(*dict.fromkeys(["url", "ts", *columns]))

    apply_measures = partial(
        window_apply,
        keys=["url"],
        columns=columns,
        measures=measures(),
        size=size,
        slide=slide,
    )
    source_columns = ["url", *(name for name in columns if name != "millis")]
    _run_windowed_stream(
        spark,
        source,
        source_columns,
        select_inputs,
        BoundedLookbackOperator.windows(apply_measures, size, ["url"]),
        output,
        delay,
        run,
    )


def watch_url_buckets(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    size: Duration = "10 seconds",
) -> None:
    """Count views per URL and time bucket with no watermark delay, emitting further partial counts for late clicks."""
    clicks_df = drop_incomplete_events(
        run.feed(spark, PAGE_VIEWS, source, "url", "ts"), "url", "ts"
    )
    run_incremental(
        clicks_df,
        WindowCountOperator(["url"], size),
        WatermarkSpec.event_time(0),
        make_append_handler(output),
        run,
    )


def backfill_top_urls(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = "10 seconds",
    slide: Duration = "5 seconds",
    top: int = 2,
) -> DataFrame:
    """Rank the most viewed URLs in each sliding window of stored clicks, replacing the output table."""
    clicks_df = PAGE_VIEWS.read(spark, source).dropna(subset="url")
    return replace_table(top_items(clicks_df, "url", top, size, slide), output)


def split_late_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    dropped: str,
    size: Duration = "10 seconds",
    delay: Duration = "5 seconds",
) -> DataFrame:
    """Classify stored clicks by lateness, and copy those that a windowed job would drop to a table for replay."""
    classified_df = replace_table(
        classify_lateness(PAGE_VIEWS.read(spark, source), size, delay), output
    )
    replace_table(classified_df.where(col("status") == DROPPED), dropped)
    return classified_df


def _make_pane_counter(
    key: str, size: Duration, slide: Duration | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that counts clicks per pane and ``key``, skipping null keys."""
    return lambda df: pane_counts(df.dropna(subset=key), [key], size, slide)


def _sum_pane_counts(
    panes_df: DataFrame, key: str, size: Duration, slide: Duration | None = None
) -> DataFrame:
    return window_agg(panes_df, [key], [F.sum("views").alias("cnt")], size, slide)


def _run_windowed_stream(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    preprocess: Callable[[DataFrame], DataFrame],
    operator: BoundedLookbackOperator,
    output: str,
    delay: Duration,
    run: StreamRun,
) -> None:
    """Run a window operator over the clicks' ``columns`` and ``ts``, after applying ``preprocess`` per micro-batch."""
    feeds = {"clicks": run.feed(spark, PAGE_VIEWS, source, *columns, "ts")}
    run_bounded_lookback(
        feeds,
        operator,
        make_append_handler(output),
        delay,
        run,
        lambda df, _: preprocess(df),
    )
