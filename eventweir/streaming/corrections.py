"""Windowed counts with one correction per late row. Lateness is evaluated per row, regardless of batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, unix_millis

from eventweir.functions.time import Duration, floor_time, millis, shift_time
from eventweir.operators.lateness import DROPPED, classify_lateness
from eventweir.operators.routing import union_feeds, union_by_name
from eventweir.operators.running import running
from eventweir.plans.timeline import total
from eventweir.sinks.tables import CORRECTION, RESULT, append_batch
from eventweir.sources.landing import drop_close_marker
from eventweir.streaming.clocks import WatermarkSpec, WatermarkTracker
from eventweir.streaming.journal import BATCH, LATE, Journal
from eventweir.streaming.keyed import filter_by_keys
from eventweir.streaming.run import BatchFilter, StreamRun, keep_all


def stream_corrected_counts(
    stream: DataFrame,
    keys: Sequence[str],
    size: Duration,
    delay: Duration,
    output: str,
    run: StreamRun,
    batch_filter: BatchFilter = keep_all,
) -> None:
    """Append a ``cnt`` per key and window, with ``kind`` result, once event time is ``delay`` past the window's end.

    A row is late if a row with a lower ``seq`` already closed its window. Each late row emits a correction with its
    ``late_seq`` and the group's running count as of that row. The feed must arrive in ``seq`` order.
    """
    spark = stream.sparkSession
    group_cols = [*keys, "window_end"]
    tracker = WatermarkTracker(spark, run, ["only"], WatermarkSpec.event_time(delay))
    journal = Journal(spark, run, size)
    window_max_ms = unix_millis("window_end") - 1

    def build_corrections(df: DataFrame, batch_id: int) -> DataFrame:
        is_new_late_row = col(LATE) & (col(BATCH) == batch_id)
        late_df = df.where(is_new_late_row).select(
            *group_cols, "seq", lit(1).alias("count")
        )
        prior_counts = (
            filter_by_keys(
                df.where(~is_new_late_row),
                struct(*group_cols),
                late_df.select(struct(*group_cols)),
            )
            .groupBy(*group_cols)
            .count()
        )
        running_counts = running(
            union_by_name(prior_counts, late_df),
            group_cols,
            {"cnt": total(col("count"))},
        )
        return running_counts.dropna(subset="seq").withColumn("kind", lit(CORRECTION))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = tracker.advance(batch, batch_id)
        df = classify_lateness(
            batch_filter(drop_close_marker(batch), batch_id).select("seq", "ts", *keys),
            size,
            delay,
        )
        late_periods = journal.append(
            df,
            batch_id,
            (col("status") == DROPPED) | progress.had_passed(window_max_ms),
        )
        closed_df = journal.between(progress.before - millis(size), progress.now).where(
            progress.just_passed(window_max_ms)
        )
        results = (
            closed_df.where(~col(LATE))
            .groupBy(*group_cols)
            .agg(count("*").alias("cnt"))
        )
        results = results.withColumns(
            {"kind": lit(RESULT), "seq": lit(None).cast("long")}
        )
        if late_periods:
            results = union_by_name(
                results, build_corrections(journal.around(late_periods), batch_id)
            )
        window_start = floor_time(shift_time("window_end", -1), size).alias(
            "window_start"
        )
        late_seq = col("seq").alias("late_seq")
        append_batch(
            results.select(*keys, window_start, "window_end", "kind", late_seq, "cnt"),
            output,
            batch_id,
        )

    run.each_batch(union_feeds({"only": stream}), process_batch)
