"""Order-dependent streaming operators that keep a few rows of state per key.

Spark's per-key state API would pass all of a hot key's rows through one Python call, and its streaming aggregations
expose a key's state only after a batch, which is sufficient only for sums. Instead, each micro-batch runs the batch
version of an operator, which splits hot keys, over its own rows and the state summaries of just the keys it contains.
Updated summaries are appended to a table; those of all other keys are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from eventweir.operators.routing import union_feeds, union_by_name
from eventweir.plans.skew import join_lookup
from eventweir.sinks.tables import LayeredTable, append_batch
from eventweir.sources.landing import drop_close_marker
from eventweir.streaming.clocks import WatermarkSpec, WatermarkTracker
from eventweir.streaming.run import (
    BatchHandler,
    BatchFilter,
    StreamRun,
    cached,
    keep_all,
)


class KeyedOperator(Protocol):
    """A stateful operator whose results for a key depend on all earlier rows with that key."""

    keys: Sequence[str]

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Compute results over new rows and state summaries, treating them as the complete input."""

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        """Reduce ``df`` to one or a few state rows per key, which replace it in later evaluations."""


class SummaryStore:
    """Stores each key's latest summary in a checkpoint's ``summaries`` folder. Versions increase with each batch."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, keys: Sequence[str]
    ) -> None:
        self._keys = keys
        self._table = LayeredTable(spark, f"{run.checkpoint}/summaries", self._latest)

    def add(self, summaries: DataFrame, version: int) -> None:
        self._table.add(
            summaries.withColumn("_version", lit(version).cast("long")), version
        )

    def joined_to(
        self, df: DataFrame, keys_df: DataFrame, before_version: int
    ) -> DataFrame:
        """Union ``df`` with the latest summaries prior to ``before_version`` for the keys in ``keys_df``."""
        if (state_df := self._table.layers(before_version)) is None:
            return df
        key = struct(*self._keys)
        return union_by_name(
            self._latest(filter_by_keys(state_df, key, keys_df.select(key))).drop(
                "_version"
            ),
            df,
        )

    def _latest(self, state_df: DataFrame) -> DataFrame:
        latest_version = F.max("_version").over(Window.partitionBy(*self._keys))
        return (
            state_df.withColumn("_newest", latest_version)
            .where("_version = _newest")
            .drop("_newest")
        )


def filter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the single-column ``keys_df`` on ``key``, a struct that may contain nulls."""
    return join_lookup(
        df.withColumn("_key", key),
        keys_df.toDF("_key").distinct(),
        ["_key"],
        "left_semi",
    ).drop("_key")


def run_in_arrival_order(
    stream: DataFrame,
    operator: KeyedOperator,
    write_batch: BatchHandler,
    late_folder: str,
    run: StreamRun,
    batch_filter: BatchFilter = keep_all,
    start_from: DataFrame | None = None,
) -> None:
    """Run ``operator`` over a stream, passing ``write_batch`` the results whose ``seq`` is in the current batch.

    Rows that arrive after a batch with a higher ``seq`` cannot be reordered and go to the table at ``late_folder``.
    ``start_from`` provides the initial state summaries and is read only when the job first starts.
    """
    spark, seq = stream.sparkSession, col("seq")
    tracker = WatermarkTracker(spark, run, ["only"], WatermarkSpec.arrival())
    state_store = SummaryStore(spark, run, operator.keys)
    if start_from is not None:
        state_store.add(start_from, 0)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = tracker.advance(batch, batch_id)
        df = batch_filter(drop_close_marker(batch).drop("feed"), batch_id)
        if progress.has_late_rows:
            append_batch(df.where(progress.had_passed(seq)), late_folder, batch_id)
            df = df.where(~progress.had_passed(seq))
        with cached(state_store.joined_to(df, df, batch_id + 1)) as df, cached(
            operator.evaluate(df)
        ) as results:
            write_batch(results.where(progress.just_passed(seq)), batch_id)
            state_store.add(operator.summarize(df, results), batch_id + 1)

    run.each_batch(union_feeds({"only": stream}), process_batch, cache=False)
