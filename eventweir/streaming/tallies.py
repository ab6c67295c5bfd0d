"""Streaming running sums, with one output row per input row.

Spark's state store holds each key's totals and updates them from partial aggregates, which scales to hot keys. Each
micro-batch receives its rows along with their keys' updated totals, and derives the running sums by subtraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, struct, when

from eventweir.operators.routing import union_by_name
from eventweir.operators.running import (
    RunningAggregate,
    running_leader_from_counts,
    occurrence_number,
)
from eventweir.plans.timeline import Timeline, total
from eventweir.sinks.tables import append_batch
from eventweir.streaming.run import BatchHandler, BatchMetadataStore, StreamRun, cached

_NUMBERS_PER_CHUNK = 10_000


def stream_tally(
    events: DataFrame,
    aggregate: RunningAggregate,
    write_batch: BatchHandler,
    run: StreamRun,
) -> None:
    """Stream the equivalent of ``aggregate.apply`` over the whole feed to ``write_batch``. Rows must arrive in ``seq`` order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sign = when(col("_is_total"), 1).otherwise(-1)
        signed_sums = {name: total(col(name) * sign) for name in aggregate.amounts}
        timeline = Timeline.of(batch_df, aggregate.keys, ["_is_total", "seq"])
        running_df = timeline.running(signed_sums, inclusive=False, backwards=True).rows
        write_batch(
            aggregate.finish(running_df.where("NOT _is_total").drop("_is_total")),
            batch_id,
        )

    amounts_df = events.withColumns(dict(aggregate.amounts))
    run.each_batch(
        _with_totals(amounts_df, aggregate.keys, list(aggregate.amounts)),
        process_batch,
        mode="update",
    )


def stream_leader(events: DataFrame, key: str, output: str, run: StreamRun) -> None:
    """Append the ``running_leader`` results for a string column. The only state is the counts and the current leader."""
    leader_store = BatchMetadataStore(events.sparkSession, run, "leader", None)

    def write_batch(counts_df: DataFrame, batch_id: int) -> None:
        prev_leader = leader_store.before(batch_id)
        with cached(counts_df):
            leaders_df = running_leader_from_counts(counts_df, key, "cnt")
            if prev_leader:
                takes_lead = col("leader_cnt") >= prev_leader["leader_cnt"]
                leaders_df = leaders_df.withColumns(
                    {
                        name: when(takes_lead, col(name)).otherwise(value)
                        for name, value in prev_leader.items()
                    }
                )
            append_batch(leaders_df, output, batch_id)
            batch_leader = counts_df.select(F.max(struct("cnt", "seq", key))).first()[0]
        should_update = batch_leader and (
            not prev_leader or batch_leader.cnt >= prev_leader["leader_cnt"]
        )
        leader_store.save(
            (
                {"leader": batch_leader[key], "leader_cnt": batch_leader.cnt}
                if should_update
                else prev_leader
            ),
            batch_id,
        )

    stream_tally(events.select("seq", key), occurrence_number([key]), write_batch, run)


def stream_totals(
    events: DataFrame, keys: Sequence[str], output: str, run: StreamRun
) -> None:
    """Append the keys and their running count, ``total``, for every row of an unordered feed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranges_df = batch_df.groupBy(*keys).agg(
            expr("sum(if(_is_total, total, -total)) + 1 AS first"),
            F.max("total").alias("last"),
        )
        # Split each range into chunks and repartition before exploding, so a hot key is spread across tasks.
        chunks_df = ranges_df.withColumn(
            "first", explode(sequence("first", "last", lit(_NUMBERS_PER_CHUNK)))
        )
        running_counts = sequence(
            "first", least("last", col("first") + (_NUMBERS_PER_CHUNK - 1))
        )
        totals_df = chunks_df.repartition(*keys, "first").select(
            *keys, explode(running_counts).alias("total")
        )
        append_batch(totals_df, output, batch_id)

    increments_df = events.select(*keys, lit(1).alias("total"))
    run.each_batch(
        _with_totals(increments_df, keys, ["total"]),
        write_batch,
        mode="update",
        cache=False,
    )


def _with_totals(
    df: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    totals_df = df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    return union_by_name(
        df.withColumn("_is_total", lit(False)),
        totals_df.withColumn("_is_total", lit(True)),
    )
