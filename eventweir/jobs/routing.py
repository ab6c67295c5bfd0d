"""Jobs that route or partition a feed into multiple outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from eventweir.operators.routing import (
    assign_shard,
    assign_round_robin,
    route,
    split_by_filters,
)
from eventweir.sinks.files import write_outputs
from eventweir.sinks.tables import append_batch
from eventweir.sources.feeds import PAGE_VIEWS, PRICE_OFFERS
from eventweir.streaming.run import StreamRun


def split_clicks(
    spark: SparkSession, source: str, output: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Write clicks matching each named SQL condition to a new partition ``output/branch=<name>`` in a single pass.

    Conditions are evaluated independently, so a click may appear in multiple branches or in none.
    """
    return write_outputs(
        split_by_filters(PAGE_VIEWS.read(spark, source), _parse_conditions(conditions)),
        output,
        "branch",
    )


def route_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    conditions: Mapping[str, str],
    run: StreamRun,
    main: str = "other",
) -> None:
    """Stream each click to ``output/<name>`` for its first matching SQL condition, with ``main`` as the default."""

    def write_batch(clicks_df: DataFrame, batch_id: int) -> None:
        for name in [*conditions, main]:
            append_batch(
                clicks_df.where(col("route") == name).drop("route"),
                f"{output}/{name}",
                batch_id,
            )

    run.each_batch(
        route(
            run.events(spark, PAGE_VIEWS, source), _parse_conditions(conditions), main
        ),
        write_batch,
    )


def rebalance_clicks(
    spark: SparkSession, source: str, output: str, slots: int = 8
) -> DataFrame:
    """Distribute stored clicks round-robin across new partitions ``output/slot=<n>``, regardless of input skew."""
    return write_outputs(
        assign_round_robin(PAGE_VIEWS.read(spark, source), slots), output, "slot"
    )


def shard_offers(
    spark: SparkSession, source: str, output: str, rule: str, shards: int
) -> DataFrame:
    """Write offers to new partitions ``output/shard=<n>``, where n is the SQL expression ``rule`` modulo ``shards``."""
    return write_outputs(
        assign_shard(PRICE_OFFERS.read(spark, source), shards, expr(rule)),
        output,
        "shard",
    )


def _parse_conditions(conditions: Mapping[str, str]) -> dict[str, Column]:
    return {name: expr(condition) for name, condition in conditions.items()}
