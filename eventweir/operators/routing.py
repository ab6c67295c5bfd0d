"""Route, union and partition rows. As in SQL filters, null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)


def split_by_filters(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name as its ``branch``."""
    branches = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.withColumn("branch", explode(branches)).dropna(subset="branch")


def route(df: DataFrame, conditions: Mapping[str, Column], default: str) -> DataFrame:
    """Add ``route``: the name of the first matching condition, or ``default`` if none match."""
    routes = (when(condition, name) for name, condition in conditions.items())
    return df.withColumn("route", coalesce(*routes, lit(default)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union named feeds with different schemas, recording each row's source in a leading ``feed`` column."""
    return union_by_name(
        *(df.select(lit(name).alias("feed"), "*") for name, df in feeds.items())
    )


def assign_round_robin(df: DataFrame, num_slots: int) -> DataFrame:
    """Add a ``slot`` in ``[0, num_slots)``, assigned round-robin within each partition regardless of row content."""
    position = (
        monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + spark_partition_id()
    )
    return df.withColumn("slot", pmod(position, lit(num_slots)).cast("int"))


def assign_shard(df: DataFrame, num_shards: int, shard_key: Column) -> DataFrame:
    """Add ``shard``: the integer ``shard_key`` modulo ``num_shards``, never negative, and 0 for a null key."""
    return df.withColumn(
        "shard", coalesce(pmod(shard_key, lit(num_shards)).cast("int"), lit(0))
    )


def shard(df: DataFrame, num_shards: int, shard_key: Column) -> DataFrame:
    """Repartition rows, using the shard from ``assign_shard`` as the Spark partition ID."""
    return assign_shard(df, num_shards, shard_key).repartitionById(num_shards, "shard")
