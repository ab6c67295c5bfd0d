"""Jobs that maintain tables from incremental loads of clicks.

``loads`` is a directory with one subdirectory per load. Each job merges unprocessed loads into its table in name
order, so it is idempotent and can be rerun after an interruption or when new loads arrive.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, unix_seconds

from eventweir.functions.time import Duration, floor_time
from eventweir.operators.sketches import hll_sketch, merged_distinct_count
from eventweir.sinks.tables import (
    LayeredTable,
    MergedTable,
    VersionedTable,
    append_batch,
    replace_table,
)
from eventweir.sources.feeds import PAGE_VIEWS, from_rows
from eventweir.storage import Folder

_HOUR = "1 hour"


def cut_into_loads(
    spark: SparkSession, source: str, loads: str, size: Duration = _HOUR
) -> None:
    """Partition stored clicks by arrival time into a new directory, with one load per ``size`` interval."""
    load_id = unix_seconds(floor_time("arrived_at", size))
    PAGE_VIEWS.read(spark, source).withColumn("load", load_id).write.partitionBy(
        "load"
    ).parquet(loads)


def merge_user_counts(spark: SparkSession, loads: str, table: str) -> DataFrame:
    """Incrementally update each user's URL count and latest ``seq``, writing only the users present in each load."""

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.sum("cnt").alias("cnt"), F.max("last_seq").alias("last_seq")
        )

    target_table = LayeredTable(spark, table, aggregate_by_user)
    merged_loads = target_table.notes().get("loads", [])
    for load_name, clicks_df in _read_new_loads(spark, loads, merged_loads):
        merged_loads = [*merged_loads, load_name]
        updates_df = clicks_df.selectExpr(
            "user_id", "int(url IS NOT NULL) AS cnt", "seq AS last_seq"
        )
        target_table.add(aggregate_by_user(updates_df), notes={"loads": merged_loads})
    return (
        aggregate_by_user(target_table.layers())
        if merged_loads
        else from_rows(spark, [], "user_id string, cnt long, last_seq long")
    )


def merge_resent_clicks(
    spark: SparkSession, loads: str, table: str, set_aside: str
) -> DataFrame:
    """Upsert deduplicated clicks with their occurrence counts, quarantining null timestamps in ``set_aside``."""
    schema = "seq long, user_id string, url string, ts timestamp, copies long"
    target_table = MergedTable(
        spark, table, schema, {"seq": F.min, "copies": F.sum}, part=_floor_to_hour("ts")
    )
    for load_name, clicks_df in _read_new_loads(spark, loads, target_table.loads()):
        append_batch(clicks_df.where("ts IS NULL"), set_aside, load_name)
        target_table.merge_load(
            load_name,
            clicks_df.where("ts IS NOT NULL")
            .drop("arrived_at")
            .withColumn("copies", lit(1)),
        )
    return target_table.read()


def merge_hourly_url_counts(spark: SparkSession, loads: str, table: str) -> DataFrame:
    """Upsert hourly view counts per URL. Late clicks update past hours; unaffected partitions are not rewritten."""
    schema = (
        "url string, window_start timestamp, cnt long, loads long, last_load timestamp"
    )
    merge_aggs = {"cnt": F.sum, "loads": F.sum, "last_load": F.max}
    target_table = MergedTable(
        spark, table, schema, merge_aggs, part=_floor_to_hour("window_start")
    )
    for load_name, clicks_df in _read_new_loads(spark, loads, target_table.loads()):
        grouped = clicks_df.dropna(subset=["url", "ts"]).groupBy(
            "url", floor_time("ts", _HOUR).alias("window_start")
        )
        last_load = floor_time(F.max("arrived_at"), _HOUR).alias("last_load")
        target_table.merge_load(
            load_name,
            grouped.agg(count("*").alias("cnt"), lit(1).alias("loads"), last_load),
        )
    return target_table.read()


def summarize_url_visitors(spark: SparkSession, source: str, summaries: str) -> None:
    """Write a HyperLogLog sketch of visitors per URL and hour, replacing the ``summaries`` table."""
    clicks_df = PAGE_VIEWS.read(spark, source).dropna(subset=["user_id", "url", "ts"])
    grouped = clicks_df.groupBy("url", floor_time("ts", _HOUR).alias("hour_start"))
    replace_table(grouped.agg(hll_sketch("user_id").alias("visitors")), summaries)


def roll_up_url_visitors(spark: SparkSession, summaries: str, output: str) -> DataFrame:
    """Estimate distinct visitors per URL and UTC day by merging the hourly sketches."""
    grouped = (
        VersionedTable(spark, summaries)
        .read()
        .groupBy("url", floor_time("hour_start", "1 day").alias("day_start"))
    )
    daily_df = grouped.agg(
        expr("int(count(*)) AS active_hours"),
        merged_distinct_count("visitors").alias("visitors"),
    )
    return replace_table(daily_df, output)


def _read_new_loads(
    spark: SparkSession, loads_path: str, merged_loads: Collection[str]
) -> Iterator[tuple[str, DataFrame]]:
    for load_name in Folder(spark, loads_path).names():
        if load_name not in merged_loads:
            yield load_name, PAGE_VIEWS.read(spark, f"{loads_path}/{load_name}")


def _floor_to_hour(time_col: str) -> Column:
    return unix_seconds(floor_time(time_col, _HOUR))
