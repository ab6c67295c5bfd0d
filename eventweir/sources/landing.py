"""Streaming sources that recursively read landing folders, where files land in arrival order.

A stream cannot distinguish an idle source from the end of its input. A producer signals completion with
``close_feed``, and event-time jobs then flush all remaining state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamReader

from eventweir.sources.feeds import Feed
from eventweir.storage import Folder

FEED_CLOSED_COLUMN = "feed_closed"


def stream_feed(
    spark: SparkSession, feed: Feed, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's rows, including any close marker: a row with only ``FEED_CLOSED_COLUMN`` set."""
    if entries := Folder(spark, folder).names():
        feed.check(spark, f"{folder}/{entries[0]}")
    stream = (
        _create_stream_reader(spark, files_per_batch)
        .schema(f"{feed.schema}, {FEED_CLOSED_COLUMN} boolean")
        .parquet(folder)
    )
    return stream.withColumn(
        FEED_CLOSED_COLUMN, col(FEED_CLOSED_COLUMN).eqNullSafe(True)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming UTF-8 text files into a ``line`` column."""
    return _create_stream_reader(spark, files_per_batch).text(folder).toDF("line")


def close_feed(spark: SparkSession, feed: Feed, folder: str) -> None:
    """Write a close marker to signal the end of input, so that jobs can close their remaining windows."""
    marker_df = spark.range(1, numPartitions=1).select(
        lit(True).alias(FEED_CLOSED_COLUMN)
    )
    empty_df = spark.createDataFrame([], feed.schema).limit(0)
    empty_df.unionByName(marker_df, allowMissingColumns=True).write.mode(
        "append"
    ).parquet(folder)


def stream_heartbeat(spark: SparkSession) -> DataFrame:
    """Stream one ``_pulse`` row per trigger. Union it with a feed to run micro-batches while the feed is idle."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_stream.selectExpr("value AS _pulse")


def drop_close_marker(stream: DataFrame) -> DataFrame:
    """Drop the close marker and its column, for jobs that have no buffered state to flush."""
    return stream.where(~col(FEED_CLOSED_COLUMN)).drop(FEED_CLOSED_COLUMN)


def drop_incomplete_events(stream: DataFrame, *required_cols: str) -> DataFrame:
    """Drop events with a null in any of ``required_cols``, keeping the close marker."""
    return stream.where(
        col(FEED_CLOSED_COLUMN)
        | expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
