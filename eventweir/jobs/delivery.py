"""Jobs that write clicks to external stores. Each task opens its own connection with ``client(**settings)``."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, to_json

from eventweir.operators.parsing import (
    get_invalid_lines,
    get_valid_clicks,
    parse_clicks,
)
from eventweir.session import parallelism
from eventweir.sinks import stores
from eventweir.sinks.tables import append_batch, append_new_rows
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS, read_lines
from eventweir.streaming.run import StreamRun


def publish_lines(
    spark: SparkSession,
    source: str,
    topic: str,
    client: Callable,
    settings: Mapping[str, Any],
) -> None:
    """Publish each line from a directory of text files to a topic, with at-least-once delivery."""
    stores.write_messages(
        read_lines(spark, source), topic, "line", partial(client, **settings)
    )


def insert_visits(
    spark: SparkSession,
    source: str,
    table: str,
    client: Callable,
    settings: Mapping[str, Any],
    delivery: str | None = None,
    writers: int = stores.NUM_WRITERS,
    batch_rows: int = stores.BATCH_ROWS,
    retries: int = stores.MAX_RETRIES,
    placeholder: str = "?",
) -> None:
    """Insert the user and URL of each stored click into a relational table, in batches and with retries.

    Rerunning a failed job with the same ``delivery`` id inserts only the missing rows.
    """
    visits = PAGE_VIEWS.read(spark, source).select("seq", "user_id", "url")
    connect = partial(client, **settings)
    stores.write_rows(
        visits,
        table,
        connect,
        delivery or uuid.uuid4().hex,
        writers,
        batch_rows,
        retries,
        placeholder,
    )


def upsert_latest_urls(
    spark: SparkSession,
    source: str,
    map_name: str,
    client: Callable,
    settings: Mapping[str, Any],
    run: StreamRun,
) -> None:
    """Upsert each user's latest URL, by arrival order, into a hash in a key-value store."""

    def write_batch(clicks: DataFrame, batch_id: int) -> None:
        stores.write_hash(
            clicks, map_name, "user_id", "url", partial(client, **settings)
        )

    run.each_batch(
        run.events(spark, PAGE_VIEWS, source).select("seq", "user_id", "url"),
        write_batch,
        cache=False,
    )


def index_clicks(
    spark: SparkSession,
    source: str,
    index: str,
    set_aside: str,
    client: Callable,
    settings: Mapping[str, Any],
) -> None:
    """Write one ``{user: url}`` document per stored click to a search index, quarantining clicks without a user."""
    clicks = PAGE_VIEWS.read(spark, source)
    append_new_rows(clicks.where("user_id IS NULL"), set_aside)
    document = to_json(create_map("user_id", "url"))
    stores.write_documents(
        clicks.where("user_id IS NOT NULL"),
        index,
        document,
        partial(client, **settings),
    )


def record_urls(
    spark: SparkSession,
    source: str,
    table: str,
    client: Callable,
    settings: Mapping[str, Any],
    row_key: str = "rowkey",
    family: str = "info",
) -> None:
    """Write each clicked URL to a single row of a wide-column store, as a column qualifier with the value 1."""
    clicks = PAGE_VIEWS.read(spark, source)
    stores.write_cells(
        clicks,
        table,
        lit(row_key),
        family,
        col("url"),
        lit("1"),
        partial(client, **settings),
    )


def deliver_clicks(
    spark: SparkSession,
    source: str,
    client: Callable,
    settings: Mapping[str, Any],
    run: StreamRun,
    size: int = 10,
) -> None:
    """Stream clicks to an external writer, flushing every ``size`` rows, with no data loss across restarts."""
    # A replayed micro-batch must produce the same flush batches, even if the cluster has been resized.
    writers = run.remembered(spark, "writers", lambda: parallelism(spark))

    def write_batch(clicks: DataFrame, batch_id: int) -> None:
        stores.write_buffered(clicks, size, writers, partial(client, **settings))

    run.each_batch(
        run.events(spark, PAGE_VIEWS, source).select("seq", "user_id", "url", "ts"),
        write_batch,
        cache=False,
    )


def deliver_click_log(
    spark: SparkSession,
    source: str,
    quarantine: str,
    topic_client: Callable,
    topic_settings: Mapping[str, Any],
    table_client: Callable,
    table_settings: Mapping[str, Any],
    index_client: Callable,
    index_settings: Mapping[str, Any],
    cells_client: Callable,
    cells_settings: Mapping[str, Any],
    run: StreamRun,
    target: str = "clicks",
    writers: int = stores.NUM_WRITERS,
    placeholder: str = "?",
) -> None:
    """Stream a click log to a topic, a relational table, a search index and a wide-column table.

    All four sinks are named ``target``. The topic receives every line; the others receive only valid clicks. If a
    sink fails, the job stops and replays the micro-batch on restart. Only topic messages can be duplicated by a
    replay, so they are written last.
    """
    # A replayed micro-batch must produce the same transactions with the same ids.
    delivery_id, writers = run.remembered(
        spark, "delivery", lambda: [uuid.uuid4().hex, writers]
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        append_batch(get_invalid_lines(lines), quarantine, batch_id)
        clicks = get_valid_clicks(lines).drop("ts")
        document = to_json(create_map("user_id", "url"))
        connect = partial(table_client, **table_settings)
        stores.write_rows(
            clicks, target, connect, delivery_id, writers, placeholder=placeholder
        )
        stores.write_documents(
            clicks, target, document, partial(index_client, **index_settings)
        )
        cell = lit("rowkey"), "info", col("url"), lit("1")
        stores.write_cells(
            clicks, target, *cell, partial(cells_client, **cells_settings)
        )
        stores.write_messages(
            lines, target, "line", partial(topic_client, **topic_settings)
        )

    run.each_batch(parse_clicks(run.events(spark, CLICK_LINES, source)), write_batch)
