"""Dry runs of the delivery jobs against fake stores, returning each store's resulting contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json

from eventweir.jobs import delivery
from eventweir.operators.routing import union_feeds
from eventweir.queries.fragments import PARSED_LINES
from eventweir.sinks import standins
from eventweir.sinks.files import text_files
from eventweir.sources.feeds import CLICK_LINES, PAGE_VIEWS
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay

# The name of the target topic, table, map or index.
_TARGET = "clicks"


def click_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the click log from text files to a topic and return the topic's messages."""
    broker = _create_fake_store(spark, standins.Broker)
    with text_files(CLICK_LINES.stored_in(spark, data_dir)) as source:
        delivery.publish_lines(spark, source, _TARGET, broker.client, broker.settings)
    return broker.read()


CLICK_LINES_TO_TOPIC_SQL = "SELECT 'clicks' AS topic, NULL::VARCHAR AS message_key, line AS payload FROM click_lines"


def clicks_to_relational_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the user and URL of every click into a relational table and return its rows."""
    table = _create_fake_store(spark, standins.FakeVisitTable)
    delivery.insert_visits(
        spark, PAGE_VIEWS.path_in(data_dir), _TARGET, table.client, table.settings
    )
    return table.read()


CLICKS_TO_RELATIONAL_TABLE_SQL = "SELECT user_id, url FROM page_views"


def stream_latest_url_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the click stream into a key-value store and return each user's most recently received URL."""
    store = _create_fake_store(spark, standins.FakeKeyValueStore)
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        delivery.upsert_latest_urls(
            spark, replay.source, _TARGET, store.client, store.settings, replay.run
        )
    return store.read().toDF("map_name", "user_id", "url")


STREAM_LATEST_URL_UPSERT_SQL = """
SELECT 'clicks' AS map_name, user_id, arg_max(url, seq) AS url
FROM page_views WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id"""


def clicks_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one JSON document per click to a search index and return each document with its single field."""
    index = _create_fake_store(spark, standins.FakeSearchIndex)
    quarantine_dir = create_work_folder(spark, "set-aside")
    delivery.index_clicks(
        spark,
        PAGE_VIEWS.path_in(data_dir),
        _TARGET,
        quarantine_dir,
        index.client,
        index.settings,
    )
    field = explode(from_json("document", "map<string, string>")).alias(
        "field_name", "field_value"
    )
    return index.read().select("index_name", field, "document")


def urls_to_wide_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every distinct URL to a single row of a wide-column store and return its cells."""
    store = _create_fake_store(spark, standins.FakeWideColumnStore)
    delivery.record_urls(
        spark, PAGE_VIEWS.path_in(data_dir), _TARGET, store.client, store.settings
    )
    return store.read()


URLS_TO_WIDE_ROW_SQL = """
SELECT DISTINCT 'rowkey' AS row_key, 'info' AS family, url AS qualifier, '1' AS cell_value
FROM page_views WHERE url IS NOT NULL"""


def stream_buffered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush the click stream to an external writer in batches of ten and return each row with its batch."""
    writer = _create_fake_store(spark, standins.FakeClickWriter)
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        delivery.deliver_clicks(
            spark, replay.source, writer.client, writer.settings, replay.run
        )
    return writer.read()


def stream_click_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the click log out to a topic, relational table, search index and wide-column store; return all entries."""
    connection_classes = (
        standins.Broker,
        standins.FakeVisitTable,
        standins.FakeSearchIndex,
        standins.FakeWideColumnStore,
    )
    stores = [
        _create_fake_store(spark, connection_cls)
        for connection_cls in connection_classes
    ]
    connection_args = (
        arg for store in stores for arg in (store.client, store.settings)
    )
    with Replay(spark, data_dir, CLICK_LINES) as replay:
        delivery.deliver_click_log(
            spark,
            replay.source,
            replay.folder("quarantine"),
            *connection_args,
            replay.run,
        )
    topic, table, index, cells = (store.read() for store in stores)
    entries = {
        "topic": topic.select("message_key", "payload"),
        "table": table,
        "index": index.select(explode(from_json("document", "map<string, string>"))),
        "cells": cells.select("qualifier", "cell_value"),
    }
    normalized = {
        store_name: df.toDF("entry_name", "entry_value")
        for store_name, df in entries.items()
    }
    return union_feeds(normalized).withColumnRenamed("feed", "store")


STREAM_CLICK_LOG_DELIVERY_SQL = f"""
WITH clicks AS (SELECT * FROM {PARSED_LINES} WHERE ms IS NOT NULL)
SELECT 'topic' AS store, NULL::VARCHAR AS entry_name, line AS entry_value FROM click_lines
UNION ALL SELECT unnest(['table', 'index']), user_id, url FROM clicks
UNION ALL SELECT DISTINCT 'cells', url, '1' FROM clicks"""


def _create_fake_store(
    spark: SparkSession, connection_cls: type[standins.RecordingConnection]
) -> standins.FakeStore:
    return standins.FakeStore(
        spark, connection_cls, create_work_folder(spark, "stand-in")
    )
