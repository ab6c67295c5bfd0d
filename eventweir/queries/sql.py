"""Spark SQL queries over the click feed, some using user-defined functions."""

from __future__ import annotations

from itertools import dropwhile
from operator import not_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.text import split_fields_sql, string_hash31_sql
from eventweir.functions.time import floor_time
from eventweir.jobs.sql import (
    run_changelog_sql,
    run_closing_sql,
    run_inserting_sql,
    run_revising_sql,
    run_updating_sql,
)
from eventweir.operators.sql import (
    GroupedQuery,
    as_table,
    register_aggregate,
    register_function,
)
from eventweir.queries.fragments import (
    CLICKS,
    with_cumulative_windows,
    floor_to_multiple,
    split_text,
    with_windows,
)
from eventweir.sinks.tables import read_latest, read_revised, read_table
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.streaming.replay import Replay

_HOURLY_COUNTS = """
    SELECT user_id, window.start AS window_start, window.end AS window_end, count(url) AS cnt
    FROM clicks GROUP BY user_id, window(ts, '1 hour')"""

# Derive a click's cumulative windows from its sliding windows by keeping those that end within its period.
_CUMULATIVE_COUNTS = """
    SELECT user_id, window_start, window.end AS window_end, count(url) AS cnt
    FROM (SELECT user_id, url, window(ts, '{size} seconds', '{step} seconds'),
                 timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), {size})) AS window_start
          FROM clicks)
    WHERE unix_seconds(window.end) - unix_seconds(window_start) <= {size}
    GROUP BY user_id, window_start, window"""

_TRAILS = "SELECT user_id, url_trail(position, url) FROM clicks GROUP BY user_id"


def sql_visit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each visit's URL and user from a table registered with a custom name and column aliases."""
    as_table(
        PAGE_VIEWS.stored_in(spark, data_dir),
        "visits",
        columns={"visitor": "user_id", "page": "url"},
    )
    return spark.sql("SELECT page AS url, visitor AS user_id FROM visits")


SQL_VISIT_LIST_SQL = "SELECT url, user_id FROM page_views"


def stream_sql_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shared guest account's visits with an append-only streaming query."""
    query = "SELECT url, user_id FROM clicks WHERE user_id = 'guest'"
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        run_inserting_sql(spark, replay.source, query, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_SQL_USER_VISITS_SQL = (
    "SELECT url, user_id FROM page_views WHERE user_id = 'guest'"
)


def stream_sql_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final per-user URL counts from a non-windowed streaming aggregation."""
    query = "SELECT user_id, count(url) AS cnt FROM clicks GROUP BY user_id"
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        run_updating_sql(spark, replay.source, query, replay.output, replay.run)
    return read_latest(spark, replay.output, ["user_id"])


STREAM_SQL_USER_COUNTS_SQL = (
    "SELECT user_id, count(url) AS cnt FROM page_views GROUP BY user_id"
)


def sql_hourly_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count URL visits per user per hour."""
    as_table(PAGE_VIEWS.stored_in(spark, data_dir), "clicks", event_time="ts")
    return spark.sql(_HOURLY_COUNTS)


SQL_HOURLY_USER_COUNTS_SQL = f"""
SELECT user_id, window_start, window_end, count(url) AS cnt FROM {with_windows(CLICKS, 3_600_000)} GROUP BY ALL"""


def stream_sql_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's hourly URL count once, when the streaming window closes. Late clicks may be dropped."""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        run_closing_sql(
            spark, replay.source, _HOURLY_COUNTS, replay.output, "1 hour", replay.run
        )
    return read_table(spark, replay.output)


def sql_top_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users per hour."""
    as_table(PAGE_VIEWS.stored_in(spark, data_dir), "clicks", event_time="ts")
    return spark.sql(f"""
        SELECT window_start, window_end, row_num, user_id, cnt
        FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_id NULLS LAST) AS row_num
              FROM ({_HOURLY_COUNTS}))
        WHERE row_num <= 3""")


SQL_TOP_USERS_HOURLY_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_id NULLS LAST)::INTEGER AS row_num,
       user_id, cnt
FROM ({SQL_HOURLY_USER_COUNTS_SQL}) QUALIFY row_num <= 3"""


def sql_cumulative_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count URL visits per user in 1-hour cumulative windows with a 30-minute step."""
    as_table(PAGE_VIEWS.stored_in(spark, data_dir), "clicks", event_time="ts")
    return spark.sql(_CUMULATIVE_COUNTS.format(step=1_800, size=3_600))


SQL_CUMULATIVE_USER_COUNTS_SQL = f"""
SELECT user_id, window_start, window_end, count(url) AS cnt
FROM {with_cumulative_windows(CLICKS, 1_800_000, 3_600_000)} GROUP BY ALL"""


def stream_sql_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed URL visits per user in 10-second cumulative windows with a 5-second step."""
    query = _CUMULATIVE_COUNTS.format(step=5, size=10)
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        run_revising_sql(
            spark,
            replay.source,
            query,
            replay.output,
            "10 seconds",
            replay.run,
            key="user_id",
        )
    return read_revised(spark, replay.output)


STREAM_SQL_CUMULATIVE_COUNTS_SQL = f"""
SELECT user_id, window_start, window_end, count(url) AS cnt FROM {with_cumulative_windows(CLICKS, 5_000, 10_000)} GROUP BY ALL"""


def sql_user_hash_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each click's user ID with its hash code using a scalar UDF."""
    as_table(PAGE_VIEWS.stored_in(spark, data_dir), "clicks")
    _register_hash_label(spark)
    return spark.sql("SELECT seq, with_hash_code(user_id) AS label FROM clicks")


_HASH_LABELS = """
SELECT {kept}, {name} || ', hashCode: ' || ((code + 2147483648) % 4294967296 - 2147483648) AS label
FROM (SELECT *, [unicode({name}[place])::BIGINT FOR place IN generate_series(1, length({name}))] AS points,
             flatten([if(point < 65536, [point], [55232 + point // 1024, 56320 + point % 1024])
                      FOR point IN points]) AS units,
             list_reduce(units, lambda code, unit: (code * 31 + unit) % 4294967296, 0::BIGINT) AS code
      FROM {rows})"""
SQL_USER_HASH_LABEL_SQL = _HASH_LABELS.format(
    kept="seq", name="user_id", rows="page_views"
)


def sql_split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each comma-separated user list into one row per name using a table-valued function."""
    as_table(PAGE_VIEWS.stored_in(spark, data_dir), "clicks")
    _register_name_splitter(spark)
    return spark.sql(
        "SELECT seq, place + 1 AS pos, name AS split_user FROM clicks, LATERAL split_names(user_id)"
    )


SQL_SPLIT_USERS_SQL = f"""
SELECT seq, generate_subscripts(names, 1)::INTEGER AS pos, unnest(names) AS split_user
FROM (SELECT seq, {split_text("user_id", ",")} AS names FROM page_views)"""


def stream_sql_name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode and label each streamed click's user list, using table-valued and scalar functions in one query."""
    _register_name_splitter(spark)
    _register_hash_label(spark)
    query = """
        SELECT seq, place + 1 AS pos, name AS split_user, with_hash_code(name) AS label
        FROM clicks, LATERAL split_names(user_id)"""
    with Replay(spark, data_dir, PAGE_VIEWS) as replay:
        run_inserting_sql(spark, replay.source, query, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_SQL_NAME_LABELS_SQL = _HASH_LABELS.format(
    kept="seq, pos, split_user", name="split_user", rows=f"({SQL_SPLIT_USERS_SQL})"
)


def sql_user_url_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's URLs in arrival order using a user-defined aggregate function."""
    register_aggregate(spark, "url_trail", "string", _join_urls)
    query = GroupedQuery(_TRAILS, "clicks", "user_id", "url")
    clicks = PAGE_VIEWS.stored_in(spark, data_dir)
    return query.in_arrival_order(clicks, may_begin=col("url") != "").toDF(
        "user_id", "trail"
    )


SQL_USER_URL_TRAIL_SQL = """
SELECT user_id, coalesce(string_agg(coalesce(url, ''), ', ' ORDER BY seq) FILTER (seq >= first_seq), '') AS trail
FROM (SELECT *, min(seq) FILTER (url != '') OVER (PARTITION BY user_id) AS first_seq FROM page_views)
GROUP BY user_id"""


def stream_sql_trail_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit inserts, retractions and updates for each user's concatenated URLs after every hourly streaming load."""
    register_aggregate(spark, "url_trail", "string", _join_urls)
    with Replay(
        spark, data_dir, PAGE_VIEWS, order=[floor_time("arrived_at", "1 hour"), "seq"]
    ) as replay:
        run_changelog_sql(
            spark,
            replay.source,
            _TRAILS,
            "user_id",
            "url",
            replay.output,
            replay.run,
            may_begin="url != ''",
        )
    return read_table(spark, replay.output).selectExpr(
        "user_id", "ts AS load_start", "op", "url AS trail"
    )


STREAM_SQL_TRAIL_CHANGELOG_SQL = f"""
WITH clicks AS (
    SELECT *, bool_or(url != '') OVER (PARTITION BY user_id ORDER BY load_ms, seq) AS has_begun
    FROM (SELECT *, {floor_to_multiple("epoch_ms(arrived_at)", 3_600_000)} AS load_ms FROM page_views)),
trails AS (
    SELECT loads.user_id, epoch_ms(loads.load_ms) AS load_start,
           coalesce(string_agg(coalesce(url, ''), ', ' ORDER BY clicks.load_ms, seq) FILTER (has_begun), '') AS trail
    FROM (SELECT DISTINCT user_id, load_ms FROM clicks) loads
    JOIN clicks ON clicks.user_id IS NOT DISTINCT FROM loads.user_id AND clicks.load_ms <= loads.load_ms
    GROUP BY loads.user_id, loads.load_ms),
versions AS (SELECT *, lag(trail) OVER (PARTITION BY user_id ORDER BY load_start) AS old_trail FROM trails)
SELECT user_id, load_start, '+I' AS op, trail FROM versions WHERE old_trail IS NULL
UNION ALL SELECT user_id, load_start, '-U', old_trail FROM versions WHERE old_trail != trail
UNION ALL SELECT user_id, load_start, '+U', trail FROM versions WHERE old_trail != trail"""


def _register_hash_label(spark: SparkSession) -> None:
    body = f"text || ', hashCode: ' || {string_hash31_sql('text')}"
    register_function(spark, "with_hash_code(text STRING)", "STRING", body)


def _register_name_splitter(spark: SparkSession) -> None:
    body = f"SELECT posexplode({split_fields_sql('names', ',')})"
    register_function(
        spark, "split_names(names STRING)", "TABLE (place INT, name STRING)", body
    )


def _join_urls(urls: pa.Array) -> str:
    """Join URLs with commas, dropping leading null or empty values and keeping later ones as empty strings."""
    return ", ".join(url or "" for url in dropwhile(not_, urls.to_pylist()))
