"""Tests for queries without an exact expected output, checked against invariants or a brute-force implementation."""

import json
import time
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from eventweir.queries import (
    delivery,
    estimates,
    logins,
    navigation,
    routing,
    timers,
    windows,
)
from eventweir.queries.fragments import CLICKS, PARSED_LINES, with_windows
from eventweir.queries.lateness import LINE_WINDOW_CLOSING_REPORT_SQL
from eventweir.queries.sql import stream_sql_closed_hours
from tests.helpers import assert_rows, run_duckdb_query, to_tuples


@pytest.fixture(params=["stored", "odd"])
def data_dir(request):
    if request.param == "stored":
        return request.getfixturevalue("medium_tables")
    request.getfixturevalue("tiny_slices")
    return request.getfixturevalue("odd_tables")


def sql(data_dir, query):
    return to_tuples(run_duckdb_query(data_dir, query))


def test_search_documents_are_single_field_json_objects(spark, data_dir):
    index = delivery.clicks_to_search_index(spark, data_dir)
    expected = sql(
        data_dir, "SELECT 'clicks', user_id, url FROM page_views WHERE user_id NOTNULL"
    )
    assert_rows(index.drop("document"), expected)
    assert all(
        json.loads(document) == {name: value}
        for _, name, value, document in to_tuples(index)
    )


def test_buffered_delivery_writes_all_clicks_and_flushes_at_capacity(spark, data_dir):
    delivered = delivery.stream_buffered_delivery(spark, data_dir)
    assert_rows(
        delivered.drop("flush_id"),
        sql(data_dir, f"SELECT seq, user_id, url, ts FROM {CLICKS}"),
    )
    flush_sizes = Counter(
        flush_id for (flush_id,) in to_tuples(delivered.select("flush_id"))
    )
    assert None not in flush_sizes
    assert max(flush_sizes.values()) == 10


def test_rebalance_distributes_rows_evenly(spark, data_dir):
    rebalanced = routing.rebalance_clicks(spark, data_dir)
    clicks = sql(data_dir, f"SELECT seq, user_id, url, ts FROM {CLICKS}")
    assert_rows(rebalanced.drop("slot"), clicks)
    slot_sizes = Counter(slot for (slot,) in to_tuples(rebalanced.select("slot")))
    assert sorted(slot_sizes) == list(range(8))
    assert all(abs(size - len(clicks) / 8) <= 2 for size in slot_sizes.values())


def test_bucket_counts_are_complete_and_only_late_clicks_trigger_extra_reports(
    spark, data_dir
):
    expected = sql(
        data_dir,
        f"""SELECT url, start_ms, count(*), count(*) FILTER (seen >= start_ms + 10000)
            FROM (SELECT *, max(ms) OVER (ORDER BY seq) AS seen FROM {with_windows(CLICKS, 10_000)} WHERE url NOTNULL)
            GROUP BY ALL""",
    )
    buckets = windows.stream_url_bucket_counts(spark, data_dir)
    assert_rows(
        buckets.drop("reports"),
        [(url, start, start + 10_000, cnt) for url, start, cnt, _ in expected],
    )
    max_reports = {
        (url, start): min(cnt, late_cnt + 1) for url, start, cnt, late_cnt in expected
    }
    assert all(
        1 <= reports <= max_reports[url, start]
        for url, start, _, _, reports in to_tuples(buckets)
    )


def test_streaming_log_counts_drop_only_late_clicks(spark, data_dir):
    total_counts = Counter(
        sql(
            data_dir,
            f"SELECT user_id, start_ms FROM {with_windows(PARSED_LINES, 10_000)}",
        )
    )
    on_time_counts = Counter(
        {
            (user, start): cnt
            for user, start, _, cnt, _ in sql(data_dir, LINE_WINDOW_CLOSING_REPORT_SQL)
        }
    )
    rows = to_tuples(windows.stream_line_window_counts(spark, data_dir))
    actual = Counter({(user, start): cnt for user, start, _, cnt in rows})
    assert len(actual) == len(rows)
    assert on_time_counts <= actual <= total_counts


def test_closed_hourly_windows_drop_only_late_clicks(spark, data_dir):
    expected = sql(
        data_dir,
        f"""SELECT user_id, start_ms, count(url) FILTER (in_time), count(url), bool_or(in_time)
            FROM (SELECT *, max(ms) OVER (ORDER BY seq) < start_ms + 3600000 AS in_time
                  FROM {with_windows(CLICKS, 3_600_000)}) GROUP BY ALL""",
    )
    rows = to_tuples(stream_sql_closed_hours(spark, data_dir))
    actual = {(user, start): cnt for user, start, _, cnt in rows}
    assert len(actual) == len(rows)
    assert (
        {row[:2] for row in expected if row[4]}
        <= set(actual)
        <= {row[:2] for row in expected}
    )
    assert all(
        min_cnt <= actual.get((user, start), 0) <= max_cnt
        for user, start, min_cnt, max_cnt, _ in expected
    )


def test_estimated_visitors_per_window(spark, data_dir):
    expected = sql(
        data_dir,
        f"""SELECT window_start, window_end, count(*), count(DISTINCT user_id)
            FROM {with_windows(CLICKS, 3_600_000, 600_000)} WHERE user_id NOTNULL GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3]
        for row in to_tuples(estimates.stream_approx_unique_visitors(spark, data_dir))
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in expected}, rel=0.03)


def test_estimated_daily_visitors_per_url(spark, data_dir):
    expected = sql(
        data_dir,
        f"""SELECT url, window_start, count(DISTINCT hour(ts)), count(DISTINCT user_id)
            FROM {with_windows(CLICKS, 86_400_000)} WHERE user_id NOTNULL AND url NOTNULL GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3]
        for row in to_tuples(estimates.approx_url_visitor_rollup(spark, data_dir))
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in expected}, rel=0.03)


def test_frequent_urls_are_complete_and_within_error_bounds(spark, data_dir):
    clicks = sql(
        data_dir,
        f"SELECT start_ms, url FROM {with_windows(CLICKS, 3_600_000)} WHERE url NOTNULL",
    )
    counts = Counter(clicks)
    totals = Counter(hour for hour, _ in clicks)
    actual = to_tuples(estimates.approx_frequent_urls(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for hour, url, cnt, hour_cnt in actual:
        assert hour_cnt == totals[hour]
        assert counts[hour, url] >= 0.008 * hour_cnt
        assert abs(cnt - counts[hour, url]) <= 0.002 * hour_cnt


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays_by_hour = dict(
        sql(
            data_dir,
            f"""SELECT epoch_ms(arrived_at) // 3600000 * 3600000, list(epoch_ms(arrived_at) - ms)
                FROM {CLICKS} WHERE ms NOTNULL GROUP BY ALL""",
        )
    )
    actual = to_tuples(estimates.approx_arrival_delay_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        product(delays_by_hour, (500, 900, 990, 999))
    )
    for hour, permille, cnt, delay in actual:
        values = np.array(delays_by_hour[hour])
        rank = permille / 1000 * cnt
        tolerance = 0.0005 * cnt + 1
        assert cnt == len(values) and delay in values
        assert (values < delay).sum() <= rank + tolerance
        assert (values <= delay).sum() >= rank - tolerance


def test_failure_rings_match_breadth_first_search(spark, data_dir):
    ips_by_user = defaultdict(set)
    users_by_ip = defaultdict(set)
    failures_sql = "SELECT user_id, ip FROM login_events WHERE event_type = 'fail' AND user_id NOTNULL AND ip NOTNULL"
    for user, ip in sql(data_dir, failures_sql):
        ips_by_user[user].add(ip)
        users_by_ip[ip].add(user)
    expected, unvisited = [], set(ips_by_user)
    while unvisited:
        component, ips = [unvisited.pop()], set()
        for user in component:
            for ip in ips_by_user[user] - ips:
                ips.add(ip)
                component.extend(users_by_ip[ip] & unvisited)
                unvisited -= users_by_ip[ip]
        expected += [
            (user, min(component), len(component), len(ips)) for user in component
        ]
    assert_rows(logins.login_failure_rings(spark, data_dir), expected)


def test_navigation_rank_matches_power_iteration(spark, data_dir):
    transitions = sql(
        data_dir,
        """SELECT url, lead(url) OVER (PARTITION BY user_id ORDER BY ts, seq)
           FROM page_views WHERE user_id NOTNULL AND url NOTNULL AND ts NOTNULL""",
    )
    index_by_url = {
        url: index for index, url in enumerate({url for url, _ in transitions})
    }
    matrix = np.zeros((len(index_by_url), len(index_by_url)))
    for url, next_url in transitions:
        if next_url is not None:
            matrix[index_by_url[url], index_by_url[next_url]] += 1
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(index_by_url), 1 / len(index_by_url))
    for _ in range(20):
        scores = 0.15 / len(index_by_url) + 0.85 * scores @ matrix
    actual = dict(navigation.url_navigation_rank(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(index_by_url, scores)), rel=1e-10)


def test_wall_clock_timer_emits_follow_up_for_every_click(spark, odd_tables):
    records = to_tuples(timers.stream_wall_clock_follow_ups(spark, odd_tables))
    seqs = [seq for (seq,) in sql(odd_tables, "SELECT seq FROM page_views")]
    timestamps = {(kind, seq): ts for kind, ts, seq in records}
    assert len(records) == len(timestamps) == 2 * len(seqs)
    assert all(
        timestamps["follow_up", seq] - timestamps["arrival", seq] >= 10_000
        for seq in seqs
    )
    assert max(timestamps.values()) <= time.time() * 1_000


def test_final_wall_clock_reports_count_all_clicks(spark, odd_tables):
    start_ms = time.time() * 1_000
    reports = timers.stream_wall_clock_user_views(spark, odd_tables)
    totals = sql(
        odd_tables,
        "SELECT user_id, count(*) FROM page_views WHERE user_id NOTNULL GROUP BY ALL",
    )
    assert_rows(reports.drop("report_ts"), totals)
    assert all(
        start_ms + 10_000 <= report_ts <= time.time() * 1_000
        for _, _, report_ts in to_tuples(reports)
    )
