"""Every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from eventweir.queries import (
    delivery,
    ingest,
    learning,
    logins,
    navigation,
    routing,
    running,
    timers,
    windows,
    words,
)
from tests.helpers import list_queries, assert_matches_definition, losing_executors
from tests.odd_tables import write_edge_case_tables

SQL_DEFINED_CASES = [
    pytest.param(query, sql, id=query.__name__) for query, sql in list_queries() if sql
]
BATCH_CASES = [case for case in SQL_DEFINED_CASES if not case.id.startswith("stream_")]


@pytest.mark.parametrize(("query", "sql"), BATCH_CASES)
def test_matches_sql_on_stored_tables(spark, small_tables, query, sql):
    assert_matches_definition(spark, query, sql, small_tables)


@pytest.mark.parametrize(("query", "sql"), SQL_DEFINED_CASES)
def test_matches_sql_on_edge_cases_with_sliced_hot_keys(
    spark, odd_tables, tiny_slices, query, sql
):
    assert_matches_definition(spark, query, sql, odd_tables)


@pytest.mark.parametrize(
    "query",
    [
        delivery.clicks_to_relational_table,
        running.most_active_user_so_far,
        running.stream_occurrence_numbers,
        timers.periodic_views_by_arrival,
        windows.stream_top_urls,
    ],
    ids=lambda query: query.__name__,
)
def test_executor_loss_does_not_change_results(spark, odd_tables, tiny_slices, query):
    with losing_executors(spark) as losses:
        assert_matches_definition(spark, query, dict(list_queries())[query], odd_tables)
    assert losses


@pytest.mark.parametrize(
    "query",
    [
        ingest.user_count_table_merge,
        learning.order_timeout_risk,
        logins.login_failure_rings,
        logins.transition_table_matches,
        navigation.url_navigation_rank,
        routing.split_clicks_by_filters,
        windows.stream_views_per_visitor,
        words.stream_word_totals,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    write_edge_case_tables(tmp_path, rows=0)
    assert query(spark, str(tmp_path)).collect() == []
