"""Tests that task count scales with input size, keeping rows per task bounded without changing results."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from eventweir.jobs.sql import run_changelog_sql
from eventweir.operators.measures import (
    PartialAggregation,
    RowMeasure,
    WindowMeasure,
    window_apply,
)
from eventweir.operators.sql import GroupedQuery, register_aggregate
from eventweir.operators.windows import views_per_visitor
from eventweir.plans.skew import SLICE_ROWS_SETTING
from eventweir.queries.sql import _join_urls
from eventweir.session import with_settings
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.streaming.operators import QueryChangelogOperator
from tests.helpers import assert_rows, get_physical_plan, to_tuples

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with with_settings(spark, {"spark.eventweir.taskRows": str(TASK_ROWS)}):
        yield


def clicks(spark, num_rows):
    """Generate clicks before and after the epoch. A third belong to one user; some have a null user or timestamp."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 40, 1)) AS user_id",
        "timestamp_millis(if(id % 50 = 0, NULL, hash(id) % 400)) AS ts",
        "id % 4 + 1 AS views",
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 2), (10, 3), (10, 9), (10, 10)])
@pytest.mark.parametrize(("rows", "weight"), [(500, None), (2_000, "views")])
def test_visitors_are_counted_in_tasks_of_bounded_size(
    spark, size, slide, rows, weight
):
    df = clicks(spark, rows)
    windows = defaultdict(list)
    for user, event_time, views in to_tuples(df.dropna(subset="ts")):
        for start in range(event_time - event_time % slide, event_time - size, -slide):
            windows[start] += [user] * (views if weight else 1)
    result = views_per_visitor(df, "user_id", size, slide, weight).drop(
        "views_per_visitor"
    )
    _, num_tasks, pre_shuffle_plan = re.split(
        r"hashpartitioning\(.*user_id.*, (\d+)\)", get_physical_plan(result)
    )
    assert int(num_tasks) >= rows / TASK_ROWS
    assert "Expand" not in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert_rows(
        result,
        [
            (ts, ts + size, len(users), len(set(users) - {None}))
            for ts, users in windows.items()
        ],
    )


def test_changelog_for_single_key_spans_multiple_partitions(spark):
    df = spark.range(1_000).selectExpr(
        "id AS seq",
        "string(NULL) AS key",
        "if(id < 200, NULL, id) AS value",
        "timestamp_millis(id DIV 100) AS ts",
    )
    operator = QueryChangelogOperator(
        GroupedQuery(
            "SELECT key, max(value) FROM loads GROUP BY key", "loads", "key", "value"
        )
    )
    changelog_df = operator.evaluate(df)
    retractions = [
        (None, load, "-U", 100 * load - 1 if load > 2 else None)
        for load in range(2, 10)
    ]
    updates = [(None, load, "+U", 100 * load + 99) for load in range(2, 10)]
    assert_rows(changelog_df, [(None, 0, "+I", None), *retractions, *updates])
    assert_rows(operator.summarize(df, changelog_df), [(None, 9, 999)])
    assert len(set(to_tuples(changelog_df.select(spark_partition_id())))) > 4


def test_streaming_aggregate_processes_hot_key_in_slices(spark, landing, output, run):
    def join_urls_with_limit(urls):
        if len(urls) > 300:
            raise MemoryError(f"{len(urls)} values in one call")
        return _join_urls(urls)

    urls = [(None, "", f"/{i}")[i % 3] for i in range(1_800)]
    feed = landing(PAGE_VIEWS)
    feed.land(*((None, url, None, i // 900) for i, url in enumerate(urls)))
    feed.close()
    register_aggregate(spark, "few", "string", join_urls_with_limit)
    query = "SELECT user_id, few(position, url) FROM clicks GROUP BY user_id"
    with with_settings(spark, {SLICE_ROWS_SETTING: "10"}):
        run_changelog_sql(
            spark,
            feed.path,
            query,
            "user_id",
            "url",
            output,
            run,
            load=1,
            may_begin="url != ''",
        )
    first_trail, full_trail = (
        ", ".join(url or "" for url in urls[2:end]) for end in (900, 1_800)
    )
    expected = [
        (None, 0, "+I", first_trail),
        (None, 1, "-U", first_trail),
        (None, 1, "+U", full_trail),
    ]
    assert_rows(read_table(spark, output).drop("revision"), expected)


@pytest.mark.parametrize("rows", [500, 2_000])
def test_measures_run_in_tasks_of_bounded_size(spark, rows):
    df = spark.range(rows, numPartitions=2).selectExpr(
        "id DIV 2 AS url", "id AS user_id", "timestamp_millis(7) AS ts"
    )
    count = RowMeasure("cnt long", lambda: 0, lambda acc, row: acc + 1)
    partition_id = WindowMeasure(
        "task int", lambda _: (TaskContext.get().partitionId(),)
    )
    task_counts = to_tuples(
        window_apply(df, ["url"], ["user_id"], [count, partition_id], 10, 5).select(
            "task", "cnt"
        )
    )
    assert (
        max(Counter(task for task, cnt in task_counts for _ in range(cnt)).values())
        < 2 * TASK_ROWS
    )

    result = window_apply(
        df,
        ["url"],
        ["user_id"],
        [count],
        10,
        5,
        PartialAggregation("user_id", {"cnt": F.sum}),
    )
    _, merge_tasks, _, partial_tasks, pre_shuffle_plan = re.split(
        r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(result)
    )
    assert min(int(merge_tasks), int(partial_tasks)) >= 2 * rows / TASK_ROWS
    assert "Aggregate" not in pre_shuffle_plan
    assert_rows(
        result,
        [(url, start, start + 10, 2) for url in range(rows // 2) for start in (0, 5)],
    )
