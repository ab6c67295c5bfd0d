"""Slicing and salting change how rows are partitioned without changing the result."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, pmod, sequence, when

from eventweir.operators.joins import history_join
from eventweir.operators.machines import _TransitionRecurrence
from eventweir.operators.timers import _PendingTimer
from eventweir.plans.search import with_count_at_most
from eventweir.plans.skew import SLICE_ROWS_SETTING, join_lookup
from eventweir.plans.timeline import SLICE, Timeline, max_fold, lowest, total
from eventweir.queries import joins, lateness, orders, running, sql, timers, windows
from eventweir.session import with_settings
from eventweir.sources.feeds import PAGE_VIEWS
from tests.helpers import assert_rows, get_physical_plan, to_tuples


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with key 0 in a third of the rows, a null key in a sixth, and some null values."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 1_000 + 1)
    value = when(col("id") % 7 != 0, pmod(F.hash("id"), lit(100)))
    return spark.range(num_rows).select(
        key.alias("key"), (col("id") * col("id")).alias("seq"), value.alias("value")
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(("inclusive", "backwards"), [(True, False), (False, True)])
def test_running_aggregates_match_native_window(
    spark, tiny_slices, keys, inclusive, backwards
):
    df = make_skewed_df(spark, 300)
    value = col("value")
    timeline = Timeline.of(df, keys, ["seq"])
    result = timeline.running(
        {"sum": total(value), "min": lowest(value), "max": max_fold(value)},
        inclusive,
        backwards,
    )
    window = Window.partitionBy(*keys).orderBy(desc("seq") if backwards else "seq")
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    assert timeline.is_sliced
    assert_rows(
        result.rows,
        to_tuples(
            df.select("*", *(agg(value).over(frame) for agg in (F.sum, F.min, F.max)))
        ),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_neighbours_match_lead_and_lag_across_slices(spark, tiny_slices, keys):
    df = make_skewed_df(spark, 301)
    offsets = (-5, -1, 0, 2, 5)
    result = Timeline.of(df, keys, ["seq"], reach=5).neighbours(
        {f"at {n}": (col("value"), n) for n in offsets}
    )
    window = Window.partitionBy(*keys).orderBy("seq")
    assert_rows(
        result.rows,
        to_tuples(
            df.select("*", *(lead("value", offset).over(window) for offset in offsets))
        ),
    )


def test_neighbours_rejects_offsets_beyond_reach(spark):
    timeline = Timeline.of(make_skewed_df(spark, 10), ["key"], ["seq"])
    with pytest.raises(ValueError, match="reach"):
        timeline.neighbours({"far": (col("value"), -2)})
    with pytest.raises(ValueError, match="reach"):
        timeline.where(col("value") > 1).neighbours({"next": (col("value"), 1)})


def test_only_hot_keys_are_split_into_small_slices(spark):
    slice_sizes = to_tuples(
        Timeline.of(make_skewed_df(spark, 120_000), ["key"], ["seq"])
        .frame.groupBy("key", SLICE)
        .count()
    )
    assert {key for key, slice_id, _ in slice_sizes if slice_id} == {0, None}
    assert max(size for *_, size in slice_sizes) < 120_000 / 20


def test_rows_with_equal_timestamps_are_sliced(spark):
    timeline = Timeline.of(
        make_skewed_df(spark, 120_000).withColumn("ts", lit(0)), ["key"], ["ts", "seq"]
    )
    assert (
        timeline.frame.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 120_000 / 20
    )


@pytest.mark.parametrize("values", [[5], [1, 3, 3, 7], [0, 2, 4, 5, 6, 8, 9]])
def test_binary_search(spark, values):
    probes_df = spark.range(-1, 11).withColumn("sorted", lit(values))
    result_df = with_count_at_most(
        probes_df, "found", "sorted", col("id"), len(values)
    ).drop("sorted")
    assert_rows(
        result_df,
        [(probe, sum(value <= probe for value in values)) for probe in range(-1, 11)],
    )


def test_filter_on_deep_binary_search_avoids_plan_explosion(spark):
    probes_df = spark.range(3).withColumn("sorted", sequence(lit(0), col("id")))
    result_df = with_count_at_most(
        probes_df, "found", "sorted", col("id"), 1 << 20
    ).where("found = 2")
    assert_rows(result_df.select("id"), [(1,)])


def test_join_lookup_uses_skew_join_for_hot_key(spark):
    # AQE detects skew by absolute size and relative to the median, so use several partitions and low thresholds.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "hash(id) AS value"
    )
    joined_df = (
        join_lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.max("value"))
    )
    assert len(joined_df.collect()) == 5_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_emits_each_pair_once(spark):
    left_df = make_skewed_df(spark, 150)
    right_df = make_skewed_df(spark, 90)
    pairs_df = history_join(left_df, right_df, ["key"], spread=3).select(
        "left.seq", col("right.seq").alias("partner")
    )
    left_rows = to_tuples(left_df.dropna(subset="key"))
    right_rows = to_tuples(right_df)
    assert_rows(
        pairs_df,
        [
            (left[1], right[1])
            for left in left_rows
            for right in right_rows
            if left[0] == right[0]
        ],
    )


def assert_matches_sequential(recurrence, step, values, split_points):
    """Assert that the recurrence's run, summarize, join and skip methods match applying ``step`` sequentially."""
    states = np.array(
        list(accumulate(values.tolist(), step, initial=recurrence.initial))
    )
    starts = np.unique([0, *(point % len(values) for point in split_points)])
    assert (
        recurrence.run(values, starts, states[starts]).tolist() == states[1:].tolist()
    )
    summary = None
    for start, chunk in reversed(list(zip(starts, np.split(values, starts[1:])))):
        chunk_summary = recurrence.summarize(chunk)
        summary = (
            chunk_summary
            if summary is None
            else recurrence.join(chunk_summary, summary)
        )
        assert recurrence.skip(states[[start]], summary) == states[-1]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 14), min_size=1, max_size=60),
    st.lists(st.integers(0, 59), max_size=6),
)
def test_timer_recurrence_matches_sequential_evaluation(gaps, split_points):
    assert_matches_sequential(
        _PendingTimer(10),
        lambda due, ts: ts + 10 if ts > due else due,
        np.cumsum(gaps),
        split_points,
    )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.tuples(st.integers(1, 2), st.integers(0, 2)), st.integers(0, 2)),
    st.lists(st.integers(0, 2), min_size=1, max_size=8),
    st.integers(1, 400),
    st.lists(st.integers(0, 399), max_size=3),
)
def test_state_machine_recurrence_matches_sequential_evaluation(
    transition_table, symbols, length, split_points
):
    transitions = sorted(
        (*source, target) for source, target in transition_table.items()
    )
    transition_ids = {
        transition[:2]: transition_id
        for transition_id, transition in enumerate(transitions, 1)
    }

    def step(previous_id, symbol):
        return transition_ids.get(
            (symbol, transitions[previous_id - 1][2] if previous_id else 0), 0
        )

    assert_matches_sequential(
        _TransitionRecurrence(transitions),
        step,
        np.resize(symbols, length),
        split_points,
    )


def get_stage_input_records(spark):
    """Return input record counts by stage ID for up to 100 stages in Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    empty_list = spark._jvm.java.util.ArrayList()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(empty_list, False, False, quantiles, empty_list)
        .take(100)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize(
    ("query", "slice_rows", "passes"),
    [
        (running.running_user_views, 1_000, 2),
        (running.most_active_user_so_far, 100, 4),
        (timers.periodic_views_by_arrival, 100, 3),
    ],
)
def test_ordered_queries_have_expected_scan_count(
    spark, medium_tables, query, slice_rows, passes
):
    num_rows = PAGE_VIEWS.stored_in(spark, medium_tables).count()
    last_stage = max(get_stage_input_records(spark))
    with with_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        query(spark, medium_tables).write.format("noop").mode("append").save()
    assert (
        round(
            sum(
                count
                for stage, count in get_stage_input_records(spark).items()
                if stage > last_stage
            )
            / num_rows
        )
        == passes
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (running.running_min_price, 1),
        (sql.sql_split_users, 0),
        (sql.sql_user_hash_label, 0),
        (sql.sql_cumulative_user_counts, 1),
        (windows.url_window_progress, 1),
        (windows.cumulative_unique_visitors, 2),
        (orders.order_timeouts_history, 1),
        (joins.order_click_window_cogroup, 1),
    ],
)
def test_plans_are_jvm_only_with_expected_shuffle_count(
    spark, small_tables, query, shuffles
):
    plan = get_physical_plan(query(spark, small_tables))
    assert plan.count("Exchange ") == shuffles
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_global_ordering_is_partitioned_by_slice(spark, medium_tables):
    plan = get_physical_plan(lateness.watermark_audit_fixed_delay(spark, medium_tables))
    assert f"hashpartitioning({SLICE}" in plan
    assert "ReadSchema: struct<seq:bigint,ts:timestamp>" in plan
    assert "NestedLoop" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    for query in (windows.trending_urls, sql.sql_top_users_hourly):
        lines = get_physical_plan(query(spark, small_tables)).splitlines()
        assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)
