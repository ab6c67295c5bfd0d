"""Unit tests for each operator, using inputs small enough to verify by hand. Timestamps are in milliseconds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    spark_partition_id,
    timestamp_millis,
    when,
)

from eventweir.operators import centrality, ranges
from eventweir.operators.components import connected_components
from eventweir.operators.joins import interval_join, window_cogroup, window_join
from eventweir.operators.lateness import (
    audit_watermark,
    classify_lateness,
    window_closing_report,
)
from eventweir.operators.machines import StateMachineSet, Transition
from eventweir.operators.measures import (
    PartialAggregation,
    RowMeasure,
    WindowMeasure,
    window_apply,
)
from eventweir.operators.parsing import parse_clicks
from eventweir.operators.patterns import followed_by, match_repeated, match_sequence
from eventweir.operators.ranking import top_items
from eventweir.operators.reconcile import reconcile
from eventweir.operators.routing import union_feeds, route, shard, split_by_filters
from eventweir.operators.rules import match_rules
from eventweir.operators.running import (
    count_changelog,
    mean_at_every_nth,
    mean_per_block,
    occurrence_number,
    running_leader,
    running_min,
    running_min_by,
)
from eventweir.operators.sketches import approx_visitors, frequent_items
from eventweir.operators.timers import follow_ups, periodic_counts
from eventweir.operators.windows import (
    cumulate_agg,
    early_counts,
    sessionize,
    views_per_visitor,
)
from eventweir.sources.feeds import from_rows
from tests.helpers import assert_rows, events, to_tuples


@pytest.fixture
def clicks(spark):
    rows = [
        ("ana", 1_000),
        ("ben", 1_000),
        ("ana", 5_000),
        ("cy", 60_000),
        ("ben", 90_000),
        ("ana", 105_000),
    ]
    return events(spark, "user_id string, ts long", rows)


@pytest.fixture
def border_clicks(spark):
    rows = [("ana", ts) for ts in (1_000, 3_000, 6_000, 9_999, 10_000, 10_001, None)]
    return events(spark, "user_id string, ts long", [*rows, ("ben", 3_000)])


def column(df, name, order_by):
    return [value for (value,) in to_tuples(df.orderBy(order_by).select(name))]


def test_parses_valid_lines_and_sets_error_status_on_malformed_lines(spark):
    # The malformed lines are synthetic test data.
    lines = [
        " ana ,\t/start, +5 ,extra",
        ",,-1",
        "ana,/start",
        "ana,/start,1.5",
        "a,b,12345678901234",
        "a,b,1\x85",
    ]
    parsed = parse_clicks(events(spark, "line string", [(line,) for line in lines]))
    invalid_rows = [
        (status, None, None, None)
        for status in ("too_few_fields", "bad_time", "bad_time", "bad_time")
    ]
    assert_rows(
        parsed.drop("seq", "line"),
        [("ok", "ana", "/start", 5), ("ok", "", "", -1), *invalid_rows],
    )


def test_branches_may_overlap_but_routes_do_not(spark):
    df = events(spark, "value int", [(1,), (5,), (9,), (None,)])
    conditions = {"large": col("value") > 8, "medium": col("value") > 4}
    branches = split_by_filters(df, conditions)
    assert_rows(
        branches.select("branch", "value"), [("large", 9), ("medium", 5), ("medium", 9)]
    )
    assert column(route(df, conditions, "rest"), "route", "seq") == [
        "rest",
        "medium",
        "large",
        "rest",
    ]


def test_shards_map_to_spark_partitions(spark):
    sharded = shard(
        events(spark, "value int", [(-3,), (2,), (7,), (None,)]), 2, col("value")
    )
    assert_rows(
        sharded.select("value", spark_partition_id()),
        [(-3, 1), (2, 0), (7, 1), (None, 0)],
    )


def test_occurrences_are_numbered_per_key(spark):
    letters = events(spark, "key string", [(letter,) for letter in "abcaa"])
    assert column(occurrence_number(["key"]).apply(letters), "cnt", "seq") == [
        1,
        1,
        1,
        2,
        3,
    ]


def test_running_leader_breaks_ties_by_recency(clicks):
    assert column(running_leader(clicks, "user_id"), "leader", "seq") == [
        "ana",
        "ben",
        "ana",
        "ana",
        "ben",
        "ana",
    ]


def test_running_min_keeps_first_row_fields_and_min_by_returns_minimum_row(spark):
    rows = [("a", 8, "A"), ("a", 3, "B"), ("a", None, "C"), ("a", 3, "D")]
    df = events(spark, "key string, value int, tag string", rows)
    assert_rows(
        running_min(df, ["key"], "value").select("value", "tag"),
        [(8, "A")] + [(3, "A")] * 3,
    )
    assert column(running_min_by(df, ["key"], "value"), "best.tag", "seq") == [
        "A",
        "B",
        "B",
        "B",
    ]


def test_changelog_emits_retraction_before_update(spark):
    df = events(
        spark,
        "key string, url string",
        [(None, None), (None, "/a"), (None, None), ("k", "/a")],
    )
    changes = count_changelog(["key"], "url").apply(df)
    assert_rows(
        changes,
        [(1, "+I", None, 0), (2, "-U", None, 0), (2, "+U", None, 1), (4, "+I", "k", 1)],
    )


def test_means_do_not_overflow_and_are_truncated_toward_zero(spark):
    max_long = 2**63 - 1
    df = events(
        spark,
        "key int, value long",
        [(1, -1), (1, -2), (1, 10), (1, 20), (1, 99), (2, max_long), (2, max_long)],
    )
    assert column(
        mean_at_every_nth(["key"], col("value"), 2).apply(df), "mean", "seq"
    ) == [-1, 6, max_long]
    assert column(mean_per_block(df, ["key"], col("value"), 2), "mean", "last_seq") == [
        -1,
        15,
        max_long,
    ]


def test_views_per_visitor_over_sliding_windows(border_clicks):
    ratios = views_per_visitor(border_clicks, "user_id", "10 seconds", "2 seconds")
    assert column(ratios, "views_per_visitor", "window_start") == [
        1,
        1.5,
        1.5,
        2,
        2.5,
        3,
        4,
        4,
        3,
        2,
    ]


def test_cumulative_windows_emit_keys_without_new_rows(border_clicks):
    counts = cumulate_agg(
        border_clicks, ["user_id"], [count("*")], "5 seconds", "10 seconds"
    )
    first_window_rows = [
        ("ana", 0, 5_000, 2),
        ("ben", 0, 5_000, 1),
        ("ana", 0, 10_000, 4),
        ("ben", 0, 10_000, 1),
    ]
    assert_rows(
        counts,
        [*first_window_rows, ("ana", 10_000, 15_000, 2), ("ana", 10_000, 20_000, 2)],
    )


def test_early_counts_fire_every_second_and_at_window_end(border_clicks):
    counts = early_counts(
        border_clicks.where("seq <= 4"), ["user_id"], "10 seconds", "1 second"
    )
    assert_rows(
        counts.select("tick", "cnt"),
        zip([*range(1_000, 10_000, 1_000), 9_999], [1, 1, 2, 2, 2, 3, 3, 3, 3, 4]),
    )


def test_gap_equal_to_timeout_ends_session(spark):
    df = events(
        spark, "key int, ts long", [(1, ts) for ts in (-1, 8, 17, 27, 27, None)]
    )
    sessions = sessionize(df, ["key"], 10).selectExpr(
        "first.seq", "last.seq AS last_seq", "cnt"
    )
    assert_rows(sessions, [(1, 3, 3), (4, 5, 2)])


def test_top_items_breaks_ties_by_name_and_may_return_fewer_than_n(clicks):
    ranked = top_items(clicks, "user_id", 2, "80 seconds").drop("window_end")
    assert_rows(
        ranked,
        [
            (0, 1, "ana", 2),
            (0, 2, "ben", 1),
            (80_000, 1, "ana", 1),
            (80_000, 2, "ben", 1),
        ],
    )
    assert top_items(clicks, "user_id", 9, "1 hour").count() == 3


def test_joins_at_interval_and_window_boundaries(spark):
    left = events(
        spark,
        "key string, ts long",
        [("a", 20_000), (None, 20_000), ("a", None), ("b", 1)],
    )
    timestamps = [14_999, 15_000, 19_999, 24_999, 30_000, 30_001, None]
    right = events(
        spark,
        "key string, ts long",
        [*(("a", ts) for ts in timestamps), (None, 20_000)],
    )
    joined = interval_join(left, right, ["key"], "-5 seconds", "10 seconds")
    assert column(joined, "right.ts", "right.ts") == [15_000, 19_999, 24_999, 30_000]
    assert column(
        window_join(left, right, ["key"], "5 seconds"), "right.ts", "right.ts"
    ) == [24_999]
    groups = window_cogroup(left, right, ["key"], "30 seconds").select(
        "key", "left", "right"
    )
    assert_rows(
        groups,
        [
            ("a", (1,), (1, 2, 3, 4)),
            ("a", (), (5, 6)),
            ("b", (4,), ()),
            (None, (2,), (8,)),
        ],
    )


def test_with_event_in_range_matches_interval_join(spark):
    left = events(
        spark,
        "key int, ts long",
        [(1, ts) for ts in range(-20, 30)] + [(None, 0), (1, None)],
    )
    right = events(
        spark,
        "key int, ts long",
        [(1, -9), (1, 0), (1, 1), (1, 21), (None, 0), (2, 10)],
    )
    flagged = ranges.with_event_in_range(left, right, ["key"], -2, 3, "found").where(
        "found"
    )
    assert_rows(
        flagged.select("seq"),
        set(to_tuples(interval_join(left, right, ["key"], -2, 3).select("left.seq"))),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_new_rule_supersedes_previous_version(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(ranges, "MAX_BROADCAST_VERSIONS", broadcast_limit)
    rows = [
        ("open", 1),
        ("pay", 9),
        ("open", None),
        ("pay", 10),
        ("open", 11),
        ("pay", 20),
        ("open", 1),
        ("buy", 20),
    ]
    actions = events(spark, "action string, ts long", rows).withColumn(
        "user_id", lit("ana")
    )
    rule_versions = [("open", "pay", 10), ("open", "pay", 20), ("open", "buy", 20)]
    rules = events(spark, "action1 string, action2 string, ts long", rule_versions)
    matches = match_rules(
        actions, rules.toDF("rule_id", "action1", "action2", "effective_ts")
    )
    assert_rows(matches.select("seq", "rule_id"), [(4, 1), (8, 3)])


def test_payments_match_one_to_one_within_tolerance(spark):
    schema = "order_id string, ts long"
    app = events(
        spark,
        schema,
        [("exact", 0), ("over", 0), ("retry", 0), ("retry", 1), ("tie", 0)],
    )
    bank = events(
        spark,
        schema,
        [("exact", 5_000), ("over", 5_001), ("retry", 2), ("retry", 3), ("tie", 0)],
    )
    results = reconcile(
        union_feeds({"app": app, "bank": bank}),
        ["order_id"],
        ("app", "bank"),
        "5 seconds",
    )
    matched = [("matched", 1, 1), ("matched", 4, 3), ("matched", 5, 5)]
    unmatched = [
        ("app_only", 2, None),
        ("bank_only", None, 2),
        ("app_only", 3, None),
        ("bank_only", None, 4),
    ]
    assert_rows(
        results.selectExpr("outcome", "app.seq", "bank.seq AS partner"),
        matched + unmatched,
    )


def test_watermark_lags_max_event_time_by_one_millisecond(spark):
    df = events(
        spark, "ts long", [(1_000,), (11_000,), (11_001,), (11_001,), (11_000,)]
    )
    audit = audit_watermark(df).select("watermark", "is_late", "late_by_ms")
    on_time = [(watermark, False, None) for watermark in (None, 999, 10_999, 11_000)]
    assert_rows(audit, [*on_time, (11_000, True, 0)])


def test_window_closes_when_watermark_reaches_its_last_millisecond(spark):
    timestamps = 1_000, 2_000, 10_000, 8_000, 15_000, 9_000
    df = events(spark, "user_id string, ts long", [("ana", ts) for ts in timestamps])
    report = window_closing_report(df, ["user_id"], "10 seconds", "5 seconds")
    assert_rows(
        report, [("ana", 0, 10_000, 3, 9_999), ("ana", 10_000, 20_000, 2, None)]
    )
    statuses = column(classify_lateness(df, "10 seconds", "5 seconds"), "status", "seq")
    assert statuses == ["in_order"] * 3 + ["out_of_order", "in_order", "dropped"]


def test_follow_ups_are_deduplicated_by_key_and_timestamp(spark):
    df = events(spark, "key string, ts long", [("a", 1), ("a", 1), ("b", 1)])
    fired_timers = follow_ups(df, ["key"], 10).where("seq IS NULL")
    assert_rows(
        fired_timers, [("follow_up", "a", 11, None), ("follow_up", "b", 11, None)]
    )


def test_periodic_counts_are_cumulative_and_triggered_by_activity(clicks):
    reports = periodic_counts(clicks, ["user_id"], "10 seconds")
    assert_rows(
        reports,
        [
            ("ana", 11_000, 2),
            ("ana", 115_000, 3),
            ("ben", 11_000, 1),
            ("ben", 100_000, 2),
            ("cy", 70_000, 1),
        ],
    )


def test_pattern_matches_may_overlap_and_require_consecutive_events(spark):
    kinds = ["fail"] * 4 + [None, "fail", "fail", "success", "fail"]
    df = events(
        spark, "key int, kind string, ts long", [(1, kind, 0) for kind in kinds]
    )
    is_failure = col("kind") == "fail"
    assert_rows(
        match_repeated(df, ["key"], is_failure, 3).select("events.seq"),
        [((1, 2, 3),), ((2, 3, 4),)],
    )
    matches = match_sequence(
        df, ["key"], {"miss": is_failure, "hit": col("kind") == "success"}
    )
    assert_rows(matches.select("miss.seq"), [(7,)])


@pytest.mark.parametrize("per_pass", [2, 1_000_000])
def test_small_and_large_state_machines_emit_alerts(spark, per_pass):
    large_machine = [
        Transition(number, "many", "start", f"kind {number}", "alert")
        for number in range(10_001)
    ]
    states = ["start", "one", "two", "alert"]
    small_machine = [
        Transition(-step, "third", states[step - 1], "fail", states[step])
        for step in (1, 2, 3)
    ]
    df = events(
        spark,
        "key int, kind string",
        [(1, kind) for kind in ["fail"] * 4 + [None, "fail", "kind 10000"]],
    )
    alerts = (
        StateMachineSet(large_machine + small_machine, per_pass)
        .alerts(df, ["key"], "kind")
        .drop("key")
    )
    assert_rows(alerts, [(3, "third", -3), (4, "third", -3), (7, "many", 10_000)])


def test_followed_by_matches_one_event_to_multiple_starts_with_exclusive_timeout(spark):
    rows = [
        ("pay", 0),
        ("create", 0),
        ("create", 1),
        ("edit", 5),
        ("pay", 10),
        ("pay", 11),
        ("create", 11),
    ]
    df = events(spark, "kind string, ts long", rows).withColumn("key", lit(1))
    matches = followed_by(
        df, ["key"], col("kind") == "create", col("kind") == "pay", 10
    )
    actual = matches.selectExpr("first.seq", "then.seq AS answer", "in_time")
    assert_rows(actual, [(2, 5, False), (3, 5, True), (7, None, False)])


def test_partial_aggregation_applies_regardless_of_input_size(spark):
    def update_count_and_max(acc, row):
        return acc[0] + 1, max(acc[1], row.user_id)

    df = events(
        spark,
        "url string, user_id int, ts long",
        [("/hot", n % 9, 0) for n in range(200)] + [(None, 1, 0)],
    )
    measures = [
        RowMeasure(
            "cnt long, largest int", lambda: (0, 0), update_count_and_max, tuple
        ),
        WindowMeasure("visitors long, parts long", lambda rows: (len(set(rows)), 1)),
    ]
    single_stage = window_apply(df, ["url"], ["user_id"], measures, 10)
    assert_rows(
        single_stage, [("/hot", 0, 10, 200, 8, 9, 1), (None, 0, 10, 1, 1, 1, 1)]
    )
    partial_agg = PartialAggregation(
        "user_id", {"cnt": F.sum, "largest": F.max, "visitors": F.sum, "parts": F.sum}
    )
    two_stage = window_apply(
        df, ["url"], ["user_id"], measures, 10, divisible=partial_agg
    )
    assert_rows(two_stage.drop("parts"), to_tuples(single_stage.drop("parts")))
    assert_rows(
        two_stage.selectExpr("url", "parts > 1"), [("/hot", True), (None, False)]
    )


def test_sketches_stay_within_error_bounds_above_capacity(spark):
    bucket = col("id") % 1_000
    item = (
        when(bucket < 10, "just in")
        .when(bucket < 17, "just out")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(200_000).select(
        item.alias("item"), timestamp_millis(lit(0)).alias("ts")
    )
    ((name, cnt),) = to_tuples(
        frequent_items(df, "item", "1 hour", 0.01, 0.002).select("item", "cnt")
    )
    assert (name, cnt) == ("just in", pytest.approx(2_000, abs=200))
    assert approx_visitors(df, "item", "1 hour").first().visitors == pytest.approx(
        196_602, rel=0.03
    )


@pytest.mark.parametrize("finish_below", [0, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, finish_below):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 150)]
    edges = from_rows(spark, [*chain, *star, (200, 200), (1, 0)], "a int, b int")
    groups = connected_components(edges, finish_below).groupBy("component")
    members = groups.agg(sort_array(collect_list("node"))).drop("component")
    assert_rows(members, [(tuple(range(41)),), (tuple(range(100, 150)),), ((200,),)])


def test_page_rank_is_unchanged_with_hubs_split_and_broadcast_disabled(
    spark, monkeypatch
):
    nodes = spark.range(12).toDF("node")
    edges = from_rows(
        spark,
        [(0, n) for n in range(10)] + [(1, 0), (1, 0), (1, 2)],
        "source long, target long",
    )
    baseline = dict(centrality.page_rank(nodes, edges, iterations=3).collect())
    monkeypatch.setattr(centrality, "LINKS_PER_PART", 2)
    monkeypatch.setattr(centrality, "MAX_BROADCAST_BYTES", 0)
    assert dict(
        centrality.page_rank(nodes, edges, iterations=3).collect()
    ) == pytest.approx(baseline)
    assert (len(baseline), sum(baseline.values())) == (12, pytest.approx(1))
