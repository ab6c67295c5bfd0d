"""Streaming jobs emit results incrementally and resume after a restart without data loss or duplicates.

Each job invocation processes the available input and stops, so every step of a test also exercises a restart.
"""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from eventweir.jobs import (
    activity,
    click_log,
    ingest,
    joins,
    logins,
    routing,
    sql,
    timers,
    traffic,
    words,
)
from eventweir.operators.joins import window_cogroup, window_join
from eventweir.operators.running import every_nth
from eventweir.operators.sql import register_aggregate
from eventweir.operators.windows import cumulate_agg, window_counts
from eventweir.sinks.tables import VersionedTable, read_latest, read_table
from eventweir.sources import feeds
from eventweir.streaming.replay import Replay
from eventweir.streaming.run import StreamRun, make_append_handler
from eventweir.streaming.tallies import stream_tally
from eventweir.streaming.windows import apply_with_watermark
from tests.helpers import (
    LandingFolder,
    assert_rows,
    click,
    delete_last_commit,
    count_rows_per_file,
    to_tuples,
)
from tests.odd_tables import write_table


def test_replay_writes_batches_in_arrival_order_and_cleans_up(
    spark, odd_tables, tiny_slices
):
    def record_batch(batch_df, batch_id):
        batches.append(sorted(to_tuples(batch_df)))
        assert (
            len([path for path in landing_dir.iterdir() if path.is_dir()])
            == batch_id + 1
        )

    with Replay(spark, odd_tables, feeds.PAGE_VIEWS) as replay:
        batches = []
        landing_dir = Path(urlparse(replay.source).path)
        replay.run.each_batch(
            replay.run.events(spark, feeds.PAGE_VIEWS, replay.source).select(
                "seq", "ts"
            ),
            record_batch,
        )
    assert len(batches) == 3
    assert sum(batches, []) == sorted(
        to_tuples(feeds.PAGE_VIEWS.stored_in(spark, odd_tables).select("seq", "ts"))
    )
    assert not landing_dir.exists()


def test_sql_windows_emit_once_and_filtered_out_rows_advance_watermark(
    spark, landing, output, run, caplog
):
    clicks = landing(feeds.PAGE_VIEWS)

    def run_and_read():
        query = "SELECT window.start, count(*) FROM clicks WHERE user_id = 'ana' GROUP BY window(ts, '10 milliseconds')"
        sql.run_closing_sql(spark, clicks.path, query, output, 10, run)
        return read_table(spark, output)

    clicks.land(click("ana", -3), click("ana", 1), click("ben", 9))
    assert_rows(run_and_read(), [(-10, 1)])
    clicks.land(click("ana", 3), click("ben", 10))
    assert_rows(run_and_read(), [(-10, 1), (0, 2)])
    delete_last_commit(run)
    clicks.land(click("ana", 4), click("ana", 15))
    clicks.close()
    with caplog.at_level(logging.WARNING):
        assert_rows(run_and_read(), [(-10, 1), (0, 2), (10, 1)])
    assert "dropped rows" in caplog.text


def test_windows_close_on_restart_after_end_of_stream_marker(
    spark, landing, output, run
):
    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(click("ana", 1))
    clicks.close()
    count_by_user = partial(window_counts, keys=["user_id"], size=10)
    counts_df = apply_with_watermark(
        count_by_user, run.feed(spark, clicks.feed, clicks.path), grid=10, delay=0
    )
    # Windows are emitted one micro-batch after the watermark advances. This run stops before that batch.
    run.append_to(counts_df, output, idle_batches=False)
    assert_rows(read_table(spark, output), [])
    run.append_to(counts_df, output)
    assert_rows(read_table(spark, output), [("ana", 0, 10, 1)])


def test_cumulative_window_steps_are_emitted_before_period_ends(
    spark, landing, output, run
):
    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(click("ana", 1), click("ana", 6))
    aggregate = partial(
        cumulate_agg,
        keys=["user_id"],
        aggregates=[F.count("*").alias("cnt")],
        step=5,
        size=10,
    )
    run.append_to(
        apply_with_watermark(
            aggregate, run.feed(spark, feeds.PAGE_VIEWS, clicks.path), grid=10, delay=0
        ),
        output,
    )
    assert_rows(read_table(spark, output), [("ana", 0, 5, 1)])


@pytest.fixture
def across_a_crash(landing, run):
    """Return a helper that runs a job after each batch of clicks and deletes its last commit to force a replay."""

    def run_with_replays(job, *batches):
        clicks = landing(feeds.PAGE_VIEWS)
        for rows in batches:
            clicks.land(*rows)
            job(clicks.path)
            delete_last_commit(run)

    return run_with_replays


def test_updating_sql_resumes(spark, across_a_crash, output, run):
    query = "SELECT user_id, count(url) AS cnt FROM clicks GROUP BY user_id"
    batches = [click("ana", 1), click(None, 1, None)], [click("ana", 2)]
    across_a_crash(
        lambda source: sql.run_updating_sql(spark, source, query, output, run), *batches
    )
    assert_rows(read_latest(spark, output, ["user_id"]), [("ana", 2), (None, 0)])


def test_inserting_sql_resumes(spark, across_a_crash, output, run):
    query = "SELECT seq, explode(split(user_id, ',')) AS name FROM clicks"
    batches = [click("ana,ben", 1)], [click("cy", 2)]
    across_a_crash(
        lambda source: sql.run_inserting_sql(spark, source, query, output, run),
        *batches,
    )
    assert_rows(read_table(spark, output), [(1, "ana"), (1, "ben"), (2, "cy")])


def test_custom_aggregate_emits_changelog_per_load_interval(
    spark, across_a_crash, output, run
):
    def publish_changelog(source):
        query = "SELECT user_id, spelled(position, url) FROM clicks GROUP BY user_id"
        sql.run_changelog_sql(
            spark, source, query, "user_id", "url", output, run, load=10
        )

    register_aggregate(
        spark, "spelled", "string", lambda urls: "".join(urls.to_pylist())
    )
    first_batch = [("ana", "a", None, 1), ("ben", "x", None, 9), ("ana", "b", None, 10)]
    across_a_crash(
        publish_changelog,
        first_batch,
        [("ana", "c", None, 19), ("ben", "", None, 19), ("ana", "open", None, 20)],
    )
    changes = [
        ("ana", 0, "+I", "a"),
        ("ben", 0, "+I", "x"),
        ("ana", 10, "-U", "a"),
        ("ana", 10, "+U", "abc"),
    ]
    assert_rows(read_table(spark, output).drop("revision"), changes)


def test_routing_resumes(spark, across_a_crash, output, run):
    route = partial(
        routing.route_clicks,
        spark,
        output=output,
        conditions={"ana": "user_id = 'ana'"},
        run=run,
    )
    across_a_crash(route, [click("ana", 1), click(None, 1)], [click("ana", 2)])
    assert_rows(read_table(spark, f"{output}/ana").select("seq"), [(1,), (3,)])
    assert_rows(read_table(spark, f"{output}/other").select("seq"), [(2,)])


def test_both_stages_of_changelog_rollup_resume(
    spark, across_a_crash, output, side, run
):
    def run_pipeline(source):
        activity.publish_count_changes(spark, source, side, run)
        activity.roll_up_count_changes(spark, side, output, rollup_run)
        delete_last_commit(rollup_run)

    rollup_run = StreamRun(f"{run.checkpoint}-rollup")
    across_a_crash(
        run_pipeline, [click("ana", 1), click("ben", 1, None)], [click("ana", 2)]
    )
    changes = [
        (1, "+I", "ana", 1),
        (2, "+I", "ben", 0),
        (3, "-U", "ana", 1),
        (3, "+U", "ana", 2),
    ]
    assert_rows(read_table(spark, side), changes)
    assert_rows(VersionedTable(spark, output).read(), [(0, 1), (2, 1)])


def test_mean_click_times_resume(spark, across_a_crash, output, run):
    batches = [click("ana", ts) for ts in (1, 4, 5)], [click("ana", 20)]
    across_a_crash(
        lambda source: activity.watch_mean_click_time(
            spark, source, output, run, every=2
        ),
        *batches,
    )
    assert_rows(read_table(spark, output), [(2, "ana", 2, 2), (4, "ana", 4, 7)])


def test_visitor_estimates_resume_and_accept_arbitrarily_late_clicks(
    spark, across_a_crash, output, run
):
    batches = [click("ana", -1), click("ana", 10**13)], [
        click("ana", -2),
        click("ben", -3),
    ]
    across_a_crash(
        lambda source: traffic.estimate_visitors(spark, source, output, run, 10, 10),
        *batches,
    )
    assert_rows(
        read_latest(spark, output, ["window_start"]).drop("window_end"),
        [(-10, 3, 2), (10**13, 1, 1)],
    )


def test_most_active_user_persists_across_batches_without_their_clicks(
    spark, across_a_crash, output, run
):
    batches = (
        [click(user, 1) for user in users]
        for users in (["ana", "ana"], ["ben"], [None], ["ben", "cy"])
    )
    across_a_crash(
        lambda source: activity.watch_most_active_user(spark, source, output, run),
        *batches,
    )
    assert_rows(
        read_table(spark, output),
        [(1, "ana", 1), (2, "ana", 2), (3, "ana", 2), (5, "ben", 2), (6, "ben", 2)],
    )


def test_history_is_counted_once_and_overlapping_rows_are_skipped(
    spark, across_a_crash, tmp_path, output, side, run
):
    history = LandingFolder(spark, feeds.PAGE_VIEWS, tmp_path / "history")
    history.land(click("ana", 1), click("ben", 2))
    batches = (
        [click("ana", 1)],
        [click("ben", 2), click("ana", 1), click(None, 3)],
        [click("ana", 4), click("cy", 5)],
    )
    job = partial(
        activity.continue_user_views,
        spark,
        history.path,
        output=output,
        late=side,
        run=run,
    )
    across_a_crash(job, *batches)
    assert_rows(read_table(spark, output), [(3, "ana", 2), (5, "ana", 3), (6, "cy", 1)])


def test_window_join_and_cogroup_support_streaming_inputs(
    spark, landing, output, side, run
):
    actions = landing(feeds.USER_ACTIONS)
    clicks = landing(feeds.PAGE_VIEWS)
    actions.land(("ana", "add", 11), ("ben", "add", 12), ("ana", "add", 50))
    clicks.land(click("ana", 19), click("ana", 20), click("ana", 61))
    streams = [
        run.events(spark, source.feed, source.path).withWatermark("ts", "0 seconds")
        for source in (actions, clicks)
    ]
    run.append_to(window_join(*streams, ["user_id"], 10), output)
    assert_rows(
        read_table(spark, output).selectExpr("left.ts", "right.ts AS click_ts"),
        [(11, 19)],
    )
    StreamRun(f"{run.checkpoint}-cogroup").append_to(
        window_cogroup(*streams, ["user_id"], 10), side
    )
    groups = [
        ("ana", 10, 20, (1,), (1,)),
        ("ben", 10, 20, (2,), ()),
        ("ana", 20, 30, (), (2,)),
    ]
    assert_rows(read_table(spark, side), groups)


def test_apply_with_watermark_rejects_nested_timestamps(spark, landing, run):
    clicks = run.feed(spark, feeds.PAGE_VIEWS, landing(feeds.PAGE_VIEWS).path)
    with pytest.raises(ValueError, match="top-level"):
        apply_with_watermark(
            lambda df: df.select(struct("ts")), clicks, grid=10, delay=0
        )


def test_malformed_lines_are_quarantined_once(spark, landing, output, side, run):
    log = landing(feeds.CLICK_LINES)
    # The malformed line is synthetic test data.
    log.land(("ana, /start, 1000",), ("no commas",), ("ana, /start, 15000",))
    click_log.watch_click_log(spark, log.path, output, side, run)
    delete_last_commit(run)
    click_log.watch_click_log(spark, log.path, output, side, run)
    assert_rows(read_table(spark, output), [("ana", 0, 10_000, 1)])
    assert_rows(read_table(spark, side), [(2, "no commas", "too_few_fields")])
    assert len(list(Path(side).glob("batch=*"))) == 1


def test_action_numbering_resumes_after_crash(spark, landing, output, run):
    actions = landing(feeds.USER_ACTIONS)
    actions.land(("ana", "a", None), ("ana", "b", None), ("ana", "a", None))
    activity.number_actions(spark, actions.path, output, run)
    delete_last_commit(run)
    actions.land(("ana", "a", None))
    activity.number_actions(spark, actions.path, output, run)
    assert_rows(
        read_table(spark, output).select("seq", "label"),
        [(1, "a: 1"), (2, "b: 1"), (3, "a: 2"), (4, "a: 3")],
    )


def test_count_windows_span_batches(spark, landing, output, run):
    offers = landing(feeds.PRICE_OFFERS)
    for count in (2, 5):
        offers.land(*[("k", 1, None)] * count)
        stream_tally(
            run.events(spark, offers.feed, offers.path),
            every_nth(["sku"], 3),
            make_append_handler(output),
            run,
        )
    assert_rows(read_table(spark, output).select("seq", "block_no"), [(3, 1), (6, 2)])


def test_word_counts_resume_with_new_files(spark, tmp_path, output, run):
    (tmp_path / "text").mkdir()
    for name, text in [("one.txt", "hello " * 10_001), ("two.txt", "hello world\n")]:
        (tmp_path / "text" / name).write_text(text)
        words.watch_words(spark, f"{tmp_path}/text", output, run)
    assert_rows(
        read_table(spark, output),
        [("world", 1), *(("hello", total) for total in range(1, 10_003))],
    )


@pytest.mark.parametrize("from_table", [False, True])
def test_login_state_persists_across_batches_without_the_user(
    spark, landing, output, side, run, from_table
):
    attempts = landing(feeds.LOGIN_EVENTS)
    transitions = landing(feeds.LOGIN_TRANSITIONS)
    transitions.land(
        ("m", "start", "fail", "one"),
        ("m", "one", "fail", "two"),
        ("m", "two", "fail", "alert"),
    )
    table_driven_job = partial(
        logins.watch_login_machines, transitions=transitions.path
    )
    job = table_driven_job if from_table else logins.watch_login_states
    for users in (["ana", "ana"], ["ben"], ["ana"], ["ana"]):
        attempts.land(*((user, None, "fail", None) for user in users))
    job(
        spark,
        attempts.path,
        output=output,
        late=side,
        run=StreamRun(run.checkpoint, files_per_batch=1),
    )
    delete_last_commit(run)
    job(spark, attempts.path, output=output, late=side, run=run)
    assert_rows(read_table(spark, output).select("seq"), [(4,), (5,)])


def test_new_rules_apply_to_in_progress_action_sequences(
    spark, landing, output, side, run
):
    actions = landing(feeds.USER_ACTIONS)
    rules = landing(feeds.ACTION_RULES)
    rules.land(("open", "pay", 0))
    actions.land(
        ("ana", "open", 1), ("ana", "pay", 2), ("ana", "open", 3), ("ben", "open", 3)
    )
    activity.watch_rules(spark, actions.path, rules.path, output, side, run)
    rules.land(("open", "buy", 4))
    actions.land(("ana", "pay", 5), ("ben", "buy", 5))
    activity.watch_rules(spark, actions.path, rules.path, output, side, run)
    assert_rows(read_table(spark, output).select("seq", "rule_id"), [(2, 1), (6, 2)])


def test_price_summary_resumes_and_writes_state_for_updated_keys_only(
    spark, landing, output, side, run
):
    offers = landing(feeds.PRICE_OFFERS)
    offers.land(
        ("k", 8, None),
        ("k", 3, "cheap"),
        ("k", None, "none"),
        *((f"other-{n}", 1, "") for n in range(5_000)),
    )
    activity.watch_item_prices(spark, offers.path, output, side, run, every=3)
    existing_files = count_rows_per_file(run.checkpoint)
    delete_last_commit(run)
    offers.land(("k", 5, "later"))
    activity.watch_item_prices(spark, offers.path, output, side, run, every=3)
    assert_rows(read_table(spark, output), [(5_004, "k", 1, 3, None)])
    assert (
        sum(
            count
            for path, count in count_rows_per_file(run.checkpoint).items()
            if path not in existing_files
        )
        == 1
    )


def test_join_started_on_empty_source_salts_new_hot_key(spark, landing, output, run):
    app = landing(feeds.APP_PAYMENTS)
    provider = landing(feeds.PROVIDER_PAYMENTS)
    provider.land(("a", "bank", "settled", None))
    joins.join_payment_histories(spark, app.path, provider.path, output, run)
    app.land(*[("a", "web", 1)] * 40)
    provider.land(*[("a", "bank", "settled", None)] * 9)
    joins.join_payment_histories(spark, app.path, provider.path, output, run, spread=3)
    pairs = [
        (app_seq, provider_seq)
        for app_seq in range(1, 41)
        for provider_seq in range(1, 11)
    ]
    assert_rows(read_table(spark, output).select("app_seq", "provider_seq"), pairs)
    assert max(count_rows_per_file(output).values()) < 0.8 * len(pairs)


def test_late_click_reopens_its_bucket(spark, landing, output, run):
    clicks = landing(feeds.PAGE_VIEWS)
    for timestamps in ([1, 2, 10], [3]):
        clicks.land(*(click("ana", ts) for ts in timestamps))
        traffic.watch_url_buckets(spark, clicks.path, output, run, size=10)
    assert_rows(read_table(spark, output), [("/start", 0, 10, 2), ("/start", 0, 10, 1)])
    assert VersionedTable(spark, f"{run.checkpoint}/held").read().count() == 1


def test_wall_clock_totals_resume_after_restart(spark, landing, output, run):
    clicks = landing(feeds.PAGE_VIEWS)
    for count in (2, 1):
        clicks.land(*[click("ana", None)] * count)
        timers.report_user_views_by_wall_clock(
            spark, clicks.path, output, run, period=300
        )
    assert [
        cnt for _, cnt, _ in to_tuples(read_table(spark, output).orderBy("report_ts"))
    ] == [2, 3]
    assert not spark.streams.active


def test_batch_with_only_end_of_stream_marker_preserves_pending_reports(
    spark, landing, output, run
):
    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(click("ana", None))
    clicks.close()
    single_file_run = StreamRun(run.checkpoint, files_per_batch=1)
    timers.report_user_views_by_wall_clock(
        spark, clicks.path, output, single_file_run, period=300
    )
    assert_rows(read_table(spark, output).drop("report_ts"), [("ana", 1)])


def test_wall_clock_timers_fire_on_idle_feed_and_survive_restart(
    spark, landing, output, run
):
    def read_kinds():
        return sorted(
            row.kind
            for row in spark.read.schema("kind string").parquet(output).collect()
        )

    def await_records(count):
        deadline = time.monotonic() + 120
        while not (Path(output, "batch=0").exists() and len(read_kinds()) >= count):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(click("ana", None))
    job = partial(
        timers.follow_up_clicks_by_wall_clock,
        spark,
        clicks.path,
        output,
        after="3 seconds",
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, StreamRun(run.checkpoint, trigger="1 second"))
        try:
            await_records(2)
            clicks.land(click("ben", None))
            await_records(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    job(run)
    assert read_kinds() == ["arrival", "arrival", "follow_up", "follow_up"]


def test_ingest_quarantines_invalid_rows_and_rejects_file_with_missing_column(
    spark, landing, output, side, run
):
    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(click("ana", 1), click("ana", None))
    ingest.ingest_clicks(spark, clicks.path, output, side, run)
    delete_last_commit(run)
    write_table(
        f"{clicks.path}/later.parquet", "seq user_id ts arrived_at", [(3, "ana", 1, 1)]
    )
    with pytest.raises(StreamingQueryException, match="column url is missing"):
        ingest.ingest_clicks(spark, clicks.path, output, side, run)
    assert_rows(read_table(spark, output).select("seq"), [(1,)])
    assert_rows(read_table(spark, side).select("seq"), [(2,)])


def test_ingest_rejects_later_file_with_type_mismatch(
    spark, landing, output, side, run
):
    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(click("ana", 1))
    spark.read.parquet(clicks.path).withColumn("ts", lit(1).cast("long")).write.mode(
        "append"
    ).parquet(clicks.path)
    with pytest.raises(StreamingQueryException, match="DATA_TYPE_MISMATCH"):
        ingest.ingest_clicks(spark, clicks.path, output, side, run)
    assert not Path(output).exists()


def test_archive_files_roll_over_at_size_limit(spark, landing, output, side, run):
    clicks = landing(feeds.PAGE_VIEWS)
    clicks.land(*(click("ana", ts) for ts in [*range(10), None]))
    ingest.archive_clicks(spark, clicks.path, output, side, run, max_file_bytes=250)
    delete_last_commit(run)
    ingest.archive_clicks(spark, clicks.path, output, side, run, max_file_bytes=250)
    assert feeds.read_lines(spark, output).count() == 10
    assert max(path.stat().st_size for path in Path(output).rglob("*.txt")) <= 250
    assert read_table(spark, side).count() == 1
