"""Event-time jobs emit results after their delay, issue corrections for late data, and resume after a restart.

Each job invocation processes the available input and stops, so every step of a test also exercises a restart.
"""

import pytest

from eventweir.jobs import (
    click_log,
    joins,
    logins,
    orders,
    payments,
    sql,
    timers,
    traffic,
)
from eventweir.operators.measures import WindowMeasure
from eventweir.sinks.tables import read_revised, read_table
from eventweir.sources import feeds
from eventweir.storage import OwnedFolder
from eventweir.streaming.run import StreamRun
from tests.helpers import assert_rows, click, delete_last_commit, count_rows_per_file

NOW_MS = 1_715_990_400_000


def test_windows_close_on_event_time_and_late_clicks_emit_corrections(
    spark, landing, output, run
):
    clicks = landing(feeds.PAGE_VIEWS)

    def run_and_read():
        traffic.watch_top_urls(
            spark, clicks.path, output, run, size=10, slide=10, top=1, delay=5
        )
        return read_table(spark, output).select(
            "window_start", "url", "cnt", "revision"
        )

    clicks.land(
        click("ana", -3), click("ana", 1, "/a"), click("ana", 2, "/b"), click("ana", 14)
    )
    assert_rows(run_and_read(), [(-10, "/start", 1, "result")])
    clicks.land(click("ana", 3, "/b"), click("ana", 15))
    results = [(-10, "/start", 1, "result"), (0, "/b", 2, "result")]
    assert_rows(run_and_read(), results)
    clicks.land(click("ana", 4, "/a"))
    corrected = [*results, (0, "/b", 2, "retraction"), (0, "/a", 2, "correction")]
    assert_rows(run_and_read(), corrected)
    delete_last_commit(run)
    clicks.close()
    assert_rows(run_and_read(), [*corrected, (10, "/start", 2, "result")])


@pytest.mark.parametrize("repair_every", [1, 3])
def test_outlier_timestamps_do_not_delay_results_or_drop_rows(
    spark, landing, output, run, repair_every
):
    clicks = landing(feeds.PAGE_VIEWS)
    single_file_run = StreamRun(run.checkpoint, None, 1, repair_every)

    def run_and_read():
        traffic.watch_views_per_visitor(
            spark, clicks.path, output, single_file_run, size=10, slide=10, delay=0
        )
        return read_revised(spark, output).select("window_start", "cnt", "visitors")

    clicks.land(click("ana", NOW_MS), click("ana", -1), click("ana", NOW_MS + 10))
    assert_rows(run_and_read(), [(-10, 1, 1), (NOW_MS, 1, 1)])
    clicks.land(click("ben", NOW_MS // 1_000), click("ben", NOW_MS + 1))
    clicks.land(click("ben", 100 * NOW_MS), click("ana", NOW_MS + 2))
    clicks.land(click("ana", NOW_MS + 11))
    clicks.close()
    assert_rows(
        run_and_read(),
        [
            (-10, 1, 1),
            (NOW_MS // 1_000, 1, 1),
            (NOW_MS, 3, 2),
            (NOW_MS + 10, 2, 1),
            (100 * NOW_MS, 1, 1),
        ],
    )
    assert sum(count_rows_per_file(run.checkpoint).values()) == 8


def test_future_timestamp_does_not_mark_other_rows_late(spark, landing, output, run):
    clicks = landing(feeds.PAGE_VIEWS)

    def run_and_read():
        traffic.watch_counts(spark, clicks.path, output, "user_id", 10, run, delay=0)
        return read_table(spark, output).select("window_start", "cnt", "revision")

    clicks.land(
        click("ana", NOW_MS), click("ana", 100 * NOW_MS), click("ana", NOW_MS + 10)
    )
    assert_rows(run_and_read(), [(NOW_MS, 1, "result")])
    delete_last_commit(run)
    clicks.land(click("ana", NOW_MS + 11), click("ana", NOW_MS + 20))
    results = [(NOW_MS, 1, "result"), (NOW_MS + 10, 2, "result")]
    assert_rows(run_and_read(), results)
    clicks.close()
    assert_rows(
        run_and_read(),
        [*results, (NOW_MS + 20, 1, "result"), (100 * NOW_MS, 1, "result")],
    )


def test_repair_spans_hourly_journal_partitions(spark, landing, output, run):
    clicks = landing(feeds.PAGE_VIEWS)
    hour_ms = 3_600_000
    for timestamps in (
        [-3, -2, hour_ms + 1, hour_ms + 2, 3 * hour_ms],
        [0, hour_ms - 1],
    ):
        clicks.land(*(click("ana", ts) for ts in timestamps))
        traffic.watch_counts(
            spark, clicks.path, output, "user_id", 3, run, slide=1, delay=0
        )
    windows_df = read_revised(spark, output).where("cnt = 2").select("window_start")
    assert_rows(
        windows_df, [(-4,), (-3,), (-2,), (hour_ms - 1,), (hour_ms,), (hour_ms + 1,)]
    )


def test_custom_measures_apply_to_windows_spanning_batches(spark, landing, output, run):
    clicks = landing(feeds.PAGE_VIEWS)
    measure = WindowMeasure(
        "names string", lambda rows: ("+".join(sorted(row.user_id for row in rows)),)
    )
    for rows in (
        [click("ana", 5), click("ben", 14)],
        [click("cy", 14), click("dee", 20), click("ana", 5)],
    ):
        clicks.land(*rows)
        traffic.watch_url_measures(
            spark,
            clicks.path,
            output,
            lambda: [measure],
            run,
            "user_id",
            10,
            5,
            delay=0,
        )
    windows_df = read_revised(spark, output).select("window_end", "names")
    assert_rows(windows_df, [(10, "ana+ana"), (15, "ana+ana+ben+cy"), (20, "ben+cy")])


def test_sql_does_not_emit_open_windows(spark, landing, output, run):
    clicks = landing(feeds.PAGE_VIEWS)
    query = "SELECT window.end AS window_end, count(*) AS cnt FROM clicks GROUP BY window(ts, '5 milliseconds')"
    for timestamps in ([1, 6], [7, 10]):
        clicks.land(*(click("ana", ts) for ts in timestamps))
        sql.run_revising_sql(spark, clicks.path, query, output, 5, run, delay=0)
    assert_rows(read_table(spark, output), [(5, 1, "result"), (10, 2, "result")])


def test_join_resumes_and_matches_late_rows(spark, landing, output, run):
    events = landing(feeds.ORDER_EVENTS)
    clicks = landing(feeds.PAGE_VIEWS)

    def run_and_read():
        joins.join_orders_to_clicks(
            spark, events.path, clicks.path, output, run, lower=-5, upper=10, delay=0
        )
        delete_last_commit(run)
        return read_revised(spark, output).select("order_ts", "click_ts")

    events.land(("ana", "a", "create", 0), ("ana", "b", "create", 100))
    clicks.land(click("ana", -6), click("ana", -5), click("ana", 11), click("ana", 99))
    assert_rows(run_and_read(), [(0, -5)])
    events.land(("ana", "b", "pay", 200))
    clicks.land(click("ana", 10), click("ben", 200))
    assert_rows(run_and_read(), [(0, -5), (0, 10), (100, 99)])


def test_late_event_retracts_pattern_match_after_crash(
    spark, landing, output, run, monkeypatch
):
    attempts = landing(feeds.LOGIN_EVENTS)
    steps = {"misses": ("event_type = 'fail'", 2), "hit": ("event_type = 'success'", 1)}

    def run_and_read(*rows):
        attempts.land(*(("ana", None, event_type, ts) for event_type, ts in rows))
        logins.watch_login_pattern(spark, attempts.path, output, steps, run, delay=0)
        return read_revised(spark, output).selectExpr(
            "transform(misses, miss -> unix_millis(miss.ts)) AS misses", "ts"
        )

    def fail_output_commit(staging, target, commit=OwnedFolder.commit_as):
        if target.path.startswith(output):
            raise OSError("lost the disk")
        return commit(staging, target)

    assert_rows(
        run_and_read(
            ("fail", 1), ("fail", 3), ("success", 5), ("fail", 10), ("fail", 20)
        ),
        [((1, 3), 5)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the disk"
    ):
        patch.setattr(OwnedFolder, "commit_as", fail_output_commit)
        run_and_read(("locked", 2), ("fail", 15), ("success", 30))
    assert_rows(run_and_read(("fail", 40)), [((15, 20), 30)])


def test_reports_resume_from_summaries_of_affected_users_only(
    spark, landing, output, run
):
    clicks = landing(feeds.PAGE_VIEWS)

    def run_and_read(*rows):
        clicks.land(*rows)
        timers.report_user_views(spark, clicks.path, output, run, period=10, delay=0)
        return read_revised(spark, output).where("user_id = 'ana'").drop("user_id")

    assert_rows(
        run_and_read(
            click("ana", 5),
            click("ana", 50),
            *(click(f"user-{n}", 1) for n in range(2_000)),
        ),
        [(15, 1)],
    )
    existing_files = count_rows_per_file(run.checkpoint)
    delete_last_commit(run)
    assert_rows(run_and_read(click("ana", 55)), [(15, 1)])
    assert (
        sum(
            count
            for path, count in count_rows_per_file(run.checkpoint).items()
            if path not in existing_files
        )
        == 2
    )
    assert_rows(run_and_read(click("ana", 2), click("ben", 61)), [(12, 2), (60, 4)])


def test_orders_time_out_on_event_time_and_late_payment_retracts_timeout(
    spark, landing, output, side, run
):
    events = landing(feeds.ORDER_EVENTS)

    def run_and_read():
        orders.watch_order_timeouts(
            spark, events.path, output, side, run, limit=10, delay=0
        )
        return [
            sorted(row.order_id for row in read_revised(spark, table).collect())
            for table in (output, side)
        ]

    events.land(
        ("ana", "a", "create", 1), ("ana", "b", "create", 2), ("ana", "a", "pay", 3)
    )
    events.land(("ana", "c", "create", 11))
    assert run_and_read() == [["a"], []]
    events.land(
        ("ana", "b", "pay", 12), ("ana", "c", "pay", 20), ("ana", "d", "create", 21)
    )
    assert run_and_read() == [["a", "c"], ["b"]]
    events.land(("ana", "b", "pay", 11))
    events.close()
    assert run_and_read() == [["a", "b", "c"], ["d"]]


def test_payment_reconciliation_waits_for_slower_feed(
    spark, landing, output, side, run
):
    app = landing(feeds.APP_PAYMENTS)
    provider = landing(feeds.PROVIDER_PAYMENTS)

    def run_and_read():
        payments.watch_payments(
            spark, app.path, provider.path, output, side, run, 5, delay=0
        )
        return read_revised(spark, output).select("order_id", "outcome")

    app.land(
        ("a", "web", 1),
        ("b", "web", 2),
        (None, "web", 3),
        ("e", "web", 47),
        ("e", "web", 48),
        ("c", "web", 100),
    )
    assert_rows(run_and_read(), [])
    provider.land(("a", "bank", "settled", 6), ("d", "bank", "settled", 50))
    assert_rows(run_and_read(), [("a", "matched"), ("b", "app_only")])
    provider.land(
        ("b", "bank", "settled", 7),
        ("e", "bank", "settled", 53),
        ("f", "bank", "settled", 55),
    )
    assert_rows(
        run_and_read(),
        [("a", "matched"), ("b", "matched"), ("e", "app_only"), ("e", "matched")],
    )
    assert_rows(read_table(spark, side).select("feed", "seq"), [("app", 3)])


def test_follow_ups_are_emitted_only_when_due_in_event_time(
    spark, landing, output, run
):
    clicks = landing(feeds.PAGE_VIEWS)

    def run_and_read():
        timers.follow_up_clicks(spark, clicks.path, output, run, after=10, delay=0)
        return (
            read_table(spark, output).where("kind = 'follow_up'").select("event_time")
        )

    clicks.land(click("ana", 1), click("ben", 2), click("ben", 11))
    assert_rows(run_and_read(), [(11,)])
    clicks.land(click("ana", 2), click("ana", 1), click("ana", 0))
    clicks.close()
    assert_rows(run_and_read(), [(10,), (11,), (12,), (21,)])


def test_click_log_emits_one_correction_per_late_click(
    spark, landing, output, side, run
):
    log = landing(feeds.CLICK_LINES)
    for timestamps in ([1, 14, 2, 15, 3], [4, -1, 16]):
        log.land(*((f"ana, /start, {ts}",) for ts in timestamps))
        click_log.watch_corrected_counts(
            spark, log.path, output, side, run, size=10, delay=5
        )
        delete_last_commit(run)
    expected = [
        (0, "result", None, 2),
        (0, "correction", 5, 3),
        (0, "correction", 6, 4),
        (-10, "correction", 7, 1),
    ]
    assert_rows(
        read_table(spark, output).select("window_start", "kind", "late_seq", "cnt"),
        expected,
    )
