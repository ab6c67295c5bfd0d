"""Boundary-condition tests for queries, with hand-computed expected results."""

import pytest

from eventweir.queries import lateness, logins, orders, rules, sql, windows
from eventweir.sources import feeds
from tests.helpers import assert_rows, click
from tests.odd_tables import write_table

SECOND, MINUTE, HOUR = 1_000, 60_000, 3_600_000
TIME_LIMIT = 15 * MINUTE


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes each named feed's rows, with sequence numbers from 1, and runs a query on them."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            feed = getattr(feeds, name.upper())
            columns = " ".join(field.split()[0] for field in feed.schema.split(","))
            write_table(
                feed.path_in(tmp_path),
                columns,
                [(seq, *row) for seq, row in enumerate(rows, 1)],
            )
        return query(spark, str(tmp_path))

    return run_query


def test_funnel_requires_order_after_click_and_payment_within_time_limit(ask):
    clicks = [click(user, 10) for user in ("ana", "ben", "cy", None)] + [
        click("dee", HOUR - 1),
        click("ana", HOUR),
    ]
    events = [
        ("ana", "a", "create", 10),
        ("ana", "a", "pay", 10 + TIME_LIMIT),
        ("ben", "b", "create", 9),
        ("ben", "b", "pay", 11),
        ("cy", None, "create", 11),
        ("cy", None, "pay", 12),
        ("dee", "d", "create", HOUR - 1),
        (None, "d", "pay", HOUR - 2 + TIME_LIMIT),
    ]
    funnel_df = ask(
        orders.hourly_purchase_funnel, page_views=clicks, order_events=events
    )
    assert_rows(funnel_df, [(0, 4, 3, 1), (HOUR, 1, 0, 0)])


def test_audit_flags_mismatches_between_pay_events_and_settlements(ask):
    events = [
        ("u", "a", "create", 5),
        ("u", "a", "pay", 5),
        ("u", "b", "create", 9),
        ("u", "b", "create", 0),
    ]
    events += [("u", "b", "pay", TIME_LIMIT), ("u", "d", "create", None)]
    app = [("a", "web", 0), ("b", "web", 5_000), ("b", "web", 5_000)]
    provider = [
        ("a", "bank", "settled", 5_001),
        ("b", "bank", "declined", 0),
        ("c", "bank", "settled", 1),
    ]
    assert_rows(
        ask(
            orders.order_settlement_audit,
            order_events=events,
            app_payments=app,
            provider_payments=provider,
        ),
        [
            ("a", 5, True, 1, 1, False, True),
            ("b", 0, False, 2, 1, True, True),
            ("c", None, False, 0, 1, False, False),
        ],
    )


def test_attribution_bounds_are_inclusive_and_orders_are_deduplicated(ask):
    ts_by_url = {"/early": -5_001, "/first": -5_000, "/last": 10_000, "/late": 10_001}
    clicks = [click("ana", ts, url) for url, ts in ts_by_url.items()] * 2 + [
        click("ben", 0, "/last"),
        click(None, 0),
    ]
    events = [
        ("ana", "a", "create", 0),
        ("ana", "a", "create", 1),
        ("ana", "a", "pay", TIME_LIMIT - 1),
    ]
    events += [
        ("ben", "b", "create", 0),
        ("ben", "b", "pay", -1),
        (None, "c", "create", 0),
    ]
    attribution_df = ask(
        orders.url_order_attribution, page_views=clicks, order_events=events
    )
    assert_rows(attribution_df, [("/first", 1, 1), ("/last", 2, 1)])


def test_order_counts_alerts_in_lookback_window_with_exclusive_bounds(ask):
    attempts = [("ana", None, "fail", ts) for ts in (1, 2, 3, 4)]
    events = [
        ("ana", None, "create", ts) for ts in (2, 3, 4, 3 + TIME_LIMIT, 4 + TIME_LIMIT)
    ]
    flagged_df = ask(
        logins.orders_after_login_alerts, login_events=attempts, order_events=events
    )
    assert_rows(
        flagged_df,
        [
            (2, None, "ana", 3, 1, 3),
            (3, None, "ana", 4, 2, 4),
            (4, None, "ana", 3 + TIME_LIMIT, 1, 4),
        ],
    )


def test_trending_urls_require_view_growth_and_break_ties_by_url(ask):
    clicks = [
        click("u", -1, "/flat"),
        click("u", 0, "/flat"),
        click("u", -HOUR, "/b"),
        click("u", -HOUR - 1, "/a"),
    ]
    clicks += [click("u", HOUR - 1, url) for url in ("/b", "/b", "/a", None)] + [
        click("u", HOUR, "/next")
    ]
    trending_df = ask(windows.trending_urls, page_views=clicks).where(
        "unix_millis(window_start) = 0"
    )
    assert_rows(trending_df, [(0, HOUR, 1, "/a", 1, 0, 1), (0, HOUR, 2, "/b", 2, 1, 1)])


def test_click_is_dropped_once_watermark_reaches_window_end(ask):
    clicks = [
        click("u", ts) for ts in (15 * SECOND, 9_999, 0, 10 * SECOND, -20_001, None)
    ]
    expected = [
        (0, 2, 3, 2),
        (1_000, 2, 3, 2),
        (5_000, 2, 3, 2),
        (30_000, 4, 1, 1),
        (300_000, 5, 0, 0),
    ]
    assert_rows(ask(lateness.watermark_delay_tradeoff, page_views=clicks), expected)


def test_cumulative_windows_emit_without_new_clicks_and_reset_hourly(ask):
    clicks = [
        click("ana", 30 * MINUTE),
        click("ana", 40 * MINUTE - 1, None),
        click("", HOUR - 1),
        click(None, 0),
    ]
    counts_df = ask(
        windows.cumulative_unique_visitors,
        page_views=[*clicks, click("ana", 2 * HOUR - 1)],
    )
    assert_rows(
        counts_df,
        [
            (0, 40 * MINUTE, 2, 1),
            (0, 50 * MINUTE, 2, 1),
            (0, HOUR, 3, 2),
            (HOUR, 2 * HOUR, 1, 1),
        ],
    )


def test_rule_trial_matches_overlap_and_null_action_breaks_sequence(ask):
    actions = [
        ("ana", "inspect"),
        ("ben", "add"),
        ("ana", "inspect"),
        ("ana", "inspect"),
        ("ben", "purchase"),
    ]
    actions += [
        ("cy", "open"),
        ("cy", None),
        ("cy", "purchase"),
        (None, "add"),
        (None, "purchase"),
    ]
    trial_df = ask(
        rules.inline_rule_trial, user_actions=[(*action, None) for action in actions]
    )
    assert_rows(
        trial_df,
        [
            ("add", "purchase", 1, 1),
            ("inspect", "inspect", 2, 1),
            ("open", "purchase", 0, 0),
        ],
    )


def test_rule_takes_effect_at_publish_time_and_higher_id_breaks_ties(ask):
    rule_rows = [("open", "pay", 10), ("open", "pay", 10), ("pay", None, 20)]
    actions = [("open", None), ("pay", 10), (None, 19), ("pay", 9), (None, 20)]
    rates_df = ask(
        rules.rule_hit_rates,
        action_rules=rule_rows,
        user_actions=[("ana", *action) for action in actions],
    )
    assert_rows(rates_df, [(1, 0, 0, None), (2, 2, 1, 0.5), (3, 1, 0, 0.0)])


def test_summary_skips_malformed_lines_and_breaks_ties_by_url(ask):
    # The malformed lines are synthetic test data.
    lines = [
        "ana, /b, 0",
        "\t, /a ,+59999,more",
        "ana,,60000",
        "ana, /b, -1",
        "ana, /b, 1.5",
        "ana;/b;1",
    ]
    summary_df = ask(windows.traffic_summary_from_logs, click_lines=zip(lines))
    assert_rows(
        summary_df,
        [
            (-MINUTE, 1, 1, 1.0, "/b", 1),
            (0, 2, 2, 1.0, "/a", 1),
            (MINUTE, 1, 1, 1.0, "", 1),
        ],
    )


def test_url_trail_drops_leading_blank_urls_and_keeps_later_ones(ask):
    clicks = [
        click("ana", 9 - i, url)
        for i, url in enumerate([None, "", "/a", None, "/a", ""])
    ]
    trails_df = ask(sql.sql_user_url_trail, page_views=[*clicks, click(None, 1, None)])
    assert_rows(trails_df, [("ana", "/a, , /a, "), (None, "")])
