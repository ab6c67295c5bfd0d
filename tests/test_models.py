"""Tests that evaluate the models against simple baselines on held-out data, and on injected anomalies."""

import random
from collections import Counter, defaultdict

import numpy as np

from eventweir.jobs.learning import predict_next_urls, score_timeout_risk
from eventweir.models import next_url, timeout_risk
from eventweir.queries import learning
from eventweir.queries.fragments import CLICKS, ORDERS
from eventweir.sinks.tables import VersionedTable
from eventweir.sources.feeds import ORDER_EVENTS, PAGE_VIEWS, from_rows
from tests.helpers import assert_rows, run_duckdb_query, events, to_tuples
from tests.odd_tables import MIDNIGHT_MS, write_table

PAGE_TRANSITIONS_SQL = f"""
    SELECT seq, url, lead(url) OVER path AS next_url, ms, lead(ms) OVER path
    FROM {CLICKS} WHERE user_id NOTNULL AND url NOTNULL AND ms NOTNULL
    WINDOW path AS (PARTITION BY user_id ORDER BY ms, seq) QUALIFY next_url NOTNULL"""

LATER_ORDERS_SQL = f"""
    SELECT order_id,
           NOT EXISTS (FROM {ORDERS} pay WHERE event_type = 'pay' AND pay.order_id = placed.order_id
                       AND pay.ms - placed.ms BETWEEN 0 AND 899999),
           NOT EXISTS (FROM {CLICKS} click WHERE url = '/checkout' AND click.user_id = placed.user_id
                       AND placed.ms - click.ms BETWEEN 0 AND 5000)
    FROM (FROM {ORDERS} WHERE event_type = 'create' AND order_id NOTNULL AND ms NOTNULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ms, seq) = 1) placed
    WHERE ms >= {MIDNIGHT_MS}"""


def area_under_roc(rows):
    """Return the ROC AUC: the fraction of (timed out, paid) pairs ranked correctly, with ties counted as 0.5."""
    positive, negative = (
        np.array([float(score) for _, label, score in rows if label == target])
        for target in (1, 0)
    )
    return (np.sign(positive[:, None] - negative[None, :]).mean() + 1) / 2


def test_next_url_accuracy_meets_most_frequent_successor_baseline(spark, medium_tables):
    transitions = to_tuples(run_duckdb_query(medium_tables, PAGE_TRANSITIONS_SQL))
    successor_counts = defaultdict(Counter)
    for _, url, successor, _, successor_ms in transitions:
        if successor_ms < MIDNIGHT_MS:
            successor_counts[url][successor] += 1
            successor_counts[None][successor] += 1
    baseline = {
        url: min(counts, key=lambda page: (-counts[page], page))
        for url, counts in successor_counts.items()
    }

    predictions = learning.next_url_prediction(spark, medium_tables)

    assert_rows(
        predictions.drop("predicted_url"),
        [row[:3] for row in transitions if row[3] >= MIDNIGHT_MS],
    )
    rows = to_tuples(predictions)
    assert {predicted for *_, predicted in rows} <= set(successor_counts[None])
    hits = sum(actual == predicted for _, _, actual, predicted in rows)
    assert hits >= sum(
        actual == baseline.get(url, baseline[None]) for _, url, actual, _ in rows
    )


def test_next_url_job_reports_hit_rate(spark, odd_tables, tiny_slices, tmp_path):
    output_dirs = (f"{tmp_path}/{name}" for name in ("model", "output", "quality"))
    rows = to_tuples(
        predict_next_urls(
            spark, PAGE_VIEWS.path_in(odd_tables), learning.CUTOFF, *output_dirs
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(
        t[:3]
        for t in to_tuples(run_duckdb_query(odd_tables, PAGE_TRANSITIONS_SQL))
        if t[3] >= MIDNIGHT_MS
    )
    hit_rate = sum(actual == predicted for _, _, actual, predicted in rows) / len(rows)
    assert_rows(
        VersionedTable(spark, f"{tmp_path}/quality").read(),
        [("hit_rate", round(hit_rate, 12))],
    )


def test_next_url_backs_off_from_url_to_section_to_site(spark):
    transitions = (
        [("/item?a", "/basket")] * 40
        + [("/item?b", "/help")]
        + [("/item?c", "/saved")] * 25
    )
    training_data = from_rows(
        spark, transitions + [("/start", "/find")] * 50, "url string, next_url string"
    )
    urls = from_rows(
        spark, [("/item?b",), ("/item?c",), ("/item?new",), ("/unheard",)], "url string"
    )
    assert_rows(
        next_url.predict(next_url.train(training_data), urls),
        [
            ("/item?b", "/basket"),
            ("/item?c", "/saved"),
            ("/item?new", "/basket"),
            ("/unheard", "/find"),
        ],
    )
    assert_rows(
        next_url.predict(next_url.train(training_data.limit(0)), urls).select(
            "predicted_url"
        ),
        [(None,)] * 4,
    )


def test_timeout_risk_auc_meets_checkout_rule_baseline(spark, medium_tables):
    baseline = to_tuples(run_duckdb_query(medium_tables, LATER_ORDERS_SQL))
    scores = learning.order_timeout_risk(spark, medium_tables)
    assert_rows(scores.drop("risk"), [row[:2] for row in baseline])
    assert all(0 <= risk <= 1 for *_, risk in to_tuples(scores))
    assert area_under_roc(to_tuples(scores)) >= area_under_roc(baseline) - 0.01 > 0.6


def test_timeout_risk_job_reports_auc(spark, odd_tables, tmp_path):
    output_dirs = (f"{tmp_path}/{name}" for name in ("model", "output", "quality"))
    source_paths = ORDER_EVENTS.path_in(odd_tables), PAGE_VIEWS.path_in(odd_tables)
    scores = score_timeout_risk(spark, *source_paths, learning.CUTOFF, *output_dirs)
    assert_rows(
        scores.drop("risk"),
        [row[:2] for row in to_tuples(run_duckdb_query(odd_tables, LATER_ORDERS_SQL))],
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/quality").read().first().metric
        == "area_under_roc"
    )


def test_risk_features_do_not_leak_events_after_order_creation(spark):
    def build_features(orders, clicks):
        order_events = events(
            spark, "user_id string, order_id string, event_type string, ts long", orders
        )
        df = timeout_risk.build_order_features(
            order_events, events(spark, "user_id string, url string, ts long", clicks)
        )
        return df.where("order_id = 'new'").first().features

    orders = [
        ("ana", "old", "create", 0),
        ("ana", "open", "create", 500_000),
        ("ana", "new", "create", 1_000_000),
    ]
    clicks = [("ana", "/checkout", 995_000)]
    future_orders = [
        ("ana", "open", "pay", 1_000_001),
        ("ana", "new", "pay", 1_000_001),
    ]
    features_at_creation = build_features(orders, clicks)
    assert features_at_creation == [0.5, 1.0, 0.0]
    assert (
        build_features(orders + future_orders, [*clicks, ("ana", "/basket", 1_000_001)])
        == features_at_creation
    )


def test_flags_injected_surge_and_outage_but_not_site_wide_spike(spark, tmp_path):
    rng = random.Random(3)
    clicks = [(None, MIDNIGHT_MS), ("/start", None)]
    for window in range(30):
        weights = {
            "/start": 50,
            "/basket": 0 if window == 20 else 25,
            "/saved": 24,
            "/item": 20 if window == 7 else 1,
        }
        urls = rng.choices(
            list(weights), list(weights.values()), k=2_000 if window == 12 else 400
        )
        clicks += [
            (url, MIDNIGHT_MS + window * 300_000 + rng.randrange(300_000))
            for url in urls
        ]
    rows = [(seq, "ana", url, ts, MIDNIGHT_MS) for seq, (url, ts) in enumerate(clicks)]
    write_table(tmp_path / "page_views.parquet", "seq user_id url ts arrived_at", rows)

    anomalies = learning.url_traffic_anomalies(spark, str(tmp_path)).select(
        "url", "window_start", "kind"
    )

    assert_rows(
        anomalies,
        [
            ("/item", MIDNIGHT_MS + 7 * 300_000, "surge"),
            ("/basket", MIDNIGHT_MS + 20 * 300_000, "drop"),
        ],
    )
