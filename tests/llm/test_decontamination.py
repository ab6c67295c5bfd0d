"""Tests for benchmark contamination detection."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm.decontamination import _BenchmarkMatcher, find_benchmark_overlap
from eventweir.llm.words import CASE_PRESERVING_TABLE, TokenizedBatch
from eventweir.llm.wu_manber import WuManber
from tests.helpers import assert_rows, get_physical_plan, to_tuples
from tests.llm import brute_force
from tests.llm.samples import BENCHMARK_ITEMS, frame, make_edge_case_documents, prose


@settings(database=None, deadline=None)
@given(st.integers(), st.integers(1, 14))
def test_matcher_agrees_with_brute_force_for_all_pattern_lengths(seed, window):
    def make_texts(count, max_words):
        return [
            (n, " ".join(rng.choices(["a", "B,"], [3, 1], k=rng.randrange(max_words))))
            for n in range(count)
        ]

    rng = random.Random(seed)
    docs = make_texts(5, 300)
    items = make_texts(rng.randrange(1, 8), 20)
    benchmark = pa.table(
        {
            "item_id": [str(n) for n, _ in items],
            "text": [text.encode() for _, text in items],
        }
    )
    batch = pa.record_batch(
        {
            "doc_id": range(5),
            "text_hash": range(5),
            "text": [text.encode() for _, text in docs],
        }
    )
    actual = pa.Table.from_batches(
        _BenchmarkMatcher(benchmark, window).scan([batch])
    ).drop_columns("text_hash")
    assert to_tuples(actual) == [
        row[:4] for row in brute_force.compute_benchmark_overlap(docs, items, window)
    ]


def test_wu_manber_verifies_hash_matches_and_skips_clean_text():
    item, clean = (
        TokenizedBatch.of(
            pa.array([prose(seed, 2_000).encode()]), CASE_PRESERVING_TABLE
        )
        for seed in (1, 2)
    )
    matcher = WuManber.build(item, np.arange(20), np.arange(20), np.full(20, 13))
    assert len(matcher._stops(clean.hashes())[0]) < len(clean) / 100
    assert matcher.search(item, item.hashes()).shape == (3, 20)
    assert matcher.search(clean, item.hashes()).shape == (3, 0)


def test_partitioned_benchmark_matches_brute_force(spark):
    docs = make_edge_case_documents() * 2
    items = [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (77, BENCHMARK_ITEMS[1][1])]
    overlap_df = find_benchmark_overlap(
        frame(spark, docs),
        frame(spark, items, "item_id long, text string"),
        part_bytes=200,
    )
    assert_rows(overlap_df, brute_force.compute_benchmark_overlap(docs, items))


def test_flags_exactly_five_percent_overlap_without_shuffle(spark):
    docs_df = spark.range(19, 21).selectExpr(
        "id AS doc_id", "repeat('word ', int(id)) || 'NEEDLE' AS text"
    )
    overlap_df = find_benchmark_overlap(
        docs_df, frame(spark, [("x", "needle")], "item_id string, text string")
    )
    assert_rows(
        overlap_df, [(19, 20, (19,), ("x",), True), (20, 21, (20,), ("x",), False)]
    )
    assert "Exchange" not in get_physical_plan(overlap_df)
