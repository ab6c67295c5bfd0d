"""Tests for substring and suffix-array dedup, using small shards, buckets and ranges to exercise every boundary."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import arrays, parcels
from eventweir.llm.substring_dedup import _AnchorSearch, remove_repeated_words
from eventweir.llm.suffix_dedup import _MinimizerFilter, remove_repeated_bytes
from eventweir.llm.suffix_sort import SuffixQuery, SuffixSorter, string_row
from tests.helpers import assert_rows, to_tuples
from tests.llm import brute_force
from tests.llm.samples import frame, make_edge_case_documents


def make_repetitive_documents(alphabet, separator, max_length):
    """Generate documents with duplicate IDs. A small alphabet produces repeats of every length and alignment."""
    rng = random.Random(0)
    return [
        (
            rng.randrange(50),
            separator.join(rng.choices(alphabet, k=rng.randrange(max_length))),
        )
        for _ in range(60)
    ]


@pytest.mark.parametrize("window", [1, 8, 13])
def test_remove_repeated_words_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(parcels, "KEYS_PER_BUCKET", 500)
    docs = make_repetitive_documents("ab", " ", 150)
    cleaned_df = remove_repeated_words(frame(spark, docs), window, shard_bytes=1_000)
    expected = [
        (*stats, cleaned_text.decode())
        for *stats, cleaned_text in brute_force.repeated_words(docs, window)
    ]
    assert_rows(cleaned_df.drop("repeats"), expected)


def test_match_extends_in_both_directions_and_records_source_id(spark):
    docs = [(7, "x a b c d e f g h y"), (9, "p q a b c d e f g h"), (8, "a b c")]
    (row,) = (
        remove_repeated_words(frame(spark, docs), window=4)
        .where("n_removed > 0")
        .collect()
    )
    assert (row.doc_id, row.repeats, row.kept) == (9, [(2, 10, 7)], "p q")


def test_candidate_is_trimmed_to_span_matching_source():
    docs = pa.table({"doc_id": [2], "text": [b"a b c d e f"]})
    candidates = pa.table(
        {"start": [0], "length": [6], "source_id": [1], "passage": [b"a b c X e f"]}
    )
    assert _AnchorSearch(window=3, buckets=1).confirm_and_remove(0, docs, candidates)[
        "kept"
    ].to_pylist() == [b"d e f "]


@pytest.mark.parametrize(
    ("length", "docs"),
    [
        (3, make_repetitive_documents("abcdé", "", 20)),
        (12, make_repetitive_documents("a\0", "", 150)),
        (50, make_edge_case_documents()),
    ],
)
def test_remove_repeated_bytes_matches_brute_force(spark, monkeypatch, length, docs):
    monkeypatch.setattr(parcels, "KEYS_PER_BUCKET", 500)
    corpus_size = sum(len(text or "") for _, text in docs)
    cleaned_df = remove_repeated_bytes(
        frame(spark, docs),
        length,
        corpus_size // 4,
        SuffixSorter(range_suffixes=corpus_size // 20),
    )
    actual_df = cleaned_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS removed",
        "size(spans) AS spans",
        "kept",
    )
    assert_rows(actual_df, brute_force.repeated_bytes(docs, length))


def test_suffixes_are_sorted_and_ranges_stay_bounded_under_prefix_skew(spark):
    def build_positions(range_id, ranks, tags):
        return np.column_stack(
            [np.full_like(ranks, range_id), ranks, np.full_like(ranks, len(ranks))]
        )

    def build_prefix_table(row, positions):
        prefixes = [
            row["symbols"][start : start + depth] for start in range(len(positions))
        ]
        return pa.table([prefixes, *positions.T], ["prefix", "range", "rank", "size"])

    depth, rng = 19, random.Random(0)
    texts = [
        bytes(rng.choices([0, 255], [1, 6], k=500 + i)) + b"a" * 500 for i in range(6)
    ]
    start_masks = (
        arrays.window_start_mask(np.array([0, len(text)]), depth) for text in texts
    )
    strings = pa.concat_tables(
        map(
            string_row,
            range(6),
            (np.frombuffer(text, np.uint8) for text in texts),
            start_masks,
        )
    )
    query = SuffixQuery(
        build_positions,
        np.dtype((np.int64, (3,))),
        build_prefix_table,
        "prefix binary, range long, rank long, size long",
    )
    sorter = SuffixSorter(range_suffixes=200, waves=1, discard_unique=False)
    with sorter.read(spark.createDataFrame(strings), depth, query) as suffixes_df:
        rows = to_tuples(suffixes_df)
    sorted_rows = sorted(
        {(range_id, rank, prefix) for prefix, range_id, rank, _ in rows}
    )
    assert [row[2] for row in sorted_rows] == sorted(
        {window for text in texts for window in brute_force.windows(text, depth)}
    )
    assert len({row[:2] for row in sorted_rows}) == len(sorted_rows)
    assert max(size for *_, size in rows) < 500


@settings(database=None, deadline=None)
@given(
    st.binary(min_size=1, max_size=120), st.binary(max_size=40), st.binary(max_size=40)
)
def test_minimizer_is_independent_of_surrounding_bytes(window, prefix, suffix):
    minimizer_filter = _MinimizerFilter.for_corpus(len(window), size=1)
    standalone, embedded = (
        minimizer_filter._minimizers(np.frombuffer(data, np.uint8))
        for data in (window, prefix + window + suffix)
    )
    assert standalone.tolist() == [embedded[len(prefix)]]
