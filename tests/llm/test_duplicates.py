"""Tests for exact and near-duplicate detection."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, format_string, length, translate, xxhash64

from eventweir.llm.exact_dedup import split_into_chunks, exact_duplicates
from eventweir.llm.simhash import find_close_pairs, near_duplicates
from eventweir.sources.feeds import from_rows
from tests.helpers import assert_rows, get_physical_plan, to_tuples
from tests.llm import brute_force
from tests.llm.samples import frame, make_edge_case_documents, prose


def test_chunks_are_lossless_bounded_and_stable_under_edits(spark):
    text = prose(1, 8_000)
    docs_df = frame(
        spark,
        list(
            enumerate(
                [text, "A new first sentence. " + text, "", "😀" * 100_000, "." * 1_000]
            )
        ),
    )
    rows = to_tuples(
        docs_df.orderBy("doc_id").select(
            "text", split_into_chunks(col("text")).alias("chunks")
        )
    )
    assert all(
        "".join(chunks) == text and 0 <= max(map(len, chunks)) <= 64 * 256
        for text, chunks in rows
    )
    assert len(rows[0][1]) > 20 and len(set(rows[0][1]) - set(rows[1][1])) <= 1


def test_hash_collisions_and_reordered_chunks_cause_no_false_positives(spark):
    text_a, text_b = prose(1, 500), prose(2, 500)
    docs = [
        *make_edge_case_documents(),
        (100, "ab"),
        (101, "ba"),
        (102, text_a + text_b),
        (103, text_b + text_a),
    ]
    duplicates_df = exact_duplicates(
        frame(spark, docs), chunk_hash=lambda chunk: length(chunk) % 2
    )
    assert_rows(duplicates_df, brute_force.find_exact_duplicates(docs))
    assert "Arrow" not in get_physical_plan(
        duplicates_df
    ) and "text#" not in get_physical_plan(duplicates_df)


def test_exact_dedup_handles_single_hash_collision_and_duplicate_ids(spark):
    def colliding_hash(chunk):
        return xxhash64(translate(chunk, "b", "a"))

    docs = [
        (1, "a"),
        (2, "b"),
        (3, "A"),
        (3, "other"),
        (4, "Other"),
        (5, "b"),
        (5, "b"),
        (6, None),
    ]
    assert_rows(
        exact_duplicates(frame(spark, docs), chunk_hash=colliding_hash),
        brute_force.find_exact_duplicates(docs),
    )


@pytest.mark.parametrize(("distance", "segment_bits"), [(1, 2), (2, 2), (2, 4), (3, 8)])
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(0)
    fingerprints = [0, 2**63, 2**64 - 1, 0x0123456789ABCDEF]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ 1 << rng.choice([0, 1, 2, 62, 63, rng.randrange(64)])
        )
    signed = sorted({value - (value >> 63 << 64) for value in fingerprints})
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_rows(
        find_close_pairs(
            from_rows(spark, zip(signed), "fingerprint long"), distance, segment_bits
        ),
        expected,
    )


def test_near_duplicates_are_grouped_transitively(spark):
    words = prose(1, 1_500).split()
    docs = [(100 - start, " ".join(words[start:])) for start in range(60)]
    expected = brute_force.find_near_duplicates(docs)
    fingerprints = {doc_id: int(value, 16) for doc_id, value, _ in expected}
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count() > 2
        for doc_id, _, group_id in expected
    )
    duplicates_df = near_duplicates(frame(spark, docs)).withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )
    assert_rows(duplicates_df, expected)
