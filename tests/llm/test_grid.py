"""Tests for the popcount grid used to join similar SimHash fingerprints."""

from itertools import product

import pytest

from eventweir.llm.simhash import _explode_nearby_cells, find_close_pairs
from eventweir.sources.feeds import from_rows
from tests.helpers import assert_rows, get_physical_plan

FINGERPRINTS = [0, -1, -(2**63), 0x0123456789ABCDEF]


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_each_cell_within_radius_is_emitted_once(spark, radius):
    expected = []
    for fingerprint, deltas in product(
        FINGERPRINTS, product(range(-radius, radius + 1), repeat=4)
    ):
        counts = [
            (fingerprint >> 16 * i & 0xFFFF).bit_count() + delta
            for i, delta in enumerate(deltas)
        ]
        if sum(map(abs, deltas)) <= radius and all(
            0 <= count <= 16 for count in counts
        ):
            expected.append(
                (fingerprint, sum(count << 16 * i for i, count in enumerate(counts)))
            )
    assert_rows(
        _explode_nearby_cells(
            from_rows(spark, zip(FINGERPRINTS), "fingerprint long"), radius, 16
        ),
        expected,
    )


def test_self_join_reuses_shuffle_exchange(spark, output):
    from_rows(spark, zip(FINGERPRINTS), "fingerprint long").write.parquet(output)
    pairs_df = find_close_pairs(spark.read.parquet(output), max_distance=2)
    assert pairs_df.collect() == [(-(2**63), 0)]
    assert "ReusedExchange" in get_physical_plan(
        pairs_df
    ) and "lambdafunction" not in get_physical_plan(pairs_df)
