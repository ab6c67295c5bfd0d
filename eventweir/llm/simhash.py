"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid join on per-segment bit counts.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count vectors is a lower
bound on the Hamming distance. Two vectors are within distance d if and only if some grid cell is within d/2 of both.
Each fingerprint is therefore exploded to its neighboring cells, turning the range join into an equi-join on the
cell, and candidate pairs are verified by exact Hamming distance. Fingerprints are deduplicated first, so large
groups of exact duplicates do not skew the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from eventweir.llm.arrays import expand_ranges
from eventweir.llm.corpus import select_text_bytes, split_batches
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.words import LOWER_CASE_TABLE, TokenizedBatch
from eventweir.operators.components import connected_components
from eventweir.plans.skew import join_lookup

# Shorter segments give a finer grid. With two bits, unrelated fingerprints collide in about 1 in 10**10 cases.
SEGMENT_BITS = 2

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Texts without words have fingerprint zero, which is matched
    like any other.
    """
    fingerprints_df = MaterializedStep.of(fingerprints(docs, shingle, seed)).rows
    distinct_df = MaterializedStep.of(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    ).rows
    with MaterializedStep.of(
        find_close_pairs(distinct_df, max_distance, segment_bits)
    ) as edges:
        components = connected_components(edges).toDF("fingerprint", "component")
    members = distinct_df.join(components, "fingerprint")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    joined_df = distinct_df.join(
        join_lookup(components, component_ids, ["component"]), "fingerprint", "left"
    )
    component_lookup = joined_df.select(
        "fingerprint", coalesce("component_id", "first_id").alias("component_id")
    )
    return join_lookup(fingerprints_df, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is ``shingle``
    consecutive words, with A-Z lowercased, joined by spaces. Repeated shingles count once per occurrence. A text
    with fewer words is treated as a single shingle.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_fingerprints = _compute_fingerprints(
                TokenizedBatch.of(batch["text"], LOWER_CASE_TABLE), shingle, seed
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": batch_fingerprints}
            )

    return select_text_bytes(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_close_pairs(
    fingerprints_df: DataFrame, max_distance: int, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs ``a`` < ``b`` with a Hamming distance of at most ``max_distance``.

    The number of cells per fingerprint grows as the number of segments to the power of half the distance, so use
    longer segments for distances above 2.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, and a distance is not negative"
        )
    left = _explode_nearby_cells(
        fingerprints_df, (max_distance + 1) // 2, segment_bits
    ).toDF("a", "cell")
    right = _explode_nearby_cells(
        fingerprints_df, max_distance // 2, segment_bits
    ).toDF("b", "cell")
    # Force a sort-merge join: the optimizer does not account for the exploded rows and might broadcast them.
    candidates = left.join(right.hint("merge"), "cell").where("a < b")
    return (
        candidates.where(expr("bit_count(a ^ b)") <= max_distance)
        .select("a", "b")
        .distinct()
    )


def _compute_fingerprints(words: TokenizedBatch, shingle: int, seed: int) -> np.ndarray:
    counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    starts = expand_ranges(words.offsets[:-1], counts)
    rows = np.repeat(np.arange(len(counts)), counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle, words.offsets[1:][rows])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(rows * 256 + byte_values, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _explode_nearby_cells(
    fingerprints_df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint to one row per ``cell`` within Manhattan distance ``radius`` of its own cell.

    A cell is an integer that packs the bit count of each segment. Neighbors are generated by moves that change one
    count by one. Moves visit segments in ascending order and never reverse, so each cell is generated exactly once.
    """
    shifts = range(0, 64, segment_bits)
    mask = (1 << segment_bits) - 1
    segment_exprs = (
        f"shiftleft(bigint(bit_count(shiftrightunsigned(fingerprint, {shift}) & {mask})), {shift})"
        for shift in shifts
    )
    # The last move is a no-op that pads paths shorter than the radius.
    moves = ", ".join(
        f"({shift}, {step})" for shift, step in [*product(shifts, (-1, 1)), (64, 0)]
    )
    count_expr = f"(shiftrightunsigned(cell, shift) & {mask})"
    is_forward_move = "shift > last_shift OR (shift = last_shift AND step = last_step)"

    paths = fingerprints_df.selectExpr(
        "fingerprint",
        " | ".join(segment_exprs) + " AS cell",
        "-1 AS last_shift",
        "0 AS last_step",
    )
    for _ in range(radius):
        candidate_moves = paths.selectExpr(
            "*", f"inline(array({moves})) AS (shift, step)"
        )
        paths = candidate_moves.where(
            f"({is_forward_move}) AND {count_expr} + step BETWEEN 0 AND {segment_bits}"
        ).selectExpr(
            "fingerprint",
            f"cell ^ shiftleft({count_expr} ^ ({count_expr} + step), shift) AS cell",
            "shift AS last_shift",
            "step AS last_step",
        )
    return paths.select("fingerprint", "cell")
