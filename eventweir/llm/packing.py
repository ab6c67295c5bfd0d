"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

Based on Ding et al., "Fewer truncations improve language modeling", 2024. Under best fit, pieces of equal length are
interchangeable, as are sequences with equal free space. The packing plan for a whole corpus can therefore be computed
from its length histogram, and the plan's size depends only on the capacity. Each piece then looks up its placement by
its rank among pieces of the same length. The result matches a single global run, with no waste at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from eventweir.llm.arrays import to_binary_array, expand_ranges
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.tokens import Encoder, prepare_for_encoding
from eventweir.sources.feeds import from_rows

CAPACITY = 2048
# Hash buckets per length when ranking, to avoid skew from common lengths such as full-capacity pieces.
_NUM_BUCKETS = 1024


class Placement(NamedTuple):
    """Assigns ``count`` pieces of ``length``, from ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. Only the first piece may be shorter.

    Each row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length`` and its token
    ``ids`` as little-endian 32-bit integers. An empty text yields one piece containing the end token id.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encoder.encode_batches(batches):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (doc_lengths - (piece_counts - 1) * capacity)[
                doc_indices
            ] + piece_indices * capacity
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        ids.astype("<u4"), np.append(0, offsets[doc_indices] + ends)
                    ),
                }
            )

    return prepare_for_encoding(docs).mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both contiguous from 0, overwriting any such columns.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns pass through. Ties are broken
    by a hash of ``doc_id`` and ``piece``, so the result does not depend on the partitioning.
    """
    spark = pieces.sparkSession
    bucket = pmod(xxhash64("doc_id", "piece"), lit(_NUM_BUCKETS))
    bucketed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length", bucket.alias("lot")
    )
    materialized = MaterializedStep.of(bucketed).rows
    bucket_counts = materialized.groupBy("length", "lot").count()
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = from_rows(spark, plan_best_fit(histogram, capacity), schema)

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lot").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = materialized.join(
        bucket_counts.select("length", "lot", bucket_offset.alias("rank")),
        ["length", "lot"],
    )
    joined = ranked.withColumn("rank", col("rank") + rank_in_bucket).join(
        broadcast(plan), "length"
    )
    return joined.where("rank >= first_rank AND rank < first_rank + count").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a best-fit decreasing plan from a histogram of piece lengths.

    Each length splits at most one run of equivalent sequences into three, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. This bounds the plan size regardless of the number of pieces.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    sequences = _OpenSequences(capacity)
    num_opened = 0
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            if run := sequences.take_tightest(length):
                free_space, first_sequence, num_available = run
            else:
                free_space = capacity
                first_sequence = num_opened
                num_available = -(-(total - rank) // (capacity // length))
                num_opened += num_available
            # Adding a piece only reduces free space, so a sequence remains the best fit until no more pieces fit.
            per_sequence = free_space // length
            count = min(total - rank, num_available * per_sequence)
            plan.append(
                Placement(
                    length,
                    rank,
                    count,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_filled, remainder = divmod(count, per_sequence)
            num_used = num_filled + (remainder > 0)
            sequences.add(
                free_space - per_sequence * length, first_sequence, num_filled
            )
            sequences.add(
                free_space - remainder * length,
                first_sequence + num_filled,
                num_used - num_filled,
            )
            sequences.add(
                free_space, first_sequence + num_used, num_available - num_used
            )
            rank += count
    return plan


class _OpenSequences:
    """Runs of consecutive sequences, indexed by their free space.

    Uses a segment tree over the possible free-space values. Each node stores the largest value in use in its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            self._runs[free_space].append((first_sequence, count))
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the best-fitting run for ``length`` as (free space, first sequence, count), or None if no run fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        first_sequence, count = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, first_sequence, count

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
