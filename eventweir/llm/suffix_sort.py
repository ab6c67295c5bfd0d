"""Distributed suffix sorting using the difference cover {1, 2} modulo 3 (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006:

1. Sort the symbol triples at the sampled positions (those not divisible by 3) and name each triple by its rank.
2. Concatenate the names into a reduced string of two thirds the length, and rank its suffixes recursively.
3. Merge the remaining suffixes with the sampled ones. For any two positions, a common shift of 0, 1 or 2 moves both
   to sampled positions, so any two suffixes can be compared using a few symbols and two ranks.

Suffixes are compared up to a given depth, which shrinks to a third at each level and bounds the recursion. Adjacent
suffixes get the same rank if and only if their prefixes of that depth are equal. No hashing is used.

The input is a table of bounded-size strings: ``shard`` (an integer id), ``symbols`` (fixed-width, big-endian) and
``wanted`` (a packed bitmask of the suffixes to sort, each at least as long as the depth). All suffixes in the table
are sorted globally by a sample sort in which each task holds one range partition at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    changes,
    coverage_mask,
    read_64bit_words,
    flatten_binary_array,
)
from eventweir.llm.parcels import (
    PARCELS,
    pack_requests,
    answer_requests,
    unpack_responses,
)
from eventweir.llm.steps import MaterializedStep

STRINGS_SCHEMA = "shard int, symbols binary, wanted binary, n_wanted long"
SUFFIXES_PER_RANGE = 500_000
NUM_WAVES = 2
# These two limit the size of the sample collected to the driver and of the splitters serialized with each task.
MAX_RANGES = 1 << 18
SAMPLES_PER_RANGE = 32

# Sort directly up to this depth, where a suffix's prefix is no longer than the key the merge would compare.
_DIRECT_DEPTH = 4
_RANKS_SCHEMA = "shard int, ranks binary"

Row = dict[str, Any]


def string_row(shard: int, symbols: np.ndarray, wanted: np.ndarray) -> pa.Table:
    """Build one ``STRINGS_SCHEMA`` row from a string's symbols and a mask of the suffixes to sort."""
    return pa.table(
        {
            "shard": pa.array([shard], pa.int32()),
            "symbols": [symbols.tobytes()],
            "wanted": [np.packbits(wanted).tobytes()],
            "n_wanted": [int(np.count_nonzero(wanted))],
        }
    )


@dataclass(frozen=True)
class SuffixQuery:
    """A computation to run over the sorted suffixes.

    ``answer(range_id, ranks, tags)`` receives the suffixes of one range partition, densely ranked within it, and
    returns one ``dtype`` value per suffix. The optional ``tags(row)`` returns a 64-bit integer for each wanted suffix
    of a string; equal suffixes within a string may all receive the result of the first. ``finish(row, results)``
    converts the results for a string's wanted suffixes into rows of ``schema``.
    """

    answer: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
    dtype: np.dtype
    finish: Callable[[Row, np.ndarray], pa.Table]
    schema: str
    tags: Callable[[Row], np.ndarray] | None = None
    if_unique: int = 0


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes in ranges of about ``range_suffixes``, processed in ``waves`` passes to reduce peak disk usage.

    A suffix is unique if the suffixes at its next two sampled positions are both unique. With ``discard_unique``, it
    is excluded from the final merge and receives the query's ``if_unique`` value.
    """

    range_suffixes: int = SUFFIXES_PER_RANGE
    waves: int = NUM_WAVES
    discard_unique: bool = True

    def read(
        self, strings_df: DataFrame, depth: int, query: SuffixQuery
    ) -> MaterializedStep:
        """Sort the wanted suffixes of byte strings by their first ``depth`` bytes and run ``query`` on them."""
        return self._sort(
            strings_df, _Order(1, depth), lambda partitioner: query, self.discard_unique
        )[0]

    def _sort(
        self,
        strings_df: DataFrame,
        order: _Order,
        query_factory: Callable[[_RangePartitioner], SuffixQuery],
        discard_unique: bool = False,
    ) -> tuple[MaterializedStep, _RangePartitioner]:
        if order.depth <= _DIRECT_DEPTH:
            return self._sample_sort(strings_df, order, query_factory)
        names_step, name_width = self._name_triples(strings_df, order)
        with names_step as reduced_df:
            ranks_step, partitioner = self._sort(
                reduced_df,
                _Order(name_width, order.inner_depth),
                _make_rank_query(_build_rank_row, _RANKS_SCHEMA),
            )
        with ranks_step as sample_ranks_df:
            joined_step = MaterializedStep.of(
                strings_df.join(sample_ranks_df.hint("merge"), "shard")
            )
        with joined_step as ranked_df:
            merge_order = _MergeOrder(
                order.width, order.depth, partitioner.rank_width, discard_unique
            )
            return self._sample_sort(ranked_df, merge_order, query_factory)

    def _name_triples(
        self, strings_df: DataFrame, order: _Order
    ) -> tuple[MaterializedStep, int]:
        """Return the reduced strings of sampled triple names and the width of a name in bytes."""
        triple_order = _TripleOrder(order.width, 3, order)
        if order.width == 1:
            # A byte triple is already its own rank among all possible triples, and is shorter than any other name.
            return (
                MaterializedStep.of(
                    _map_rows(strings_df, triple_order.packed, STRINGS_SCHEMA)
                ),
                3,
            )
        names_step, partitioner = self._sample_sort(
            strings_df,
            triple_order,
            _make_rank_query(triple_order.named, STRINGS_SCHEMA),
        )
        return names_step, partitioner.rank_width

    def _sample_sort(
        self,
        strings_df: DataFrame,
        order: _Order,
        query_factory: Callable[[_RangePartitioner], SuffixQuery],
    ) -> tuple[MaterializedStep, _RangePartitioner]:
        partitioner = _RangePartitioner.sample(strings_df, order, self.range_suffixes)
        query = query_factory(partitioner)
        n_waves = min(self.waves, partitioner.count)
        record_dtype = np.dtype(
            (np.uint8, (order.record_width + 8 * bool(query.tags),))
        )

        def build_wave(wave: int) -> DataFrame:
            def build_requests(row: Row) -> pa.Table:
                suffixes = order.suffixes(row)
                send_indices, range_ids, _ = partitioner.route(suffixes)
                in_wave = range_ids % n_waves == wave
                records = suffixes.records(send_indices[in_wave])
                if query.tags:
                    tags = query.tags(row)[suffixes.kept][send_indices[in_wave]]
                    records = _hstack_bytes(records, tags.view(np.uint8).reshape(-1, 8))
                return pack_requests(row["shard"], range_ids[in_wave], records)

            return answer_requests(
                _map_rows(strings_df, build_requests, PARCELS),
                record_dtype,
                process_range,
            )

        def process_range(range_id: int, records: np.ndarray) -> np.ndarray:
            keys, tags = np.hsplit(records, [order.record_width])
            return query.answer(
                range_id, order.ranks(keys), tags.ravel().view(np.int64)
            )

        def finalize_shard(string_table: pa.Table, responses: pa.Table) -> pa.Table:
            (row,) = string_table.to_pylist()
            suffixes = order.suffixes(row)
            response_indices = np.full(len(suffixes.kept), -1)
            response_indices[suffixes.kept] = partitioner.route(suffixes)[2]
            results = np.concatenate(
                [
                    unpack_responses(responses, query.dtype),
                    np.full(1, query.if_unique, query.dtype),
                ]
            )
            return query.finish(row, results.take(response_indices, axis=0))

        with MaterializedStep.of(*map(build_wave, range(n_waves))) as responses_df:
            cogrouped = strings_df.groupBy("shard").cogroup(
                responses_df.groupBy("shard")
            )
            return (
                MaterializedStep.of(
                    cogrouped.applyInArrow(finalize_shard, query.schema)
                ),
                partitioner,
            )


@dataclass(frozen=True)
class _Suffixes:
    """A string's wanted suffixes filtered by ``kept``, with their leading bytes as integers and a record builder."""

    kept: np.ndarray
    leads: np.ndarray
    records: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Order:
    """Orders suffixes by their first ``depth`` symbols of ``width`` bytes each. That prefix is the suffix's record."""

    width: int
    depth: int

    @property
    def inner_depth(self) -> int:
        """The number of complete triples that fit in the depth after the maximum shift of two to a sampled position."""
        return (self.depth - 2) // 3

    @property
    def record_width(self) -> int:
        return self.width * self.depth

    def wanted(self, row: Row) -> np.ndarray:
        return np.unpackbits(
            _as_byte_array(row["wanted"]), count=len(row["symbols"]) // self.width
        ).view(bool)

    def sample(self, row: Row) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled positions in reduced-string order and a mask of those required by wanted suffixes."""
        wanted = self.wanted(row)
        is_required = wanted | np.roll(wanted, 1) | np.roll(wanted, 2)
        positions = np.concatenate(
            [np.arange(residue, len(wanted), 3) for residue in (1, 2)]
        )
        return positions, is_required[positions]

    def positions(self, row: Row) -> np.ndarray:
        return np.flatnonzero(self.wanted(row))

    def suffixes(self, row: Row) -> _Suffixes:
        positions = self.positions(row)
        keep_mask = np.ones(len(positions), bool)
        prefixes = self.leads_at(row, positions)
        return _Suffixes(
            keep_mask,
            prefixes,
            lambda indices: self.symbols_at(row, positions[indices], self.depth),
        )

    def leads_at(self, row: Row, positions: np.ndarray) -> np.ndarray:
        excess_bits = 8 * max(8 - self.width * self.depth, 0)
        return (
            read_64bit_words(_as_byte_array(row["symbols"]), ">u8")[:: self.width][
                positions
            ]
            >> excess_bits
        )

    def symbols_at(self, row: Row, positions: np.ndarray, count: int) -> np.ndarray:
        size = count * self.width
        padded = row["symbols"] + bytes(size)
        windows = np.ndarray(
            len(row["symbols"]) // self.width, f"V{size}", padded, strides=(self.width,)
        )
        return windows[positions].view(np.uint8).reshape(-1, size)

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return the dense rank of each record. Equal prefixes share a rank."""
        return _compute_dense_ranks(records)


@dataclass(frozen=True)
class _TripleOrder(_Order):
    """Orders the sampled triples required by the recursive step of ``outer``."""

    outer: _Order

    def positions(self, row: Row) -> np.ndarray:
        sampled_positions, is_required = self.outer.sample(row)
        return sampled_positions[self._needed(is_required)]

    def named(self, row: Row, names: np.ndarray) -> pa.Table:
        """Build the reduced string: the names at positions 1, 4, 7, ..., followed by those at 2, 5, 8, ..."""
        _, is_required = self.outer.sample(row)
        symbols = np.zeros((len(is_required), names.shape[1]), np.uint8)
        _view_rows_as_items(symbols)[self._needed(is_required)] = _view_rows_as_items(
            names
        )
        return string_row(row["shard"], symbols, is_required)

    def packed(self, row: Row) -> pa.Table:
        return self.named(row, self.symbols_at(row, self.positions(row), 3))

    def _needed(self, is_required: np.ndarray) -> np.ndarray:
        bounds = np.flatnonzero(np.diff(is_required, prepend=False, append=False))
        return coverage_mask(
            len(is_required), bounds[::2], bounds[1::2] + self.outer.inner_depth - 1
        )


@dataclass(frozen=True)
class _MergeOrder(_Order):
    """The same ordering as ``_Order``, computed from the ``ranks`` of the sampled suffixes.

    Each record holds the position modulo 3, the ranks at the next positions congruent to 1 and 2 modulo 3, the first
    two symbols, and the trailing symbols that a rank may not cover.
    """

    rank_width: int
    discard_unique: bool

    @property
    def _tail(self) -> int:
        return self.depth - 3 * self.inner_depth

    @property
    def record_width(self) -> int:
        return 1 + 2 * self.rank_width + (2 + self._tail) * self.width

    def suffixes(self, row: Row) -> _Suffixes:
        sampled_positions, is_required = self.sample(row)
        ranks = np.zeros((len(sampled_positions), self.rank_width), np.uint8)
        _view_rows_as_items(ranks)[is_required] = np.frombuffer(
            row["ranks"], f"V{self.rank_width}"
        )
        needs_merge = (ranks[:, -1] & 1).view(bool) | (not self.discard_unique)
        positions = self.positions(row)
        mod1_indices, mod2_indices = (positions + 1) // 3, positions // 3 + (
            len(sampled_positions) + 1
        ) // 2
        keep_mask = needs_merge[mod1_indices] | needs_merge[mod2_indices]
        positions, mod1_indices, mod2_indices = (
            positions[keep_mask],
            mod1_indices[keep_mask],
            mod2_indices[keep_mask],
        )

        def build_records(indices: np.ndarray) -> np.ndarray:
            starts = positions[indices]
            return _hstack_bytes(
                (starts % 3).astype(np.uint8)[:, None],
                ranks.take(mod1_indices[indices], axis=0),
                ranks.take(mod2_indices[indices], axis=0),
                self.symbols_at(row, starts, 2),
                self.symbols_at(row, starts + 3 * self.inner_depth, self._tail),
            )

        return _Suffixes(keep_mask, self.leads_at(row, positions), build_records)

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Compute dense ranks by merging the three residue classes pairwise and counting smaller suffixes."""
        smaller_counts = np.zeros(len(records), np.int64)
        field_offsets = np.cumsum([1, self.rank_width, self.rank_width, 2 * self.width])
        class_indices = [
            np.flatnonzero(records[:, 0] == residue) for residue in range(3)
        ]
        class_fields = [
            np.hsplit(records.take(indices, axis=0), field_offsets)
            for indices in class_indices
        ]
        for shift in range(3):
            # This shift moves the left class to positions congruent to 1 modulo 3, and the right class to 2.
            left, right, shift_bytes = (
                (1 - shift) % 3,
                (2 - shift) % 3,
                shift * self.width,
            )
            keys = [
                _hstack_bytes(
                    fields[3][:, :shift_bytes],
                    fields[residue],
                    fields[4][:, shift_bytes:],
                )
                for residue, fields in (
                    (1, class_fields[left]),
                    (2, class_fields[right]),
                )
            ]
            left_ranks, right_ranks = np.split(
                _compute_dense_ranks(np.vstack(keys)), [len(class_indices[left])]
            )
            n_lower_left, n_lower_right = (
                _count_lower_ranks(ranks, len(records))
                for ranks in (left_ranks, right_ranks)
            )
            smaller_counts[class_indices[left]] += (n_lower_left + n_lower_right)[
                left_ranks
            ]
            smaller_counts[class_indices[right]] += n_lower_left[right_ranks]
        return (np.cumsum(np.bincount(smaller_counts) > 0) - 1)[smaller_counts]


@dataclass(frozen=True)
class _RangePartitioner:
    """Range-partitions suffixes at sorted, distinct ``splitters``. Sampling affects the boundaries, not the results."""

    order: _Order
    leads: np.ndarray
    splitters: np.ndarray
    rank_bits: int

    @classmethod
    def sample(
        cls, strings_df: DataFrame, order: _Order, suffixes_per_range: int
    ) -> _RangePartitioner:
        n_suffixes = strings_df.select(F.sum("n_wanted")).first()[0] or 1
        n_ranges = min(math.ceil(n_suffixes / suffixes_per_range), MAX_RANGES)
        fraction = min(n_ranges * SAMPLES_PER_RANGE / n_suffixes, 1)
        # Reserve enough bits for a range 16 times the expected size.
        rank_bits = (16 * n_suffixes // n_ranges).bit_length() + 1

        def sample_suffixes(row: Row) -> pa.Table:
            suffixes = order.suffixes(row)
            rng = np.random.default_rng(row["shard"])
            indices = rng.choice(
                len(suffixes.leads),
                rng.binomial(len(suffixes.leads), fraction),
                replace=False,
            )
            prefixes = suffixes.leads[indices]
            records = suffixes.records(indices)
            return pa.table(
                {"leads": [prefixes.tobytes()], "records": [records.tobytes()]}
            )

        samples = _map_rows(
            strings_df, sample_suffixes, "leads binary, records binary"
        ).toArrow()
        records = flatten_binary_array(samples["records"])[0].reshape(
            -1, order.record_width
        )
        ranks = order.ranks(records)
        splitter_indices = np.argsort(ranks)[
            np.arange(1, min(n_ranges, len(ranks))) * len(ranks) // n_ranges
        ]
        splitter_indices = splitter_indices[changes(ranks[splitter_indices])]
        return cls(
            order,
            flatten_binary_array(samples["leads"])[0].view(np.uint64)[splitter_indices],
            records[splitter_indices],
            rank_bits,
        )

    @property
    def count(self) -> int:
        return len(self.leads) + 1

    @property
    def rank_width(self) -> int:
        return math.ceil((self.rank_bits + len(self.leads).bit_length()) / 8)

    def global_ranks(
        self, range_id: int, ranks: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Convert a range's local ranks to global ranks, as big-endian bytes. An even rank is guaranteed to be unique.

        Global ranks have gaps, so no range needs to know the sizes of the others.
        """
        if 2 * ranks.max() >> self.rank_bits:
            raise OverflowError(
                f"range {range_id} has {ranks.max()} distinct suffixes, far more than its sample showed"
            )
        # Never mark a range's first suffix as unique: it may represent duplicates dropped before the shuffle.
        encoded_ranks = (
            (range_id << self.rank_bits)
            + 2 * ranks
            + ((np.bincount(ranks) > 1)[ranks] | (ranks == 0))
        )
        return (
            encoded_ranks.astype(">u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, -self.rank_width :]
        )

    def route(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix indices to send (sorted by range), their range ids, and each suffix's response index.

        A prefix frequent enough to skew a range becomes a splitter. Only the first suffix equal to a splitter is sent.
        """
        range_ids = np.searchsorted(self.leads, suffixes.leads).astype(
            np.min_scalar_type(self.count)
        )
        representatives = np.arange(len(range_ids))
        tied_indices = np.flatnonzero(
            np.append(self.leads, np.uint64(0))[range_ids] == suffixes.leads
        )
        if len(tied_indices) and len(self.leads):
            ranks = self.order.ranks(
                np.vstack([self.splitters, suffixes.records(tied_indices)])
            )
            splitter_ranks, tied_ranks = np.split(ranks, [len(self.leads)])
            range_ids[tied_indices] = np.searchsorted(
                splitter_ranks, tied_ranks, "right"
            )
            splitter_matches = tied_indices[np.isin(tied_ranks, splitter_ranks)]
            _, first_indices, group_ids = np.unique(
                range_ids[splitter_matches], return_index=True, return_inverse=True
            )
            representatives[splitter_matches] = splitter_matches[first_indices][
                group_ids
            ]
        send_indices = np.flatnonzero(representatives == np.arange(len(range_ids)))
        send_indices = send_indices[np.argsort(range_ids[send_indices], kind="stable")]
        response_indices = np.empty(len(range_ids), np.int64)
        response_indices[send_indices] = np.arange(len(send_indices))
        return send_indices, range_ids[send_indices], response_indices[representatives]


def _make_rank_query(
    finish: Callable[[Row, np.ndarray], pa.Table], schema: str
) -> Callable[[_RangePartitioner], SuffixQuery]:
    """Return a factory for the query that assigns each suffix its global rank."""
    return lambda partitioner: SuffixQuery(
        partitioner.global_ranks,
        np.dtype((np.uint8, (partitioner.rank_width,))),
        finish,
        schema,
    )


def _build_rank_row(row: Row, ranks: np.ndarray) -> pa.Table:
    return pa.table(
        {"shard": pa.array([row["shard"]], pa.int32()), "ranks": [ranks.tobytes()]}
    )


def _map_rows(
    strings_df: DataFrame, row_fn: Callable[[Row], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from row_fn(*batch.slice(index, 1).to_pylist()).to_batches()

    return strings_df.mapInArrow(map_batches, schema)


def _compute_dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of a byte matrix.

    Each pass packs the current rank and the next key bytes into 64-bit integers, sorts them and compares neighbours.
    """
    order = np.arange(len(keys))
    ranks = np.zeros(len(keys), np.uint64)
    offset = 0
    while offset < keys.shape[1] and len(keys):
        n_bytes = min((64 - int(ranks[-1]).bit_length()) // 8, keys.shape[1] - offset)
        digits = np.zeros((len(keys), 8), np.uint8)
        _view_rows_as_items(digits[:, 8 - n_bytes :])[:] = _view_rows_as_items(
            keys[:, offset : offset + n_bytes]
        )
        packed_keys = (ranks << (8 * n_bytes) % 64) | digits.view(">u8").ravel()[order]
        # After the first pass the keys are nearly sorted, which speeds up the stable sort.
        permutation = np.argsort(packed_keys, kind="stable" if offset else None)
        order = order[permutation]
        ranks = np.cumsum(changes(packed_keys[permutation]), dtype=np.uint64) - 1
        offset += n_bytes
    result = np.empty(len(keys), np.int64)
    result[order] = ranks
    return result


def _count_lower_ranks(ranks: np.ndarray, size: int) -> np.ndarray:
    return np.cumsum(np.bincount(ranks + 1, minlength=size + 1))


def _view_rows_as_items(matrix: np.ndarray) -> np.ndarray:
    """View a byte matrix as a 1-D array with one item per row, which NumPy copies much faster."""
    return matrix.view(f"V{matrix.shape[1]}")[:, 0]


def _hstack_bytes(*matrices: np.ndarray) -> np.ndarray:
    """Stack narrow byte matrices horizontally, much faster than ``np.hstack``."""
    column_offsets = np.cumsum([matrix.shape[1] for matrix in matrices])
    stacked = np.empty((len(matrices[0]), column_offsets[-1]), np.uint8)
    for columns, matrix in zip(np.hsplit(stacked, column_offsets), matrices):
        if matrix.size:
            _view_rows_as_items(columns)[:] = _view_rows_as_items(matrix)
    return stacked


def _as_byte_array(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.uint8)
