"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus row ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the values at ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_start_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``size`` values fits within one row."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - size + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position, and every position where any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of run starts."""
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open ranges and merge those that overlap or are adjacent within the same row."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = changes(find_row_indices(offsets, starts))
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    first_indices, last_indices = find_run_bounds(is_run_start)
    return starts[first_indices], max_ends[last_indices]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open ranges."""
    bounds = np.column_stack(merge_ranges(starts, ends, np.array([0, size]))).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def read_64bit_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read a 64-bit word at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    words = read_64bit_words(data)

    def hash_word(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            words[positions] << (64 - 8 * np.minimum(n_bytes, 8)).astype(np.uint64)
        ) + n_bytes.astype(np.uint64)

    hashes = hash_word(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_tail_words)
    offsets = 8 * expand_ranges(np.ones_like(n_tail_words), n_tail_words)
    tail_hashes = mix64(hash_word(starts[spans] + offsets, lengths[spans] - offsets))
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_words)[:-1]
    )
    return hashes


def hash_sequences(
    values: np.ndarray, starts: np.ndarray, size: int, base: np.uint64 = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute a polynomial hash of the ``size`` consecutive 64-bit values at each start position."""
    hashes = values[starts]
    for step in range(1, size):
        hashes *= base
        hashes += values[step:][starts]
    return mix64(hashes)


def flatten_binary_array(
    array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary or string array. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each row. If ``values`` is a matrix, ``offsets`` index its rows."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * width),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_span_lists(
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Group sorted ranges into one list of structs per row, with ``start`` and ``end`` relative to the row."""
    base = offsets[find_row_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base, ends - base, *extra_fields.values()],
        ["start", "end", *extra_fields],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def remove_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from each row. Ranges must be sorted and disjoint, and must not cross row boundaries."""
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        data[~coverage_mask(len(data), starts, ends)], offsets - removed_before
    )
