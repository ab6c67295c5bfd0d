"""Word-level substring deduplication across documents using fixed-block anchors.

Every document is split into blocks of half a window. Any window contains a complete block, so indexing these anchors
finds every repeat with a fraction of the entries needed to index all windows.

1. Probe. Look up the rolling block at every word position of the corpus in the anchor index.
2. Extend. A common block matches too many anchors to pair a hit with each. Instead, expand hits and anchors to their
   surrounding windows, and use the earliest window with the same fingerprint as each window's source. Merge
   consecutive windows that are also consecutive in the same source into one maximal repeat.
3. Confirm. Compare each repeat with the words of its source, so a hash collision cannot cause a removal.

Each shard deduplicates its blocks and windows before the shuffle, so even a passage that occurs in a third of all
documents causes no task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rtrim

from eventweir.llm import arrays
from eventweir.llm.corpus import SHARD_BYTES, Shards
from eventweir.llm.parcels import (
    PARCELS,
    SharedKeyFinder,
    pack_requests,
    answer_requests,
    unpack_responses,
)
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.words import CASE_PRESERVING_TABLE, TokenizedBatch
from eventweir.plans.skew import join_lookup

_BYTES_PER_WORD = 6
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("word", "<u4")])
_WINDOW_DTYPE = np.dtype([("fingerprint", "<u8"), ("place", _LOCATION_DTYPE)])
_SOURCE_COLUMNS = ["source_id", "source_start", "length"]
_REPEATS_SCHEMA = (
    "shard int, start long, source_id long, source_start long, length long"
)
_PASSAGES_SCHEMA = "source_id long, source_start long, length long, passage binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, source_id: long>>, kept binary"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, not the text left
    after removal. Repeats within a single document and texts shorter than a window are retained.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining words, joined
    by single spaces) and ``repeats`` (half-open, possibly overlapping word ranges, each with the earliest document
    that contains its windows).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = Shards.of(docs, shard_bytes)
    search = _AnchorSearch(
        window, SharedKeyFinder.buckets_for(shards.size / _BYTES_PER_WORD)
    )

    with MaterializedStep.of(
        SharedKeyFinder.replies(shards.visit(search.post_probes, PARCELS))
    ) as hits:
        with MaterializedStep.of(
            answer_requests(
                shards.visit_with(hits, search.post_windows, PARCELS),
                _WINDOW_DTYPE,
                _find_first_occurrences,
            )
        ) as sources:
            messages = hits.withColumn("is_hit", lit(True)).unionByName(
                sources.withColumn("is_hit", lit(False))
            )
            repeats = MaterializedStep.of(
                shards.visit_with(messages, search.join_windows, _REPEATS_SCHEMA)
            ).rows

    passage_requests = (
        repeats.select(*_SOURCE_COLUMNS)
        .distinct()
        .withColumn("shard", shards.holding("source_id"))
    )
    passages = MaterializedStep.of(
        shards.visit_with(passage_requests, _extract_passages, _PASSAGES_SCHEMA)
    ).rows
    result = shards.visit_with(
        join_lookup(repeats, passages, _SOURCE_COLUMNS),
        search.confirm_and_remove,
        _RESULT_SCHEMA,
    )
    return result.withColumn("kept", rtrim(col("kept").cast("string")))


class _Probes:
    """A shard's rolling blocks. Anchors are those whose offset in the document is a multiple of the block size."""

    def __init__(self, docs: pa.Table, block_size: int, buckets: int) -> None:
        self.words = TokenizedBatch.of(docs["text"], CASE_PRESERVING_TABLE)
        self.hashes = self.words.hashes()
        self.rows = arrays.offsets_to_row_indices(self.words.offsets)
        self.starts = np.flatnonzero(
            arrays.window_start_mask(self.words.offsets, block_size)
        )
        rows = self.rows[self.starts]
        is_anchor = (self.starts - self.words.offsets[rows]) % block_size == 0
        self.keys = SharedKeyFinder(
            arrays.hash_sequences(self.hashes, self.starts, block_size),
            rows,
            is_anchor,
            buckets,
        )


class _CandidateWindows:
    """The windows around a shard's probe hits, deduplicated by bucket and fingerprint.

    ``sent`` indexes the first occurrence of each distinct window. ``answers`` maps each window to its entry in ``sent``.
    """

    def __init__(
        self, docs: pa.Table, responses: pa.Table, search: _AnchorSearch
    ) -> None:
        probes = _Probes(docs, search.block, search.buckets)
        hits = probes.starts[probes.keys.found(responses)]
        covers_hit = arrays.coverage_mask(
            len(probes.words),
            np.maximum(hits + search.block - search.window, 0),
            hits + 1,
        )
        self.starts = np.flatnonzero(
            covers_hit & arrays.window_start_mask(probes.words.offsets, search.window)
        )
        self.rows = probes.rows[self.starts]
        self.doc_ids = docs["doc_id"].to_numpy()[self.rows]
        # The bucket comes from a second hash, so the fingerprint only has to be unique within a bucket.
        self.fingerprints, bucket_hashes = (
            arrays.hash_sequences(probes.hashes, self.starts, search.window, base)
            for base in arrays.MIX_MULTIPLIERS
        )
        self.buckets = bucket_hashes % np.uint64(search.buckets)
        order = np.lexsort([self.fingerprints, self.buckets])
        is_first = arrays.changes(self.buckets[order], self.fingerprints[order])
        self.sent = order[is_first]
        self.answers = np.empty_like(order)
        self.answers[order] = np.cumsum(is_first) - 1


@dataclass(frozen=True)
class _AnchorSearch:
    """Per-shard operations for each pass of the anchor search. Word positions are relative to the shard."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def post_probes(self, shard: int, docs: pa.Table) -> pa.Table:
        return _Probes(docs, self.block, self.buckets).keys.parcels(shard)

    def post_windows(self, shard: int, docs: pa.Table, hits: pa.Table) -> pa.Table:
        windows = _CandidateWindows(docs, hits, self)
        records = np.empty(len(windows.sent), _WINDOW_DTYPE)
        records["fingerprint"] = windows.fingerprints[windows.sent]
        records["place"]["doc_id"] = windows.doc_ids[windows.sent]
        records["place"]["word"] = windows.starts[windows.sent]
        return pack_requests(shard, windows.buckets[windows.sent], records)

    def join_windows(self, shard: int, docs: pa.Table, messages: pa.Table) -> pa.Table:
        windows = _CandidateWindows(docs, messages.filter(messages["is_hit"]), self)
        sources = unpack_responses(
            messages.filter(pc.invert(messages["is_hit"])), _LOCATION_DTYPE
        )[windows.answers]
        is_repeat = sources["doc_id"] < windows.doc_ids
        starts = windows.starts[is_repeat]
        source_ids = sources["doc_id"][is_repeat]
        source_starts = sources["word"][is_repeat].astype(np.int64)
        indices = np.arange(len(starts))
        is_run_start = arrays.changes(
            windows.rows[is_repeat],
            starts - indices,
            source_ids,
            source_starts - indices,
        )
        first_indices, last_indices = arrays.find_run_bounds(is_run_start)
        return pa.table(
            {
                "shard": np.full(len(first_indices), shard, np.int32),
                "start": starts[first_indices],
                "source_id": source_ids[first_indices],
                "source_start": source_starts[first_indices],
                "length": last_indices - first_indices + self.window,
            }
        )

    def confirm_and_remove(
        self, shard: int, docs: pa.Table, repeats: pa.Table
    ) -> pa.Table:
        words = TokenizedBatch.of(docs["text"], CASE_PRESERVING_TABLE)
        starts, ends, source_ids = self._confirmed(words, repeats)
        merged_starts, merged_ends = arrays.merge_ranges(starts, ends, words.offsets)
        cumulative_removed = arrays.lengths_to_offsets(merged_ends - merged_starts)[
            np.searchsorted(merged_starts, words.offsets)
        ]
        byte_offsets = (
            words.starts[positions]
            for positions in (words.offsets, merged_starts, merged_ends)
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(cumulative_removed),
                "repeats": arrays.to_span_lists(
                    starts, ends, words.offsets, source_id=source_ids
                ),
                "kept": arrays.remove_ranges(words.data, *byte_offsets),
            }
        )

    def _confirmed(self, words: TokenizedBatch, repeats: pa.Table) -> np.ndarray:
        """Return the starts, ends and source ids of the parts of repeats that match their source, sorted by start."""
        starts = repeats["start"].to_numpy()
        ends = starts + repeats["length"].to_numpy()
        sources = zip(repeats["source_id"].to_pylist(), repeats["passage"].to_pylist())
        confirmed = []
        for start, end, candidate, (source_id, passage) in zip(
            starts, ends, words.phrases(starts, ends), sources
        ):
            if candidate == passage:
                confirmed.append((start, end, source_id))
            else:
                match_positions = start + np.flatnonzero(
                    [a == b for a, b in zip(candidate.split(), passage.split())]
                )
                runs = zip(
                    *arrays.merge_ranges(
                        match_positions, match_positions + 1, words.offsets
                    )
                )
                confirmed += [
                    (run_start, run_end, source_id)
                    for run_start, run_end in runs
                    if run_end - run_start >= self.window
                ]
        return np.array(sorted(confirmed), np.int64).reshape(-1, 3).T


def _find_first_occurrences(bucket: int, windows: np.ndarray) -> np.ndarray:
    """For each window, return the location of the window with the same fingerprint and the smallest ``doc_id``."""
    distinct_fingerprints, groups = np.unique(
        windows["fingerprint"], return_inverse=True
    )
    doc_ids = windows["place"]["doc_id"].copy()
    min_doc_ids = np.full(len(distinct_fingerprints), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    min_indices = np.flatnonzero(doc_ids == min_doc_ids[groups])
    source_indices = np.empty(len(distinct_fingerprints), np.int64)
    source_indices[groups[min_indices]] = min_indices
    return windows["place"][source_indices[groups]]


def _extract_passages(shard: int, docs: pa.Table, wanted: pa.Table) -> pa.Table:
    starts = wanted["source_start"].to_numpy()
    passages = TokenizedBatch.of(docs["text"], CASE_PRESERVING_TABLE).phrases(
        starts, starts + wanted["length"].to_numpy()
    )
    return wanted.select(_SOURCE_COLUMNS).append_column(
        "passage", pa.array(list(passages), pa.binary())
    )
