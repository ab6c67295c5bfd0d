"""Byte-level substring deduplication across documents using a distributed suffix array.

Equal substrings are adjacent in suffix order, so one sort finds all repeats (Lee et al., "Deduplicating
training data makes language models better", 2022). Sorting shuffles about fifty bytes per byte of text, so three
lossless steps reduce the input first:

- Deduplicate whole documents. An exact duplicate is removed in full, and only the first occurrence is processed.
- Filter out suffixes that cannot start a repeat. Equal substrings have the same minimizer (the smallest hash among
  their n-grams), so a substring whose minimizer is unique to its document cannot occur in any other document.
- Split the rest into passages with content-defined chunking, and sort each distinct passage only once.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from eventweir.llm import arrays
from eventweir.llm.corpus import SHARD_BYTES, Shards
from eventweir.llm.parcels import PARCELS, SharedKeyFinder
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.suffix_sort import (
    STRINGS_SCHEMA,
    SuffixQuery,
    Row,
    SuffixSorter,
    string_row,
)
from eventweir.operators.routing import union_by_name
from eventweir.plans.skew import join_lookup

_MINIMIZERS_PER_PASSAGE = 8
# Hash the text in batches small enough for their arrays to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15

_MAX_DOC_ID = np.iinfo(np.int64).max
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_OCCURRENCES_SCHEMA = "shard int, doc_id long, start long, passage binary"
_REPEATS_SCHEMA = f"passage binary, first_id long, spans {_SPANS_TYPE}"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    sorter: SuffixSorter = SuffixSorter(),
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Substrings never cross document boundaries. Matching uses the original input, not the text left after removal.
    Repeats within a single document and texts shorter than ``length`` are retained.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, half-open) and
    ``kept`` (the remaining bytes, as binary because a removal may split a multi-byte character).
    """
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    shards = Shards.of(docs, shard_bytes)
    prefilter = _MinimizerFilter.for_corpus(length, shards.size)
    duplicates = _copies(shards, length)
    with MaterializedStep.of(
        SharedKeyFinder.replies(
            shards.visit_with(duplicates, prefilter.post_minimizers, PARCELS)
        )
    ) as shared_keys:
        passages = MaterializedStep.of(
            shards.visit_with(
                union_by_name(duplicates, shared_keys),
                prefilter.cut_passages,
                _OCCURRENCES_SCHEMA,
            )
        )
    with passages as occurrences, _find_repeats(
        occurrences, length, shard_bytes // 4, sorter
    ) as repeats:
        removal_ranges = MaterializedStep.of(
            _cuts(join_lookup(occurrences, repeats, ["passage"]))
        ).rows
    return shards.visit_with(
        union_by_name(duplicates, removal_ranges),
        _remove_repeated_spans,
        _RESULT_SCHEMA,
    )


def _copies(shards: Shards, length: int) -> DataFrame:
    """Return ``shard``, ``doc_id`` and ``digest`` for each exact duplicate of an earlier document.

    Documents shorter than ``length`` are ignored.
    """
    eligible_docs = shards.docs.where(F.length("text") >= length)
    with MaterializedStep.of(
        eligible_docs.select("doc_id", sha2("text", 256).alias("digest"))
    ) as digests:
        first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        duplicates = join_lookup(digests, first_ids, ["digest"]).where(
            "doc_id > first_id"
        )
        return MaterializedStep.of(
            duplicates.select(
                shards.holding("doc_id").alias("shard"), "doc_id", "digest"
            )
        ).rows


def _split_duplicate_messages(
    docs: pa.Table, mail: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of the documents flagged as exact duplicates in ``mail``, and the remaining messages."""
    duplicates = mail.filter(mail["digest"].is_valid())
    duplicate_keys = set(
        zip(duplicates["doc_id"].to_pylist(), duplicates["digest"].to_pylist())
    )
    doc_ids = docs["doc_id"].to_numpy()
    is_duplicate = np.isin(doc_ids, duplicates["doc_id"].to_numpy())
    # Use the digest to distinguish rows that share a doc_id.
    for row in np.flatnonzero(is_duplicate):
        is_duplicate[row] = (
            doc_ids[row],
            hashlib.sha256(docs["text"][row].as_py()).hexdigest(),
        ) in duplicate_keys
    return is_duplicate, mail.filter(mail["digest"].is_null())


@dataclass(frozen=True)
class _MinimizerFilter:
    """Selects candidate repeats of ``length`` bytes using minimizers over n-grams of ``gram`` bytes."""

    length: int
    gram: int
    buckets: int

    @classmethod
    def for_corpus(cls, length: int, size: int) -> _MinimizerFilter:
        ngram_size = 1 << (max(2 * length // 3, 1).bit_length() - 1)
        return cls(
            length,
            ngram_size,
            SharedKeyFinder.buckets_for(2 * size / (length - ngram_size + 2)),
        )

    def post_minimizers(self, shard: int, docs: pa.Table, mail: pa.Table) -> pa.Table:
        (data, offsets), (is_duplicate, _) = arrays.flatten_binary_array(
            docs["text"]
        ), _split_duplicate_messages(docs, mail)
        starts, _, minimizers = self._runs(data, offsets, is_duplicate)
        return self._keys(minimizers, arrays.find_row_indices(offsets, starts)).parcels(
            shard
        )

    def cut_passages(self, shard: int, docs: pa.Table, mail: pa.Table) -> pa.Table:
        """Extract passages that cover each candidate repeat exactly once. ``start`` is relative to the shard."""
        (data, offsets), (is_duplicate, responses) = arrays.flatten_binary_array(
            docs["text"]
        ), _split_duplicate_messages(docs, mail)
        starts, ends, minimizers = self._runs(data, offsets, is_duplicate)
        rows = arrays.find_row_indices(offsets, starts)
        shared = self._keys(minimizers, rows).found(responses)
        starts = starts[shared]
        ends = ends[shared]
        rows = rows[shared]
        is_passage_start = arrays.changes(rows) | (
            minimizers[shared] % _MINIMIZERS_PER_PASSAGE == 0
        )
        is_passage_start[1:] |= starts[1:] != ends[:-1]
        first_indices, last_indices = arrays.find_run_bounds(is_passage_start)
        starts, sizes = (
            starts[first_indices],
            ends[last_indices] - starts[first_indices] + self.length - 1,
        )
        return pa.table(
            {
                "shard": np.full(len(starts), shard, np.int32),
                "doc_id": docs["doc_id"].take(rows[first_indices]),
                "start": starts,
                "passage": arrays.to_binary_array(
                    data[arrays.expand_ranges(starts, sizes)],
                    arrays.lengths_to_offsets(sizes),
                ),
            }
        )

    def _keys(self, minimizers: np.ndarray, rows: np.ndarray) -> SharedKeyFinder:
        return SharedKeyFinder(minimizers, rows, np.ones(len(rows), bool), self.buckets)

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, exclusive end and minimizer of each run of substring positions sharing a minimizer."""
        minimizers = np.zeros(len(data), np.uint64)
        for start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            batch_minimizers = self._minimizers(
                data[start : start + _HASH_BATCH_SIZE + self.length - 1]
            )
            minimizers[start : start + len(batch_minimizers)] = batch_minimizers
        is_valid_start = arrays.window_start_mask(offsets, self.length) & np.repeat(
            ~is_duplicate, np.diff(offsets)
        )
        is_run_start = arrays.changes(minimizers, is_valid_start)
        is_run_start[offsets[offsets < len(data)]] = True
        first_indices, last_indices = arrays.find_run_bounds(is_run_start)
        is_valid_run = is_valid_start[first_indices]
        return (
            first_indices[is_valid_run],
            last_indices[is_valid_run] + 1,
            arrays.mix64(minimizers[first_indices[is_valid_run]]),
        )

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Compute each substring's minimizer, building the n-gram hashes and their sliding minimum by doubling."""
        width = min(self.gram, 8)
        hashes = (
            arrays.read_64bit_words(data)[: len(data) - width + 1] << (64 - 8 * width)
        ) * arrays.GOLDEN_RATIO_64
        while width < self.gram:
            left = hashes[:-width]
            hashes = ((left ^ (left >> 29)) + hashes[width:]) * arrays.GOLDEN_RATIO_64
            width *= 2
        while width < self.length:
            step = min(width - self.gram + 1, self.length - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        return hashes


def _find_repeats(
    occurrences: DataFrame, length: int, string_bytes: int, sorter: SuffixSorter
) -> MaterializedStep:
    """For each distinct passage, find its first document and the spans that also occur in earlier documents."""

    def concatenate_passages(
        key: tuple[pa.Scalar, ...], passages: pa.Table
    ) -> pa.Table:
        passages = passages.sort_by(
            [("first_id", "ascending"), ("passage", "ascending")]
        )
        data, offsets = arrays.flatten_binary_array(passages["passage"])
        row = string_row(
            key[0].as_py(), data, arrays.window_start_mask(offsets, length)
        )
        row = row.append_column("offsets", [[offsets.tobytes()]])
        return row.append_column(
            "first_ids", [[passages["first_id"].to_numpy().tobytes()]]
        )

    def get_suffix_doc_ids(row: Row) -> np.ndarray:
        offsets, first_ids = _decode_passage_layout(row)
        return np.repeat(first_ids, np.diff(offsets) - length + 1)

    def build_repeated_spans(row: Row, min_doc_ids: np.ndarray) -> pa.Table:
        offsets, first_ids = _decode_passage_layout(row)
        starts = np.flatnonzero(arrays.window_start_mask(offsets, length))[
            min_doc_ids < get_suffix_doc_ids(row)
        ]
        spans = arrays.to_span_lists(
            *arrays.merge_ranges(starts, starts + length, offsets), offsets
        )
        passages = arrays.to_binary_array(
            np.frombuffer(row["symbols"], np.uint8), offsets
        )
        return pa.table({"passage": passages, "first_id": first_ids, "spans": spans})

    num_shards = math.ceil(
        (occurrences.select(F.sum(F.length("passage"))).first()[0] or 1)
        / max(string_bytes, 1)
    )
    distinct_passages = occurrences.groupBy("passage").agg(
        F.min("doc_id").alias("first_id")
    )
    passages_by_shard = distinct_passages.withColumn(
        "shard", pmod(xxhash64("passage"), lit(num_shards))
    ).groupBy("shard")
    with MaterializedStep.of(
        passages_by_shard.applyInArrow(
            concatenate_passages, f"{STRINGS_SCHEMA}, offsets binary, first_ids binary"
        )
    ) as strings:
        query = SuffixQuery(
            _min_doc_id_per_run,
            np.dtype(np.int64),
            build_repeated_spans,
            _REPEATS_SCHEMA,
            get_suffix_doc_ids,
            if_unique=_MAX_DOC_ID,
        )
        return sorter.read(strings, length, query)


def _decode_passage_layout(row: Row) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and first document ids of the passages in a concatenated string."""
    return np.frombuffer(row["offsets"], np.int64), np.frombuffer(
        row["first_ids"], np.int64
    )


def _min_doc_id_per_run(
    range_number: int, ranks: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """For each suffix, return the smallest document id in its run of adjacent suffixes with the same prefix."""
    min_doc_ids = np.full(len(ranks), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return min_doc_ids[ranks]


def _cuts(occurrences_with_spans: DataFrame) -> DataFrame:
    """Return the byte ranges to remove from each shard. A passage is removed in full outside its first document."""
    full_span = array(struct(lit(0).alias("start"), F.length("passage").alias("end")))
    spans = when(col("doc_id") > col("first_id"), full_span).otherwise(col("spans"))
    ranges = occurrences_with_spans.select(
        "shard", col("start").alias("base"), inline(spans)
    )
    return ranges.selectExpr("shard", "base + start AS start", "base + end AS end")


def _remove_repeated_spans(shard: int, docs: pa.Table, mail: pa.Table) -> pa.Table:
    (data, offsets), (is_duplicate, removal_ranges) = arrays.flatten_binary_array(
        docs["text"]
    ), _split_duplicate_messages(docs, mail)
    starts = np.append(removal_ranges["start"].to_numpy(), offsets[:-1][is_duplicate])
    starts, ends = arrays.merge_ranges(
        starts,
        np.append(removal_ranges["end"].to_numpy(), offsets[1:][is_duplicate]),
        offsets,
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_span_lists(starts, ends, offsets),
            "kept": arrays.remove_ranges(data, offsets, starts, ends),
        }
    )
