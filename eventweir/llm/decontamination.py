"""Detect benchmark contamination in training documents by n-gram overlap.

The search tables are shipped to the executors, so the corpus is scanned in place and its text is never shuffled.
A benchmark too large to ship is split into size-bounded partitions, with one corpus scan per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from eventweir.llm import arrays
from eventweir.llm.corpus import select_text_bytes, split_batches, text_or_empty
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, TokenizedBatch
from eventweir.llm.wu_manber import WuManber

PART_BYTES = 8 << 20

_MATCHES_SCHEMA = "doc_id long, text_hash long, n_words long, hits array<long>, item_ids array<string>"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find the n-grams of ``window`` words that each document shares with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, with A-Z lowercased; all non-ASCII characters count as letters. An item
    shorter than the window must match in full, and one without words never matches. Each document yields ``doc_id``,
    ``n_words``, ``hits`` (the sorted positions of matched words), ``item_ids`` (distinct, sorted as strings; an item
    with a null id produces hits but is not listed) and ``contaminated``, which is true if there are hits and they
    cover at least ``min_percent`` of the words.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_text_bytes(docs).withColumn("text_hash", xxhash64("text"))
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    parts = _partition_items(items.distinct(), part_bytes)
    scans = (
        texts.mapInArrow(
            _BenchmarkMatcher(part.toArrow(), window).scan, _MATCHES_SCHEMA
        )
        for part in parts
    )
    matches = (
        next(scans)
        if len(parts) == 1
        else _combine([MaterializedStep.of(scan).rows for scan in scans])
    )
    n_hits = size("hits").cast("long")
    contaminated = (n_hits > 0) & (100 * n_hits >= min_percent * col("n_words"))
    item_ids = sort_array("item_ids").alias("item_ids")
    return matches.select(
        "doc_id", "n_words", "hits", item_ids, contaminated.alias("contaminated")
    )


def _partition_items(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items so that each partition holds at most ``part_bytes``, excluding its longest item."""
    item_bytes = length("text") + 8
    item_hash = xxhash64("item_id", "text")
    n_partitions = 1
    while True:
        partition_id = pmod(item_hash, lit(n_partitions))
        sizes = items.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = sizes.select(F.max("size")).first()[0] or 0
        if max_size <= part_bytes:
            return [items.where(partition_id == index) for index in range(n_partitions)]
        n_partitions = math.ceil(1.1 * n_partitions * max_size / part_bytes)


def _combine(scans: list[DataFrame]) -> DataFrame:
    """Merge the scan results. Each scan and the output have one row per input row, including duplicates."""
    grouped = reduce(DataFrame.unionByName, scans).groupBy(
        "doc_id", "text_hash", "n_words"
    )
    columns = "hits", "item_ids"
    merged_arrays = (
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in columns
    )
    merged = grouped.agg(*merged_arrays, expr(f"count(*) DIV {len(scans)} AS rows"))
    return merged.withColumn("row", explode(sequence(lit(1), "rows")))


class _BenchmarkMatcher:
    """Matches documents against the distinct n-grams of benchmark items and maps each match back to its items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedBatch.of(items["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
        counts = np.maximum(words.counts - window + 1, np.minimum(words.counts, 1))
        starts, rows = arrays.expand_ranges(words.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
        lengths = np.minimum(words.counts, window)[rows]
        ngrams = pa.array(
            words.phrases(starts, starts + lengths), pa.large_binary(), size=len(starts)
        )
        patterns = ngrams.dictionary_encode().indices.to_numpy()
        pattern_ids, first_indices = np.unique(patterns, return_index=True)
        starts, lengths = starts[first_indices], lengths[first_indices]

        # The shortest pattern limits every shift, so short items get separate tables, bucketed by log2 of length.
        buckets = np.where(lengths == window, -1, np.log2(lengths).astype(int))
        masks = (buckets == bucket for bucket in np.unique(buckets))
        self._tables = [
            WuManber.build(words, pattern_ids[mask], starts[mask], lengths[mask])
            for mask in masks
        ]

        ids = items["item_id"].combine_chunks().dictionary_encode()
        codes = ids.indices.fill_null(-1).to_numpy()[rows]
        self._item_ids = ids.dictionary
        self._item_offsets, self._items = _distinct_per_row(
            patterns[codes >= 0], codes[codes >= 0], len(pattern_ids)
        )

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedBatch.of(batch["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
            hashes = words.hashes()
            matches = [table.search(words, hashes) for table in self._tables]
            starts, ends, patterns = np.hstack([np.zeros((3, 0), np.int64), *matches])
            hits = np.flatnonzero(arrays.coverage_mask(len(words), starts, ends))
            relative_hits = (
                hits - words.offsets[arrays.find_row_indices(words.offsets, hits)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_words": words.counts,
                    "hits": pa.ListArray.from_arrays(
                        np.searchsorted(hits, words.offsets), relative_hits
                    ),
                    "item_ids": self._items_per_row(
                        arrays.find_row_indices(words.offsets, starts),
                        patterns,
                        len(batch),
                    ),
                }
            )

    def _items_per_row(
        self, rows: np.ndarray, patterns: np.ndarray, n_rows: int
    ) -> pa.Array:
        offsets, patterns = _distinct_per_row(rows, patterns, n_rows)
        starts = self._item_offsets[patterns]
        sizes = self._item_offsets[patterns + 1] - starts
        rows = np.repeat(arrays.offsets_to_row_indices(offsets), sizes)
        items = self._items[arrays.expand_ranges(starts, sizes)]
        offsets, items = _distinct_per_row(rows, items, n_rows)
        return pa.ListArray.from_arrays(offsets, self._item_ids.take(items))


def _distinct_per_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, value) pairs and return the offsets and values of a ragged array with ``n_rows`` rows."""
    pairs = np.unique(rows.astype(np.int64) << 32 | values)
    return np.searchsorted(pairs >> 32, np.arange(n_rows + 1)), pairs & 0xFFFFFFFF
