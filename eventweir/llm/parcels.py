"""Batched request/response shuffle for large numbers of tiny records, such as one per word or byte of a corpus.

Spark's per-row overhead would be many times the record size, so all records from one ``shard`` of the data for one
``bucket`` of the key space are shuffled as a single binary value. The bucket computes a response for each record.
Responses are returned in request order, so individual records do not need to identify their source.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventweir.llm.arrays import to_binary_array, changes, flatten_binary_array

PARCELS = "shard int, bucket int, records binary"
KEYS_PER_BUCKET = 1 << 20

_TAG_BITS = 30
_INDEXED, _IN_SEVERAL = 1, 2


def pack_requests(shard: int, buckets: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack a shard's fixed-width records into one request row per bucket. Records must be sorted by bucket."""
    bucket_starts = np.flatnonzero(changes(buckets))
    return pa.table(
        {
            "shard": np.full(len(bucket_starts), shard, np.int32),
            "bucket": buckets[bucket_starts].astype(np.int32),
            "records": to_binary_array(records, np.append(bucket_starts, len(records))),
        }
    )


def answer_requests(
    requests: DataFrame,
    dtype: np.dtype,
    handler: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Replace each request record with its response. ``handler(bucket, records)`` receives a whole bucket."""

    def process_bucket(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        data, offsets = flatten_binary_array(rows["records"])
        responses = handler(key[0].as_py(), np.frombuffer(data, dtype))
        records = to_binary_array(responses, offsets // dtype.itemsize)
        return pa.table(
            {"shard": rows["shard"], "bucket": rows["bucket"], "records": records}
        )

    return requests.groupBy("bucket").applyInArrow(process_bucket, PARCELS)


def unpack_responses(responses: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return one shard's responses in request order."""
    return np.frombuffer(
        flatten_binary_array(responses.sort_by("bucket")["records"])[0], dtype
    )


class SharedKeyFinder:
    """Per-shard state for finding hashed keys that occur in multiple documents and are indexed in at least one.

    Each distinct key in the shard is shuffled as four bytes, however often it occurs. The bucket count scales with
    the corpus, so the false positive rate is at most one in a thousand at any size. There are no false negatives.
    """

    def __init__(
        self, keys: np.ndarray, documents: np.ndarray, indexed: np.ndarray, buckets: int
    ) -> None:
        slots = ((keys >> 32) * np.uint64(buckets) >> 32 << _TAG_BITS) | (
            keys & ((1 << _TAG_BITS) - 1)
        )
        self._order = np.argsort(slots)
        slots = slots[self._order]
        self._first = changes(slots)
        self._slots, self._groups = slots[self._first], np.cumsum(self._first) - 1
        self._documents = documents
        self._indexed = indexed

    @staticmethod
    def buckets_for(keys: float) -> int:
        return math.ceil(keys / KEYS_PER_BUCKET)

    def parcels(self, shard: int) -> pa.Table:
        records = self._slots.astype(np.uint32) << 2
        records[self._groups[self._indexed[self._order]]] |= _INDEXED
        records[
            self._groups[changes(self._documents[self._order]) & ~self._first]
        ] |= _IN_SEVERAL
        return pack_requests(shard, self._slots >> _TAG_BITS, records)

    @staticmethod
    def replies(requests: DataFrame) -> DataFrame:
        return answer_requests(requests, np.dtype(np.uint32), _flag_shared_keys)

    def found(self, responses: pa.Table) -> np.ndarray:
        """Return a boolean mask marking which of the shard's keys are shared."""
        is_shared = np.empty(len(self._order), bool)
        is_shared[self._order] = unpack_responses(responses, np.dtype(bool))[
            self._groups
        ]
        return is_shared


def _flag_shared_keys(bucket: int, records: np.ndarray) -> np.ndarray:
    order = np.argsort(records)
    sorted_records = records[order]
    group_starts = np.flatnonzero(changes(sorted_records >> 2))
    shard_counts = np.diff(group_starts, append=len(records))
    flags = np.bitwise_or.reduceat(sorted_records, group_starts)
    is_shared = np.empty(len(records), bool)
    is_shared[order] = np.repeat(
        (flags & _INDEXED > 0) & ((flags & _IN_SEVERAL > 0) | (shard_counts > 1)),
        shard_counts,
    )
    return is_shared
