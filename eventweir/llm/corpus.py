"""Helpers for splitting a corpus into size-bounded batches and deterministic shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from eventweir.llm.arrays import changes, lengths_to_offsets

BATCH_BYTES = 1 << 20
SHARD_BYTES = 2 << 20


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")).where(
        "doc_id IS NOT NULL"
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but with the text cast to UTF-8 bytes."""
    return select_texts(docs).withColumn("text", col("text").cast("binary"))


def slice_by_text_bytes(texts: pa.Array, size: int = BATCH_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes. Texts are never split, so a slice's last row may overshoot."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(changes(starts // size)), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by the byte size of ``text``, to bound the size of the arrays derived from it."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], size):
            yield batch[row_slice]


@dataclass(frozen=True)
class Shards:
    """A corpus of ``size`` bytes, hash-partitioned by ``doc_id`` into ``count`` shards.

    A shard has the same documents in the same order on every pass. Offsets into its concatenated texts
    therefore stay valid across steps, as does the order of the requests it sent to other tasks.
    """

    docs: DataFrame
    size: int
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
        docs = select_text_bytes(docs)
        # Count the 8-byte id too, so the number of empty texts per shard is bounded.
        size = docs.select(F.sum(length("text") + 8)).first()[0] or 1
        return cls(docs, size, math.ceil(size / shard_bytes))

    def holding(self, id_column: str) -> Column:
        """Return the shard index for the document id in ``id_column``."""
        return pmod(xxhash64(id_column), lit(self.count)).cast("int")

    def visit(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(shard, documents)`` to each shard and return the combined rows."""
        return self._grouped().applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_docs(docs)), schema
        )

    def visit_with(
        self,
        other: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``visit``, but cogroup with ``other`` on ``shard`` and also pass its matching rows to ``func``."""
        cogrouped = self._grouped().cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda key, docs, rows: func(key[0].as_py(), _sort_docs(docs), rows), schema
        )

    def _grouped(self) -> GroupedData:
        return self.docs.withColumn("shard", self.holding("doc_id")).groupBy("shard")


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
