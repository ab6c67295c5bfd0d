"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventweir.llm.arrays import lengths_to_offsets, hash_spans

_SPACE = ord(" ")
_ALL_BYTES = bytes(range(256))

# Normalization tables for ``bytes.translate``. Each maps every separator to a space.
# Lowercasing applies only to A-Z, and all non-ASCII characters are treated as word characters.
CASE_PRESERVING_TABLE = re.sub(rb"[\x09-\x0D]", b" ", _ALL_BYTES)
LOWER_CASE_TABLE = CASE_PRESERVING_TABLE.lower()
LOWER_CASE_WITHOUT_PUNCTUATION = re.sub(
    rb"[^0-9a-z\x80-\xFF]", b" ", _ALL_BYTES.lower()
)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` holds each word followed by one space, ``starts`` holds each word's byte offset, and ``offsets``
    holds the index of each text's first word.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes
    ) -> TokenizedBatch:
        """Tokenize binary texts using one of this module's translation tables."""
        values = texts.to_pylist()
        normalized = np.frombuffer(
            b" ".join([*values, b""]).translate(translation_table), np.uint8
        )
        in_word = normalized != _SPACE
        prev_in_word = np.roll(in_word, 1)
        data = normalized[in_word | prev_in_word]
        text_starts = lengths_to_offsets([len(value) + 1 for value in values])
        offsets = np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_starts)
        return cls(data, np.append(0, np.flatnonzero(data == _SPACE) + 1), offsets)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts[:-1], np.diff(self.starts) - 1)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces. Ranges must be non-empty."""
        slices = map(
            slice, self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, slices)
