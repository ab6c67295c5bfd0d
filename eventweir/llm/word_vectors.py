"""Train word vectors with random indexing (Kanerva et al., 2000) and pool them into one vector per document.

Each word has a fixed, sparse, random index vector. Its embedding is the sum of the index vectors of its context
words across the corpus, so words used in similar contexts get similar embeddings. Training is unsupervised and takes
one pass. Words are hashed into a fixed number of slots, which bounds model size regardless of vocabulary size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm import arrays
from eventweir.llm.corpus import select_text_bytes, split_batches

SLOTS = 1 << 16
DIMENSIONS = 32
# Non-zero values of an index vector. Each is placed in a dimension chosen at random per word.
_INDEX_ENTRIES = (1, -1, 1, -1)

_BLANK, _LETTER, _SIGN, _LINE_BREAK = range(4)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(string.punctuation.encode())] = _SIGN
_BYTE_KINDS[list(string.whitespace.encode())] = _BLANK
_BYTE_KINDS[ord("\n")] = _LINE_BREAK


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash slot. Runs of punctuation or newlines count as words, as they strongly signal style."""

    vectors: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        num_slots: int = SLOTS,
        dimensions: int = DIMENSIONS,
        window_size: int = 1,
        seed: int = 0,
    ) -> WordVectors:
        """Train word vectors on all documents, using a context of ``window_size`` words on each side."""
        index_dims = np.random.default_rng(seed).integers(
            dimensions, size=(len(_INDEX_ENTRIES), num_slots), dtype=np.int16
        )
        dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

        def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_slots, dimensions), np.int64)
            for batch in split_batches(batches):
                _add_contexts(
                    sums,
                    index_dims,
                    *_hash_words(batch["text"], num_slots),
                    window_size,
                )
            nonzero_slots = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_slots, *sums[nonzero_slots].T], ["slot", *dim_cols]
            )

        partial_sums = select_text_bytes(docs).mapInArrow(
            sum_contexts, ", ".join(f"{name} long" for name in ["slot", *dim_cols])
        )
        totals = (
            partial_sums.groupBy("slot")
            .agg(*(F.sum(name).cast("float").alias(name) for name in dim_cols))
            .toArrow()
        )
        contexts = np.zeros((num_slots, dimensions), np.float32)
        for dimension, name in enumerate(dim_cols):
            contexts[totals["slot"].to_numpy(), dimension] = totals[name].to_numpy()
        # Project out the common direction caused by frequent context words, as it carries no word-specific signal.
        mean_direction = _l2_normalize(contexts.sum(axis=0))
        contexts -= np.outer(contexts @ mean_direction, mean_direction)
        # Add each word's own index vector so that unseen words remain distinguishable.
        for value, dims in zip(_INDEX_ENTRIES, index_dims):
            contexts[np.arange(num_slots), dims] += value
        return cls(_l2_normalize(contexts))

    @property
    def pooled_size(self) -> int:
        return 2 * self.vectors.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text into one feature vector, which is all zeros if the text has no words.

        The features are the mean and standard deviation of the word vectors, the L2 norm of the mean, the log word
        count, and the fractions of repeated unigrams and bigrams.
        """
        num_slots, dimensions = self.vectors.shape
        word_ids, rows = _hash_words(texts, num_slots)
        doc_lengths = np.bincount(rows, minlength=len(texts))
        # Count distinct slots first to bound the number of vector lookups per text, regardless of its length.
        terms, counts = np.unique(rows * num_slots + word_ids, return_counts=True)
        bigrams = np.sort(
            ((rows[1:] * num_slots + word_ids[1:]) * num_slots + word_ids[:-1])[
                rows[1:] == rows[:-1]
            ]
        )
        repeat_counts = (
            doc_lengths - np.bincount(terms // num_slots, minlength=len(texts)),
            np.bincount(
                bigrams[~arrays.changes(bigrams)] // num_slots**2, minlength=len(texts)
            ),
        )
        doc_offsets = np.searchsorted(terms, np.arange(len(texts) + 1) * num_slots)
        weights = (counts / doc_lengths[terms // num_slots]).astype(np.float32)
        terms = terms % num_slots
        means, mean_squares = np.zeros((2, len(texts), dimensions))
        for row, doc_slice in enumerate(map(slice, doc_offsets, doc_offsets[1:])):
            vectors = self.vectors.take(terms[doc_slice], axis=0)
            means[row], mean_squares[row] = weights[doc_slice] @ vectors, weights[
                doc_slice
            ] @ np.square(vectors)
        stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
        repeat_ratios = (count / np.maximum(doc_lengths, 1) for count in repeat_counts)
        pooled = [
            means,
            stddevs,
            np.linalg.norm(means, axis=1),
            np.log1p(doc_lengths),
            *repeat_ratios,
        ]
        return np.column_stack(pooled).astype(np.float32)


def _hash_words(texts: pa.Array, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash slot and the row index of the text that contains it."""
    data, offsets = arrays.flatten_binary_array(texts)
    byte_kinds = _BYTE_KINDS.take(data)
    is_run_start = arrays.changes(byte_kinds)
    is_run_start[offsets[offsets < len(data)]] = True
    starts, last_indices = arrays.find_run_bounds(is_run_start)
    is_word = byte_kinds[starts] != _BLANK
    starts, lengths = starts[is_word], (last_indices - starts + 1)[is_word]
    word_ids = arrays.hash_spans(data, starts, lengths) % np.uint64(num_slots)
    return word_ids.astype(np.int64), arrays.offsets_to_row_indices(
        np.searchsorted(starts, offsets)
    ).astype(np.int64)


def _add_contexts(
    sums: np.ndarray,
    index_dims: np.ndarray,
    word_ids: np.ndarray,
    rows: np.ndarray,
    window_size: int,
) -> None:
    """Add the index vectors of each word's context words to ``sums`` in place.

    Each index vector is rotated by the context word's signed distance to encode word order (Sahlgren, 2008).
    """
    dimensions = sums.shape[1]
    for distance in range(1, window_size + 1):
        same_doc = rows[distance:] == rows[:-distance]
        left = word_ids[:-distance][same_doc]
        right = word_ids[distance:][same_doc]
        for target_ids, context_ids, shift in (
            (left, right, distance),
            (right, left, -distance),
        ):
            for value, dims in zip(_INDEX_ENTRIES, (index_dims + shift) % dimensions):
                np.add.at(
                    sums.ravel(), target_ids * dimensions + dims[context_ids], value
                )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
