"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from eventweir.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from eventweir.llm.corpus import split_batches, select_texts

# Larger batches benefit more from word deduplication. However, a batch's arrays take about 20 times its size
# in memory, which a Python worker retains even when idle.
_BATCH_BYTES = 3 << 20
# The pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that byte-level vocabularies map to themselves. All others map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Much longer runs of whitespace overflow the stack of tiktoken's regex engine.
_MAX_FAST_WORD_LENGTH = 1 << 16


def prepare_for_encoding(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for encoding, replacing invalid UTF-8 bytes with U+FFFD."""
    return select_texts(docs_df).withColumn("text", make_valid_utf8("text"))


class Encoder:
    """Encodes each text as its token ids plus ``end_id``. The tokenizer file is read once and serialized with tasks.

    Special token strings are treated as ordinary text, so documents cannot inject control tokens. Byte-level BPE never
    merges across the space before a word. For such vocabularies, each distinct word in a batch is encoded once with
    tiktoken's faster merge loop, which produces identical ids.
    """

    def __init__(self, tokenizer_path: str, end_id: int = 0) -> None:
        self.end_id = end_id
        self._definition = Path(tokenizer_path).read_text("utf-8")
        definition = json.loads(self._definition)
        self._ranks = _extract_merge_ranks(definition)
        vocab_size = len(definition["model"]["vocab"]) + len(definition["added_tokens"])
        self.dtype = np.dtype(
            "<u2" if max(vocab_size, end_id + 1) <= 1 << 16 else "<u4"
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode batches from ``prepare_for_encoding``, yielding doc ids, flat token ids and per-document offsets."""
        backend = _TokenizerBackend(self._definition, self._ranks)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = backend.encode(batch["text"], self.dtype)
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


class _TokenizerBackend:
    """Per-task wrapper that uses tiktoken where possible and falls back to ``tokenizers``."""

    def __init__(self, definition: str, ranks: dict[bytes, int] | None) -> None:
        self._definition = definition
        self._general = None
        self._fast = None
        if ranks:
            self._fast = tiktoken.Encoding(
                "bpe",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)

    def encode(self, texts: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        if not self._fast:
            encoded = [self._encode_whole(text) for text in texts.to_pylist()]
            return np.concatenate(encoded).astype(dtype), lengths_to_offsets(
                list(map(len, encoded))
            )
        data, offsets = flatten_binary_array(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary, dtype).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode_words(self, words: pa.Array, dtype: np.dtype) -> pa.Array:
        """Return each word's token ids. Adjacent words are encoded in one call if BPE cannot merge across them."""
        data, offsets = flatten_binary_array(words)
        chunk_bounds = np.flatnonzero(~_word_boundary_mask(data)[offsets])
        max_word_lengths = np.maximum.reduceat(np.diff(offsets), chunk_bounds[:-1])
        raw_bytes = data.tobytes()
        encoded_chunks = [np.zeros(0, np.uint32)]
        for (start, end), max_word_length in zip(
            pairwise(offsets[chunk_bounds].tolist()), max_word_lengths.tolist()
        ):
            text = raw_bytes[start:end].decode()
            if max_word_length <= _MAX_FAST_WORD_LENGTH:
                encoded_chunks.append(
                    self._fast.encode_to_numpy(text, disallowed_special=())
                )
            else:
                encoded_chunks.append(self._encode_whole(text))
        ids = np.concatenate(encoded_chunks)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids.astype(dtype))

    def _encode_whole(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that follow a known non-whitespace character."""
    follows_non_whitespace = np.zeros(len(data) + 1, bool)
    follows_non_whitespace[1:] = (data > 0x20) & (data < 0x7F)
    # UTF-8 lead bytes for U+00C0 to U+07FF.
    follows_non_whitespace[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return follows_non_whitespace & np.append(data == 0x20, False)


def _extract_merge_ranks(definition: dict[str, Any]) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain byte-level BPE with ids increasing in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or any(map(model.get, unsupported_options))
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 0x100)
    )
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    if set(tokens) - vocabulary.keys() or any(
        vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
