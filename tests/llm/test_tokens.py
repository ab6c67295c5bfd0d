"""Tests for tokenization, sequence packing and writing shards in training order."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventweir.llm.feistel import FeistelPermutation
from eventweir.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    plan_best_fit,
)
from eventweir.llm.tokens import Encoder, _TokenizerBackend, _extract_merge_ranks
from eventweir.llm.training_order import read_training_order, write_training_order
from tests.helpers import assert_rows, to_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    frame,
    loads,
    make_edge_case_documents,
    load_reference_tokenizer,
    get_tokenizer_path,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "\x1c",
    "a",
    "é",
    "'s",
    "'",
    "1",
    ".",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_ways(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    merge_ranks = _extract_merge_ranks(json.loads(tokenizer_json))
    assert bool(merge_ranks) == request.param.startswith("byte")
    return _TokenizerBackend(tokenizer_json, merge_ranks), load_reference_tokenizer(
        request.param
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
@example(["a" + " " * 1_100_000 + "b c"])
def test_token_ids_match_reference_tokenizer(both_ways, texts):
    backend, tokenizer = both_ways
    ids, offsets = backend.encode(pa.array(texts), np.dtype("<u2"))
    actual = [[*doc_tokens, 0] for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [brute_force.encode_text(tokenizer, text) for text in texts]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            rule.length,
            rule.first_sequence + sequence_index,
            rule.first_offset + position * rule.length,
        )
        for rule in plan_best_fit(Counter(lengths), 16)
        for sequence_index, position in (
            divmod(i, rule.per_sequence) for i in range(rule.count)
        )
    ]
    assert loads(placements) == brute_force.compute_best_fit_loads(lengths, 16)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_best_fit(dict(enumerate(counts, 1)), 2048)) < 20_000


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        plan_best_fit({length: 1}, 16)


def test_packing_is_lossless_and_independent_of_partitioning(spark, encoder):
    docs = make_edge_case_documents()
    tokenizer = load_reference_tokenizer()
    pieces_df = split_into_pieces(frame(spark, docs), encoder, 128).selectExpr(
        "*", "'clash' AS offset", "'clash' AS rank"
    )
    packed_df = pack_best_fit(pieces_df, 128)
    assert_rows(pack_best_fit(pieces_df.repartition(2), 128), to_tuples(packed_df))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, *_ in to_tuples(assemble_sequences(packed_df))
    }
    tokens_by_doc = {doc_id: [] for doc_id, _ in docs}
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: brute_force.encode_text(tokenizer, text) for doc_id, text in docs
    }


@settings(database=None, deadline=None)
@given(st.integers(1, 3_000), st.text(max_size=5))
def test_permutation_is_bijective_and_round_trips(size, key):
    slots = FeistelPermutation(size, key).forward(np.arange(size))
    assert (
        sorted(slots)
        == FeistelPermutation(size, key).backward(slots).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_with_input_order_and_across_keys():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**11, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_shards_are_fixed_stride_resumable_and_independent_of_partitioning(
    spark, encoder, tmp_path
):
    def write_shards(name, docs_df, waves):
        layout = write_training_order(
            docs_df, encoder, f"{tmp_path}/{name}", "key", 64, 200, waves
        )
        return layout, [
            path.read_bytes() for path in sorted(Path(tmp_path, name).glob("*.bin"))
        ]

    docs = make_edge_case_documents()
    tokenizer = load_reference_tokenizer()
    layout, shards = write_shards("a b", frame(spark, docs), waves=2)
    assert write_shards("again", frame(spark, docs[::-1]).coalesce(1), waves=1) == (
        layout,
        shards,
    )
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {200 * 64 * 2}

    sequences_by_slot = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 64)
    token_stream = (
        sequences_by_slot[layout.order.forward(np.arange(len(sequences_by_slot)))]
        .ravel()
        .tolist()
    )
    doc_index = to_tuples(spark.read.parquet(f"{tmp_path}/a b/documents"))
    tokens_by_doc = {
        doc_id: token_stream[start : start + size] for doc_id, start, size in doc_index
    }
    assert tokens_by_doc == {
        doc_id: brute_force.encode_text(tokenizer, text) for doc_id, text in docs
    }

    resumed_df = read_training_order(spark, f"{tmp_path}/a b", from_slot=333).select(
        "slot", "ids"
    )
    assert_rows(resumed_df, list(enumerate(map(bytes, sequences_by_slot)))[333:])
    with pytest.raises(FileExistsError):
        write_shards("again", frame(spark, docs), waves=1)
