"""Jobs that tokenize documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.llm.packing import (
    CAPACITY,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
)
from eventweir.llm.tokens import Encoder
from eventweir.llm.training_order import ShardLayout, write_training_order
from eventweir.sinks.tables import read_current, replace_table


def pack_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    output: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Bin-pack documents into sequences of at most ``capacity`` tokens, splitting only documents that exceed it.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. The ``end_id`` token is appended to each document.
    """
    pieces = split_into_pieces(
        read_current(spark, source), Encoder(tokenizer, end_id), capacity
    )
    return replace_table(assemble_sequences(pack_best_fit(pieces, capacity)), output)


def write_token_shards(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    output: str,
    key: str,
    sequence_length: int = CAPACITY,
    end_id: int = 0,
) -> ShardLayout:
    """Write all tokens to an empty folder as binary shards of sequences, in a shuffled order seeded by ``key``.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. The ``end_id`` token is appended to each document.
    """
    return write_training_order(
        read_current(spark, source),
        Encoder(tokenizer, end_id),
        output,
        key,
        sequence_length,
    )
