"""Write and read binary shards of token ids, pre-shuffled into training order.

Token ids are concatenated in ``doc_id`` order into one stream, which is split into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each range of slots is written as one file of raw little-endian ids.
Reading the files sequentially gives a trainer a global shuffle; to resume, it seeks to ``slot * stride``.
The output is byte-identical for the same documents and key, regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from eventweir.llm.arrays import to_binary_array, flatten_binary_array
from eventweir.llm.feistel import FeistelPermutation
from eventweir.llm.files import create_file, require_empty_folder, open_file
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.tokens import Encoder, prepare_for_encoding
from eventweir.sources.feeds import from_rows
from eventweir.storage import Folder

MANIFEST_FILE = "manifest.json"
DOCUMENT_INDEX = "documents"

_READ_BYTES = 4 << 20
_ENCODED_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids binary"
_SEQUENCES_SCHEMA = "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a sequence in the shards, stored alongside them as the manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    return f"tokens-{shard:08d}.bin"


def write_training_order(
    docs_df: DataFrame,
    encoder: Encoder,
    output: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 3,
) -> ShardLayout:
    """Write the shards, then the document index, and finally the manifest to the empty folder ``output``.

    An empty text encodes to just the end id, which also pads the last sequence. The index is a Parquet table of each
    ``doc_id``, its ``start`` offset in the stream and its ``n_tokens``. Shards are written in ``waves`` passes to
    reduce peak shuffle disk usage. Empty input produces no shards.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError("lengths and counts must be positive")
    spark = docs_df.sparkSession
    folder = require_empty_folder(docs_df.sparkSession, output)
    with MaterializedStep.of(_encode_in_order(docs_df, encoder)) as encoded_df:
        tokens_df, n_tokens = _assign_global_offsets(encoded_df)
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            encoder.dtype.itemsize,
            encoder.end_id,
            key,
        )
        padding = np.full(-n_tokens % sequence_length, layout.pad_id, encoder.dtype)
        padding_df = from_rows(
            spark,
            [(n_tokens, len(padding), padding.tobytes())],
            "start long, n_tokens long, ids binary",
        )
        fragments_df = _split_into_fragments(
            tokens_df.select(padding_df.columns).union(
                padding_df.where("n_tokens > 0")
            ),
            layout,
        )
        for wave in range(min(waves, layout.n_shards)):
            _write_shards(
                fragments_df, layout, range(wave, layout.n_shards, waves), folder.uri
            )
        tokens_df.select("doc_id", "start", "n_tokens").write.parquet(
            folder.child(DOCUMENT_INDEX).path
        )
    folder.write_json(MANIFEST_FILE, asdict(layout))
    return layout


def read_training_order(
    spark: SparkSession, source: str, from_slot: int = 0
) -> DataFrame:
    """Read the sequences starting at ``from_slot``, without reading any earlier bytes.

    Each row has the ``slot``, the ``sequence_id`` in the stream, the ``shard`` and ``byte_offset``, ``n_tokens``
    (excluding padding) and the raw stored ``ids``.
    """
    folder = Folder(spark, source)
    layout = ShardLayout(**folder.read_json(MANIFEST_FILE))
    uri = folder.uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from _read_shard(layout, uri, shard, from_slot)

    shards = range(from_slot // layout.sequences_per_shard, layout.n_shards)
    return spark.range(
        shards.start, shards.stop, numPartitions=max(len(shards), 1)
    ).mapInArrow(read_partition, _SEQUENCES_SCHEMA)


def _encode_in_order(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize documents in ``doc_id`` order, adding the partition id (``part``) and offset within it (``start``)."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for doc_ids, ids, offsets in encoder.encode_batches(batches):
            yield pa.record_batch(
                {
                    "part": np.full(
                        len(doc_ids), TaskContext.get().partitionId(), np.int32
                    ),
                    "doc_id": doc_ids,
                    "start": batch_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            batch_offset += len(ids)

    sorted_df = (
        prepare_for_encoding(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return sorted_df.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _assign_global_offsets(encoded_df: DataFrame) -> tuple[DataFrame, int]:
    """Convert ``start`` to a global offset and also return the token total. Collects one count per partition."""
    partition_sizes = dict(sorted(encoded_df.groupBy("part").sum("n_tokens").collect()))
    offsets_df = from_rows(
        encoded_df.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
        "part int, base long",
    )
    tokens_df = encoded_df.join(broadcast(offsets_df), "part").withColumn(
        "start", col("base") + col("start")
    )
    return tokens_df, sum(partition_sizes.values())


def _split_into_fragments(tokens_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split each document's ``ids`` at sequence boundaries into fragments with ``slot``, ``shard`` and ``start``."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(layout.order.forward(sequence_ids.to_numpy()))

    start_expr = f"greatest(id * {seq_len} - start, 0)"
    end_expr = f"least((id + 1) * {seq_len} - start, n_tokens)"
    ids_expr = f"substring(ids, {start_expr} * {token_bytes} + 1, ({end_expr} - {start_expr}) * {token_bytes})"
    sequence_ids_expr = (
        f"sequence(start DIV {seq_len}, (start + n_tokens - 1) DIV {seq_len})"
    )
    exploded_df = tokens_df.selectExpr(
        "start",
        f"inline(transform({sequence_ids_expr}, id -> struct(id AS sequence_id, {ids_expr} AS ids)))",
    )
    fragments_df = exploded_df.select(
        "start", "ids", assign_slots("sequence_id").alias("slot")
    )
    return fragments_df.withColumn(
        "shard", expr(f"int(slot DIV {layout.sequences_per_shard})")
    )


def _write_shards(
    fragments_df: DataFrame, layout: ShardLayout, shards: range, folder_uri: str
) -> None:
    """Write each shard from its own partition. Slots are contiguous, so partitions are balanced without sampling."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        shard = first_batch["shard"][0].as_py()
        with create_file(folder_uri, shard_name(shard)) as file:
            bytes_written = sum(
                file.write(flatten_binary_array(batch["ids"])[0])
                for batch in chain([first_batch], batches)
            )
            if bytes_written != len(_slots(layout, shard)) * layout.stride:
                raise OSError(
                    f"shard {shard} got {bytes_written} bytes, which do not fill its slots"
                )
        yield pa.record_batch({"size": [bytes_written]})

    wave_df = fragments_df.where(col("shard") % shards.step == shards.start)
    partitioned_df = wave_df.repartitionById(
        len(shards), expr(f"int(shard DIV {shards.step})")
    )
    MaterializedStep.of(
        partitioned_df.sortWithinPartitions("slot", "start").mapInArrow(
            write_partition, "size long"
        )
    ).folder.remove()


def _slots(layout: ShardLayout, shard: int) -> range:
    return range(layout.n_sequences)[shard * layout.sequences_per_shard :][
        : layout.sequences_per_shard
    ]


def _read_shard(
    layout: ShardLayout, folder_uri: str, shard: int, from_slot: int
) -> Iterator[pa.RecordBatch]:
    shard_slots = _slots(layout, shard)
    batch_size = max(_READ_BYTES // layout.stride, 1)
    with open_file(f"{folder_uri}/{shard_name(shard)}") as file:
        for start_slot in range(
            max(shard_slots.start, from_slot), shard_slots.stop, batch_size
        ):
            slots = np.arange(
                start_slot, min(start_slot + batch_size, shard_slots.stop)
            )
            byte_offsets, sequence_ids = (
                slots - shard_slots.start
            ) * layout.stride, layout.order.backward(slots)
            file.seek(byte_offsets[0])
            data = np.frombuffer(file.read(len(slots) * layout.stride), np.uint8)
            if len(data) != len(slots) * layout.stride:
                raise OSError(f"shard {shard} is cut short")
            remaining_tokens = layout.n_tokens - sequence_ids * layout.sequence_length
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence_id": sequence_ids,
                    "shard": np.full(len(slots), shard, np.int32),
                    "byte_offset": byte_offsets,
                    "n_tokens": np.minimum(remaining_tokens, layout.sequence_length),
                    "ids": to_binary_array(
                        data.reshape(len(slots), -1), np.arange(len(slots) + 1)
                    ),
                }
            )
