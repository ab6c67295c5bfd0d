"""File sinks for downstream consumers: text archives and numbered shards."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    monotonically_increasing_id,
    octet_length,
    when,
)

from eventweir.sinks.tables import append_batch
from eventweir.storage import get_shared_folder

MAX_FILE_BYTES = 1 << 30


def append_lines(
    lines: DataFrame, folder: str, batch: int, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Append a single-column DataFrame to a folder as complete UTF-8 text files, idempotently per ``batch``.

    No file stays open after the call, and none exceeds ``max_file_bytes`` unless a single line does.
    """
    max_line_bytes = lines.agg(F.max(octet_length(lines.columns[0]))).first()[0] or 0
    append_batch(
        lines,
        folder,
        batch,
        "text",
        maxRecordsPerFile=max(max_file_bytes // (max_line_bytes + 1), 1),
    )


def with_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Prepend a BOM to each partition's first ``line``. Readers strip one per file, so a BOM in the data survives."""
    is_first_row = monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    return lines.withColumn(
        "line", concat(when(is_first_row, "\ufeff").otherwise(""), "line")
    )


@contextmanager
def text_files(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary folder containing the ``line`` column as UTF-8 files that round-trip unchanged."""
    folder = get_shared_folder(lines.sparkSession).new_child("text")
    try:
        with_byte_order_marks(lines.select("line")).write.save(
            folder.path, "text", "append", maxRecordsPerFile=0
        )
        yield folder.path
    finally:
        folder.remove()


def write_outputs(df: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Write ``df`` to a new ``folder`` as Parquet partitioned by ``partition_col``, and read it back.

    Each task writes its own rows to each output partition, avoiding a shuffle and any single-task bottleneck.
    """
    df.write.partitionBy(partition_col).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
