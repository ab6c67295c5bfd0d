"""Write web pages to WARC archives and read archives in parallel without an index.

A task that starts mid-file cannot rely on magic bytes to find record boundaries, since a payload can contain
anything, including complete records. Each task therefore emits every candidate offset with its successor's offset,
and only candidates reachable from the start of the file are real records. Pointer jumping finds them in O(log n)
steps, using arrays within a split and, across splits, joins on the few offsets where chains enter a split.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.llm import warc_records
from eventweir.llm.corpus import text_or_empty
from eventweir.llm.files import create_file, require_empty_folder, open_file
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.warc_records import GZIP_MAGIC, RECORD_MAGIC, InvalidRecordError
from eventweir.plans.skew import join_lookup
from eventweir.session import parallelism

FILE_BYTES = 256 << 20
SPLIT_BYTES = 8 << 20
# Approximate total bytes read per task, one split at a time.
TASK_BYTES = 256 << 20
FILE_LIST = "_files"

_INVALID_HEADER_CHARS = re.compile("[\x00-\x20\x7f]")
_LINKS_SCHEMA = "file string, split long, offset long, successor long, exit long"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
# WARC headers that the reader exposes as columns.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}


def write_archives(
    pages: DataFrame,
    output: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to WARC archives in ``output``, which must be empty.

    Each archive holds about ``file_bytes`` of HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID becomes a response record, and the others become revisit records
    that refer to it and have no payload.

    Null HTML is treated as empty, a null URL omits the target URI header, and spaces and control characters in URLs
    are percent-encoded. Rows with a null ID are dropped, rows with the same ID and HTML are written once, and other
    columns are ignored. Set ``gzip_level`` to None to disable compression. The ``_files`` manifest is written last.
    """
    folder = require_empty_folder(pages.sparkSession, output)
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    pages = pages.where("page_id IS NOT NULL").withColumn(
        "content", sha2("payload", 256)
    )

    with MaterializedStep.of(
        pages.select("page_id", "content", F.length("payload").alias("size"))
    ) as digests:
        total_bytes = digests.select(F.sum("size")).first()[0] or 0
        eligible = digests.where(col("size") >= min_revisit_bytes).drop("size")
        originals = eligible.groupBy("content").agg(
            F.min("page_id").alias("original_id")
        )
        duplicates = MaterializedStep.of(
            join_lookup(eligible, originals, ["content"])
            .where("page_id > original_id")
            .distinct()
        )

    num_files = max(
        math.ceil(total_bytes / file_bytes), parallelism(pages.sparkSession)
    )
    keys = ["page_id", "content"]
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    with duplicates as revisits:
        records = (
            pages.repartition(num_files, *keys)
            .join(revisits, keys, "left")
            .sortWithinPartitions(*keys, "url")
        )
        manifest = records.mapInArrow(
            partial(_write_file, folder.uri, date, gzip_level),
            "name string, records long",
        )
        manifest.write.parquet(folder.child(FILE_LIST).path)


def read_archives(
    spark: SparkSession,
    source: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Recursively read records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each row has ``file``, ``offset``, ``headers`` (keyed by lowercase name), and the raw ``http_head`` and ``payload``.
    ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload_digest`` and ``page_id`` are extracted from the
    headers and are null when missing.

    Corrupt data fails the read. With ``strict=False`` it is logged instead: a record with a digest mismatch is
    skipped, and reading a file stops where its record chain breaks, since later records cannot be distinguished
    from payload bytes.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    file_metadata = reader.load(source).selectExpr(
        "_metadata.file_path AS file", "length AS size"
    )
    files = MaterializedStep.of(file_metadata.where("size > 0")).rows
    splits = files.selectExpr(
        "file", "size", f"explode(sequence(0, (size - 1) DIV {split_bytes})) AS split"
    )
    num_splits, last_split = splits.select(count("*"), F.max("split")).first()
    num_tasks = max(
        min(
            num_splits, max(parallelism(spark), num_splits * split_bytes // TASK_BYTES)
        ),
        1,
    )

    links = MaterializedStep.of(
        splits.repartition(num_tasks).mapInArrow(
            partial(_find_links, split_bytes), _LINKS_SCHEMA
        )
    ).rows
    reachable = _find_reachable_offsets(
        files.select("file", lit(0).cast("long").alias("offset")),
        links,
        (last_split or 0) + 1,
    )
    entries = (
        reachable.join(files, "file")
        .where("offset < size")
        .selectExpr("*", f"offset DIV {split_bytes} AS split")
    )

    def group_by_split(df: DataFrame) -> GroupedData:
        # These tiny rows each trigger megabytes of reads, so Spark must not coalesce the partitions by size.
        return df.repartition(num_tasks, "file", "split").groupBy("file", "split")

    cogrouped = group_by_split(entries).cogroup(group_by_split(links))
    records = cogrouped.applyInArrow(
        lambda left, right: _read_split(left, right, strict),
        from_arrow_schema(_RECORDS_SCHEMA),
    )
    columns = {name: col("headers")[header] for name, header in _HEADER_COLUMNS.items()}
    return records.withColumns(
        {**columns, "page_id": col("headers")["page-id"].try_cast("long")}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced record for revisits, or else the record itself."""
    original = struct(*columns)
    is_revisit = col("record_type").eqNullSafe("revisit")
    targets = records.where(~is_revisit).select(
        col("record_id").alias("refers_to"), original.alias("original")
    )
    revisits = join_lookup(
        records.where(is_revisit),
        targets.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    return (
        records.where(~is_revisit)
        .withColumn("original", original)
        .unionByName(revisits)
    )


def _write_file(
    folder_uri: str,
    date: str,
    gzip_level: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():08d}.warc" + ".gz" * (
        gzip_level is not None
    )
    pages = (
        page for batch in chain([first_batch], batches) for page in batch.to_pylist()
    )
    num_records = 0
    with create_file(folder_uri, name) as file:
        for _, group in groupby(pages, itemgetter("page_id", "content")):
            file.write(_serialize_page(next(group), date, gzip_level))
            num_records += 1
    yield pa.record_batch({"name": [name], "records": [num_records]})


def _serialize_page(page: dict[str, Any], date: str, gzip_level: int | None) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['content'] + str(page_id)).urn}>"

    is_revisit = page["original_id"] is not None
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": warc_records.payload_digest(payload),
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_records.serialize(
        headers, http_head.encode() + (b"" if is_revisit else payload), gzip_level
    )


def _is_compressed(uri: str) -> bool:
    return uri.endswith(".gz")


def _find_links(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's ``offset``, ``successor`` and ``exit`` (where its chain leaves the split or breaks)."""
    for uri, size, split in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with open_file(uri) as file:
            links = list(
                _scan_candidates(
                    file, split * split_bytes, split_bytes, size, _is_compressed(uri)
                )
            )
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tail_indices, _ = _follow_chains(
            offsets, successors, np.zeros(len(links), bool)
        )
        yield pa.record_batch(
            {
                "file": pa.repeat(uri, len(links)),
                "split": np.full(len(links), split),
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_indices],
            }
        )


def _scan_candidates(
    file: BinaryIO, start: int, length: int, size: int, compressed: bool
) -> Iterator[tuple[int, int]]:
    magic = GZIP_MAGIC if compressed else RECORD_MAGIC
    file.seek(start)
    for match in re.finditer(re.escape(magic), file.read(length + len(magic) - 1)):
        offset = start + match.start()
        with suppress(InvalidRecordError):
            yield offset, warc_records.successor(file, offset, size, compressed)


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, reachable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pointer jumping over candidates sorted by offset.

    Return the index of each candidate's chain tail, and the ``reachable`` mask propagated along the chains.
    """
    targets = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[targets] == successors, targets, np.arange(len(offsets))
    )
    reachable = reachable.copy()
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


def _find_reachable_offsets(
    starts: DataFrame, links: DataFrame, max_hops: int
) -> DataFrame:
    """Find each ``file`` and ``offset`` reachable from ``starts`` by pointer jumping over split exit offsets."""
    keys = ["file", "offset"]
    entries = links.selectExpr("file", "exit AS offset").union(starts).distinct()
    jumps = MaterializedStep.of(
        links.join(entries, keys, "left_semi").select(*keys, "exit")
    ).rows
    reachable = starts
    for iteration in range(max_hops.bit_length()):
        if iteration:
            next_jumps = jumps.toDF("file", "exit", "further")
            jumps = MaterializedStep.of(
                jumps.join(next_jumps, ["file", "exit"]).selectExpr(
                    *keys, "further AS exit"
                )
            ).rows
        reachable = MaterializedStep.of(
            reachable.union(reachable.join(jumps, keys).select("file", "exit"))
        ).rows
    return reachable


def _read_split(entries: pa.Table, links: pa.Table, strict: bool) -> pa.Table:
    """Read the records at a split's entry offsets and at every candidate reachable from them."""
    if not len(entries):
        return _RECORDS_SCHEMA.empty_table()
    links = links.sort_by("offset")
    uri = entries["file"][0].as_py()
    entry_offsets = entries["offset"].to_numpy()
    offsets = links["offset"].to_numpy()
    _, reachable = _follow_chains(
        offsets, links["successor"].to_numpy(), np.isin(offsets, entry_offsets)
    )
    records = []
    with open_file(uri) as file:
        for offset in offsets[reachable].tolist():
            try:
                record = warc_records.read_record(file, offset, _is_compressed(uri))
                records.append(
                    dict(
                        zip(
                            _RECORDS_SCHEMA.names,
                            (uri, offset, record.headers, *record.head_and_payload()),
                        )
                    )
                )
            except InvalidRecordError as error:
                _report_damage(uri, offset, str(error), strict)
    for offset in np.setdiff1d(entry_offsets, offsets):
        _report_damage(uri, offset, "no whole record begins there", strict)
    return pa.Table.from_pylist(records, _RECORDS_SCHEMA)


def _report_damage(uri: str, offset: int, reason: str, strict: bool) -> None:
    message = f"{uri} is damaged at offset {offset}: {reason}"
    if strict:
        raise InvalidRecordError(message)
    logging.getLogger(__name__).warning(message)
