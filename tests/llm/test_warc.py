"""Tests that WARC archives are read in full regardless of split boundaries. The corrupt files are synthetic."""

import gzip
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from eventweir.llm.files import create_file
from eventweir.llm.warc import read_archives, resolve_revisits, write_archives
from eventweir.llm.warc_records import payload_digest, serialize
from tests.helpers import assert_rows
from tests.llm.samples import frame


def make_warc_record(page_id, payload, gzip_level=None):
    headers = {
        "WARC-Type": "response",
        "Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest(payload),
    }
    return serialize(headers, payload, gzip_level)


def test_archives_nested_in_payload_are_not_parsed_as_records(spark, tmp_path):
    nested = b"".join(
        make_warc_record(-1, b"nested", level) for level in [None] * 12 + [6] * 12
    )
    payloads = [
        nested,
        b"",
        b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n",
        nested[:-9],
        *[b"small"] * 20,
        nested,
    ]
    # Gzip level 0 stores bytes uncompressed, so the nested records also appear verbatim in the gzipped archive.
    for name, level in [("plain.warc", None), ("stored.warc.gz", 0)]:
        (tmp_path / name).write_bytes(
            b"".join(make_warc_record(*page, level) for page in enumerate(payloads))
        )
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=1_500)
    assert_rows(records_df.select("page_id", "payload"), list(enumerate(payloads)) * 2)


def test_pages_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [(3, "/a b\r\nX: y", "é\r\n\r\nlong"), (1, None, "é\r\n\r\nlong")]
    pages += [(2, "", "tiny"), (4, "/ü", "tiny"), (5, "/", None)]
    pages_df = frame(spark, pages, "page_id long, url string, html string")
    write_archives(
        pages_df,
        f"{tmp_path}/a b",
        datetime(2024, 5, 17, tzinfo=timezone.utc),
        min_revisit_bytes=5,
    )
    records_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/a b"), "page_id", "payload"
    )
    assert_rows(
        records_df.selectExpr(
            "page_id",
            "url",
            "record_type",
            "original.page_id AS first",
            "string(original.payload)",
        ),
        [
            (1, None, "response", 1, "é\r\n\r\nlong"),
            (2, "", "response", 2, "tiny"),
            (3, "/a%20b%0D%0AX:%20y", "revisit", 1, "é\r\n\r\nlong"),
            (4, "/ü", "response", 4, "tiny"),
            (5, "/", "response", 5, ""),
        ],
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        archive_bytes.count(b"WARC-Date: 2024-05-17T00:00:00Z\r\n") == 5
        and archive_bytes.count(b"long") == 1
    )


def test_corrupt_records_raise_in_strict_mode_and_are_skipped_otherwise(
    spark, tmp_path
):
    corrupt_record = make_warc_record(2, b"right").replace(b"right", b"wrong")
    (tmp_path / "a.warc").write_bytes(
        make_warc_record(1, b"one")
        + corrupt_record
        + make_warc_record(3, b"three")
        + b"junk"
        + make_warc_record(4, b"four")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        make_warc_record(5, b"five", 6) + make_warc_record(6, b"six", 6)[:-3]
    )
    assert_rows(
        read_archives(spark, str(tmp_path), strict=False).select("page_id"),
        [(1,), (3,), (5,)],
    )
    with pytest.raises(PythonException, match="is damaged at offset"):
        read_archives(spark, str(tmp_path)).collect()


def test_interrupted_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        tmp_path.as_uri(), "a.warc"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!_]*"))
    with create_file(tmp_path.as_uri(), "a.warc") as file:
        file.write(b"whole")
    assert (tmp_path / "a.warc").read_bytes() == b"whole"
