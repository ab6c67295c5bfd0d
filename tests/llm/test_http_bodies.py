"""Tests for HTTP body decoding. All responses, including the corrupt ones, are synthetic."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm.http_bodies import decode_body
from eventweir.llm.jobs.archives import load_pages
from eventweir.llm.warc_records import serialize
from tests.helpers import assert_rows

PAGE = "<p>déjà vu</p>"
UTF8 = PAGE.encode()
LATIN = PAGE.encode("latin-1")


def head(*fields):
    return "\r\n".join(["HTTP/1.1 200 OK", *fields]).encode()


def encode_chunked(body, size=5):
    chunks = [body[offset : offset + size] for offset in range(0, len(body), size)]
    return b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@pytest.mark.parametrize(
    ("fields", "body", "text"),
    [
        ([], UTF8, PAGE),
        ([], b"", ""),
        ([], b"\xff", "\ufffd"),
        (['Content-Type: text/html; charset="ISO-8859-1"'], LATIN, PAGE),
        (["Content-Type: text/html; charset=unheard-of"], UTF8, PAGE),
        (
            ["Content-Type: text/html"],
            b"<META charset=latin1>" + LATIN,
            "<META charset=latin1>" + PAGE,
        ),
        (["Transfer-Encoding: Chunked"], encode_chunked(UTF8), PAGE),
        (["Transfer-Encoding: chunked"], encode_chunked(b""), ""),
        (["Transfer-Encoding: chunked"], UTF8, PAGE),
        (["Transfer-Encoding: chunked"], b"ff\r\ncut sh", "cut sh"),
        (["Content-Encoding: deflate"], zlib.compress(UTF8), PAGE),
        (["Content-Encoding: deflate"], zlib.compress(UTF8)[2:-4], PAGE),
        (["Content-Encoding: gzip"], b"\xff" * 20, None),
        (["Content-Encoding: br"], UTF8, None),
        (["X-Former-Content-Encoding: gzip"], UTF8, PAGE),
    ],
)
def test_decodes_body_according_to_headers(fields, body, text):
    assert decode_body(head(*fields), body) == text


@settings(database=None, deadline=None)
@given(st.text(), st.integers(1, 40))
def test_gzip_body_round_trips_for_any_chunk_size(text, size):
    headers = head(
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
        "Content-Type: text/html; charset=utf-8",
    )
    assert (
        decode_body(headers, encode_chunked(gzip.compress(text.encode()), size)) == text
    )


def test_size_limit_rejects_decompression_bomb():
    headers = head("Content-Encoding: gzip")
    body = gzip.compress(b"a" * 1000)
    assert [decode_body(headers, body, limit) for limit in (999, 1000)] == [
        None,
        "a" * 1000,
    ]


def test_loads_pages_from_crawler_archive(spark, tmp_path, output):
    http_headers = head(
        "Content-Type: text/html; charset=latin1",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )

    def make_record(record_id, record_type, body=b"", refers_to=None):
        warc_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Target-URI": record_id,
            "WARC-Refers-To": refers_to,
        }
        return serialize(
            {**warc_headers, "Content-Type": "application/http"},
            http_headers + b"\r\n\r\n" + body,
            gzip_level=1,
        )

    records = [
        make_record("a", "response", encode_chunked(gzip.compress(LATIN))),
        make_record("b", "request"),
    ]
    records += [
        make_record("c", "revisit", refers_to="a"),
        make_record("d", "revisit", refers_to="gone"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    assert_rows(
        load_pages(spark, str(tmp_path), output).drop("page_id"),
        [("a", PAGE), ("c", PAGE), ("d", None)],
    )
