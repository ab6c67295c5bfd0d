"""Check each report against its brute-force and SQL references on the stored sample, edge cases and empty tables.

Tests on the stored sample run with repeated simulated executor loss.
"""

import struct
import zlib

import pytest

from eventweir.llm import queries
from tests.helpers import assert_rows, run_duckdb_query, losing_executors, to_tuples
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    loads,
    make_edge_case_documents,
    load_reference_tokenizer,
    stored,
    write_tables,
)


@pytest.fixture(scope="module", params=["stored", "odd", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "stored":
        with losing_executors(request.getfixturevalue("spark")):
            yield request.getfixturevalue("small_tables")
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"), [], items=[])
    else:
        docs = make_edge_case_documents()
        labels = [
            (doc_id, i % 3 or None if i % 2 else 0)
            for i, (doc_id, _) in enumerate(docs)
        ]
        yield write_tables(
            tmp_path_factory.mktemp("odd"),
            [*docs, *docs[8:11], (None, "no id")],
            labels * 2,
        )


@pytest.fixture
def docs(folder):
    return [
        row
        for row in stored(folder, "documents", "doc_id", "text")
        if row[0] is not None
    ]


def assert_report(report_df, sql, folder, expected):
    sql_result = run_duckdb_query(folder, sql)
    assert report_df.columns == sql_result.column_names
    assert_rows(sql_result, expected)
    assert_rows(report_df, to_tuples(sql_result))


def test_repeated_words(spark, folder, docs):
    expected = [
        (*stats, sha256(cleaned_text))
        for *stats, cleaned_text in brute_force.repeated_words(docs)
    ]
    assert_report(
        queries.repeated_words(spark, folder),
        queries.REPEATED_WORDS_SQL,
        folder,
        expected,
    )


def test_repeated_bytes(spark, folder, docs):
    expected = [
        (*stats, sha256(cleaned_text))
        for *stats, cleaned_text in brute_force.repeated_bytes(docs)
    ]
    assert_rows(queries.repeated_bytes(spark, folder), expected)


def test_exact_duplicate_groups(spark, folder, docs):
    expected = brute_force.find_exact_duplicates(docs)
    assert_report(
        queries.exact_duplicate_groups(spark, folder),
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        folder,
        expected,
    )


def test_near_duplicate_groups(spark, folder, docs):
    assert_rows(
        queries.near_duplicate_groups(spark, folder),
        brute_force.find_near_duplicates(docs),
    )


def test_contaminated_documents(spark, folder, docs):
    overlap = brute_force.compute_benchmark_overlap(
        docs, stored(folder, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            contaminated,
        )
        for doc_id, n_words, hits, item_ids, contaminated in overlap
    ]
    assert_report(
        queries.contaminated_documents(spark, folder),
        queries.CONTAMINATED_DOCUMENTS_SQL,
        folder,
        expected,
    )


def test_archived_pages(spark, folder):
    pages = {
        page
        for page in stored(folder, "pages", "page_id", "html")
        if page[0] is not None
    }
    expected = brute_force.build_archive_records(pages)
    assert_report(
        queries.archived_pages(spark, folder),
        queries.ARCHIVED_PAGES_SQL,
        folder,
        expected,
    )


def test_packed_pieces(spark, folder, docs):
    rows = to_tuples(queries.packed_pieces(spark, folder))
    assert sorted(row[:5] for row in rows) == sorted(
        brute_force.chunk_documents(docs, load_reference_tokenizer())
    )
    placements = [
        (length, sequence_id, offset)
        for _, _, _, length, _, sequence_id, offset in rows
    ]
    assert loads(placements) == brute_force.compute_best_fit_loads(
        [placement[0] for placement in placements], 2048
    )


def test_training_sequences(spark, folder, docs):
    tokenizer = load_reference_tokenizer()
    token_stream = [
        token
        for _, text in sorted(docs)
        for token in brute_force.encode_text(tokenizer, text)
    ]
    sequences = [
        token_stream[start : start + 2048]
        for start in range(0, len(token_stream), 2048)
    ]
    expected = [
        (
            sequence_id,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}H", *ids).ljust(4096, b"\0")),
        )
        for sequence_id, ids in enumerate(sequences)
    ]
    sequences_df = queries.training_sequences(spark, folder)
    assert_rows(sequences_df.select("sequence_id", "n_tokens", "ids_crc32"), expected)
    assert_rows(
        sequences_df.select("slot"), [(slot,) for slot in range(len(sequences))]
    )


def test_personal_data(spark, folder, docs):
    rows = sorted(to_tuples(queries.personal_data(spark, folder)))
    assert len(rows) == len(docs)
    for (doc_id, text), (*stats, spans) in zip(sorted(docs), rows):
        strict_spans = brute_force.find_strict_pii_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in strict_spans]
        counts = [
            sum(span[0] == kind for span in strict_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert stats == [doc_id, *counts, sha256(",".join(formatted_spans).encode())]
        assert [
            span for span in spans.split(",") if span in formatted_spans
        ] == formatted_spans


def test_quality_scores(spark, folder, docs):
    rows = to_tuples(queries.quality_scores(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(doc_id for doc_id, _ in docs)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
