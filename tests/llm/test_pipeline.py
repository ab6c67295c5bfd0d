"""Tests that each corpus pipeline stage removes exactly the documents it targets."""

import pytest

import corpus_pipeline
from eventweir.llm.steps import prefer_small_batches
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    BENCHMARK_ITEMS,
    frame,
    junk,
    load_reference_tokenizer,
    prose,
    write_tables,
)

CLEAN_DOCS = [(doc_id, prose(doc_id, 40 + doc_id * 5)) for doc_id in range(100)]
JUNK_DOCS = [(doc_id, junk(doc_id, doc_id)) for doc_id in range(100, 140)]
LONG_TEXT = prose("long", 4_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (None, "no id"),
    (4, LONG_TEXT),
    (5, LONG_TEXT + " end"),
    (6, BENCHMARK_ITEMS[0][1]),
]


@pytest.fixture(scope="module")
def unlabelled(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("unlabelled"), EDGE_CASE_DOCS)


def test_drops_low_quality_duplicate_and_contaminated_docs_before_packing(
    spark, tmp_path
):
    near_duplicate = (201, CLEAN_DOCS[90][1].replace(" ", "  ", 1))
    contaminated = (202, prose(202, 100) + BENCHMARK_ITEMS[0][1])
    docs = [
        *CLEAN_DOCS,
        *JUNK_DOCS,
        (-1, CLEAN_DOCS[50][1]),
        near_duplicate,
        contaminated,
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + JUNK_DOCS]
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, docs, labels))
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        brute_force.chunk_documents(CLEAN_DOCS, load_reference_tokenizer()),
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_by_quality, [1, 2, 3, 3, 4, 5, 6]),
        (corpus_pipeline.drop_exact_duplicates, [2, 3, 4, 5, 6]),
        (corpus_pipeline.drop_near_duplicates, [1, 3, 4, 6]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_filters_edge_cases_and_preserves_all_columns(
    spark, unlabelled, stage, kept
):
    docs_df = frame(spark, EDGE_CASE_DOCS).select(
        *CONFLICTING_COLUMN_NAMES, "text", "doc_id"
    )
    result_df = stage(spark, docs_df, unlabelled)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df,
        [
            (
                *["clash"] * len(CONFLICTING_COLUMN_NAMES),
                dict(EDGE_CASE_DOCS)[doc_id],
                doc_id,
            )
            for doc_id in kept
        ],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


def test_prefer_small_batches_respects_explicit_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    prefer_small_batches(session)
    assert session.conf.get(config_key) == str(6 << 20)
    session.conf.set(config_key, "1000")
    prefer_small_batches(session)
    assert session.conf.get(config_key) == "1000"
