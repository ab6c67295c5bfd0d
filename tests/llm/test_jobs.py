"""CLI tests for the corpus jobs: jobs can be chained, and saved models predict the same as newly trained ones."""

import struct

import pytest

from eventweir.cli import discover_commands, main
from eventweir.llm import jobs
from eventweir.llm.pii import PiiDetector
from eventweir.llm.quality import QualityModel
from eventweir.llm.training_order import read_training_order
from eventweir.sinks.tables import read_current
from tests.helpers import assert_rows, to_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    BENCHMARK_ITEMS,
    junk,
    load_reference_tokenizer,
    prose,
    get_tokenizer_path,
    write_tables,
)

PATH_OPTIONS = ("source", "output", "model", "labels", "benchmark")


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a job with its path options resolved against ``tmp_path``."""

    def run_job(name, **options):
        resolved_options = {
            key: tmp_path / value if key in PATH_OPTIONS else value
            for key, value in options.items()
        }
        main(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in resolved_options.items()
                ),
            ],
            spark,
            jobs,
        )

    return run_job


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: read_current(spark, f"{tmp_path}/{name}")


def test_every_job_has_help(capsys):
    for name in discover_commands(jobs):
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"], package=jobs)
        assert f"eventweir.llm {name}" in capsys.readouterr().out


def test_pages_round_trip_through_archives(tmp_path, command, table):
    write_tables(
        tmp_path, [(1, "<p>é</p>"), (2, "<p>é</p>"), (3, None), (4, "WARC/1.1\r\n")]
    )
    command(
        "archive-pages",
        source="pages.parquet",
        output="archives",
        captured_at="2024-05-17",
    )
    command("load-pages", source="archives", output="loaded")
    assert_rows(
        table("loaded").drop("url"),
        [(1, "<p>é</p>"), (2, "<p>é</p>"), (3, ""), (4, "WARC/1.1\r\n")],
    )


def test_deduplication_jobs_can_be_chained(tmp_path, command, table):
    write_tables(
        tmp_path, [(1, "a b c"), (2, "x a b c"), (3, "X"), (4, "0123é"), (5, "0123è")]
    )
    command(
        "remove-repeated-words", source="documents.parquet", output="words", window=3
    )
    command("remove-repeated-bytes", source="words", output="bytes", length=5)
    command("find-exact-duplicates", source="bytes", output="exact")
    command("find-near-duplicates", source="bytes", output="near")
    assert_rows(
        table("bytes")
        .join(table("exact"), "doc_id")
        .join(table("near"), "doc_id")["text", "keep_id", "component_id"],
        [("a b c", 1, 1), ("x", 3, 2), ("X", 3, 2), ("0123é", 4, 4), ("\ufffd", 5, 5)],
    )


def test_saved_quality_model_matches_newly_trained_model(tmp_path, command, table):
    docs = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 60)) for doc_id in range(80)
    ]
    write_tables(tmp_path, docs, [(doc_id, doc_id % 2) for doc_id in range(60)])
    command(
        "train-quality-model",
        source="documents.parquet",
        labels="labels.parquet",
        model="model",
    )
    command(
        "filter-by-quality", source="documents.parquet", model="model", output="kept"
    )
    new_model = QualityModel.fit(table("documents.parquet"), table("labels.parquet"))
    expected_df = (
        table("documents.parquet")
        .where("doc_id % 2 = 1")
        .withColumn("quality_score", new_model.score())
    )
    assert_rows(table("kept"), to_tuples(expected_df))


def test_saved_detector_redacts_pii_from_output(tmp_path, command, table):
    # The email address and numbers are synthetic.
    write_tables(
        tmp_path,
        [
            (1, "mail ann@example.org"),
            (2, "phone (202) 555-0100"),
            (3, "order 2025550100"),
        ],
    )
    command("train-pii-detector", model="model")
    command(
        "redact-personal-data",
        source="documents.parquet",
        model="model",
        output="redacted",
    )
    assert table("redacted").columns == table("documents.parquet").columns
    assert_rows(
        table("redacted").select("text"),
        [("mail <EMAIL>",), ("phone <PHONE>",), ("order 2025550100",)],
    )


@pytest.mark.parametrize("kind", [QualityModel, PiiDetector])
def test_missing_model_error_includes_path(spark, tmp_path, kind):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        kind.load(spark, f"{tmp_path}/nowhere")


def test_benchmark_passages_are_listed(tmp_path, command, table):
    write_tables(tmp_path, [(1, prose(1, 50)), (2, BENCHMARK_ITEMS[0][1])])
    command(
        "find-benchmark-passages",
        source="documents.parquet",
        benchmark="benchmark.parquet",
        output="found",
    )
    assert_rows(
        table("found")["doc_id", "item_ids", "contaminated"],
        [(1, (), False), (2, ("2",), True)],
    )


def test_packed_sequences_and_shards_contain_expected_token_ids(
    spark, tmp_path, command, table
):
    write_tables(tmp_path, [(7, "Hello, world")])
    ids = brute_force.encode_text(load_reference_tokenizer(), "Hello, world")
    options = {"source": "documents.parquet", "tokenizer": get_tokenizer_path()}
    command("pack-sequences", **options, output="packed")
    command(
        "write-token-shards",
        **options,
        output="shards",
        key="epoch-0",
        sequence_length=len(ids),
    )
    assert_rows(
        table("packed"), [(0, struct.pack(f"<{len(ids)}I", *ids), (7,), (len(ids),))]
    )
    assert_rows(
        read_training_order(spark, f"{tmp_path}/shards").select("ids"),
        [(struct.pack(f"<{len(ids)}H", *ids),)],
    )
