"""Tests that the CLI maps options to job parameters."""

import json

import pytest

from eventweir.cli import discover_commands, main
from eventweir.sinks import standins
from eventweir.sinks.tables import VersionedTable, read_revised
from eventweir.sources.feeds import PAGE_VIEWS
from eventweir.storage import create_work_folder
from tests.helpers import LandingFolder, assert_rows


@pytest.fixture
def text(tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_text("hello world\nhello\n")
    return f"{tmp_path}/text"


def test_every_job_has_help(capsys):
    for command in discover_commands():
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        assert f"eventweir {command}" in capsys.readouterr().out


def test_error_message_names_invalid_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "backfill-top-urls",
                "--source",
                "in",
                "--output",
                "out",
                "--size",
                "a while",
            ]
        )
    assert "--size: invalid duration value" in capsys.readouterr().err


def test_batch_job(spark, text, tmp_path):
    main(["count-words", "--source", text, "--output", f"{tmp_path}/counts"], spark)
    assert_rows(
        VersionedTable(spark, f"{tmp_path}/counts").read(), [("hello", 2), ("world", 1)]
    )


def test_predefined_query(spark, odd_tables, tmp_path):
    query = "eventweir.queries.rules:inline_rule_trial"
    main(
        [
            "run-query",
            "--query",
            query,
            "--data-dir",
            odd_tables,
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3


def test_streaming_job(spark, tmp_path):
    clicks = LandingFolder(spark, PAGE_VIEWS, tmp_path / "clicks")
    clicks.land(("ana", "/a", 1_000, 1), ("ana", "/a", 62_000, 1))
    path_args = [
        "--source",
        clicks.path,
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "watch-counts",
            *path_args,
            "--key",
            "url",
            "--size",
            "1 minute",
            "--delay",
            "2 seconds",
        ],
        spark,
    )
    assert_rows(read_revised(spark, f"{tmp_path}/out"), [("/a", 0, 60_000, 1)])


def test_reads_client_and_settings_from_argument_file(spark, text, tmp_path):
    broker = standins.FakeStore(
        spark, standins.Broker, create_work_folder(spark, "broker")
    )
    arguments = [
        "--client=eventweir.sinks.standins:Broker",
        f"--settings={json.dumps(broker.settings)}",
    ]
    (tmp_path / "broker").write_text("\n".join(arguments))
    main(
        ["publish-lines", "--source", text, "--topic", "log", f"@{tmp_path}/broker"],
        spark,
    )
    assert_rows(broker.read(), [("log", None, "hello world"), ("log", None, "hello")])
