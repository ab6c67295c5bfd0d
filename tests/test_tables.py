"""Tests for source schema validation and atomic, idempotent table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from eventweir.jobs import ingest, loads, payments, traffic
from eventweir.queries import delivery, words
from eventweir.sinks.tables import (
    VersionedTable,
    append_batch,
    read_latest,
    read_table,
    replace_table,
)
from eventweir.sources.feeds import (
    APP_PAYMENTS,
    CLICK_LINES,
    PAGE_VIEWS,
    PROVIDER_PAYMENTS,
    SchemaMismatchError,
)
from eventweir.storage import OwnedFolder, get_shared_folder, create_work_folder
from tests.helpers import (
    LandingFolder,
    assert_rows,
    events,
    count_rows_per_file,
    to_tuples,
)
from tests.odd_tables import write_table

HOUR_MS = 3_600_000


def write_load(folder, hour, *clicks):
    """Write a load of (url, event time) clicks that arrived in the given hour."""
    path = Path(folder, "loads", f"hour-{hour}")
    path.mkdir(parents=True)
    rows = [
        (hour * 100 + index, "ana", url, ts, hour * HOUR_MS)
        for index, (url, ts) in enumerate(clicks)
    ]
    write_table(path / "clicks.parquet", "seq user_id url ts arrived_at", rows)


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    spark.range(1).selectExpr("id AS seq", "id AS user_id", "'x' AS url").write.parquet(
        f"{tmp_path}/clicks"
    )
    with pytest.raises(
        SchemaMismatchError, match="user_id is bigint, not string; column ts is missing"
    ):
        PAGE_VIEWS.read(spark, f"{tmp_path}/clicks")


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = create_work_folder(spark, "test")
    second = create_work_folder(spark, "test")
    assert first != second
    assert first.startswith(get_shared_folder(spark).path)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_batch_is_idempotent_and_later_batches_supersede_earlier_ones(
    spark, tmp_path
):
    for batch_id, value in [(9, "old"), (9, "repeat"), (10, "new")]:
        append_batch(
            events(spark, "key string, value string", [(None, value)]),
            str(tmp_path),
            batch_id,
        )
    assert_rows(read_table(spark, str(tmp_path)).select("value"), [("old",), ("new",)])
    assert_rows(read_latest(spark, str(tmp_path), ["key"]), [(1, None, "new")])


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="half-way"):
        table.replace(
            spark.range(9).where(
                when(col("id") < 8, True).otherwise(raise_error("half-way"))
            )
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert_rows(replace_table(spark.range(0), str(tmp_path)), [])


def test_discard_preserves_versions_from_other_runs(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path))
    table = VersionedTable(spark, str(tmp_path))
    table.discard(0)
    assert table.read(0).count() == 2


def test_reloading_log_appends_only_new_lines(spark, tmp_path):
    log = LandingFolder(spark, CLICK_LINES, tmp_path / "log")
    table = f"{tmp_path}/table"
    quarantine = f"{tmp_path}/bad"
    # The malformed line is synthetic test data.
    log.land(("ana, /start, 1",), ("ana, /start, soon",))
    for _ in range(2):
        ingest.load_click_log(spark, log.path, table, quarantine)
    assert len(list(Path(table).glob("batch=*"))) == 1
    log.land(("ana, /start, 1",))
    ingest.load_click_log(spark, log.path, table, quarantine)
    assert_rows(
        read_table(spark, table), [(1, "ana", "/start", 1), (3, "ana", "/start", 1)]
    )
    assert_rows(read_table(spark, quarantine), [(2, "ana, /start, soon", "bad_time")])


def test_late_load_rewrites_only_affected_hourly_partitions(spark, tmp_path):
    def merge():
        return loads.merge_hourly_url_counts(
            spark, f"{tmp_path}/loads", f"{tmp_path}/table"
        )

    assert_rows(merge(), [])
    write_load(tmp_path, 1, ("/a", 5), ("/a", HOUR_MS))
    merge()
    write_load(tmp_path, 2, ("/a", 6), ("/a", 7), (None, HOUR_MS), ("/a", None))
    for _ in range(2):
        assert_rows(
            merge(), [("/a", 0, 3, 2, 2 * HOUR_MS), ("/a", HOUR_MS, 1, 1, HOUR_MS)]
        )
    versions = sorted(Path(tmp_path, "table").glob("v*"))
    assert [len(list(version.glob("part=*"))) for version in versions] == [2, 1]


def test_small_loads_do_not_rewrite_unchanged_users(spark, tmp_path):
    def merge():
        return loads.merge_user_counts(spark, f"{tmp_path}/loads", f"{tmp_path}/table")

    Path(tmp_path, "loads", "hour-0").mkdir(parents=True)
    initial_rows = [(-i, f"user-{i}", "/a", 0, 0) for i in range(20_000)]
    write_table(
        f"{tmp_path}/loads/hour-0/clicks.parquet",
        "seq user_id url ts arrived_at",
        initial_rows,
    )
    merge()
    initial_files = count_rows_per_file(f"{tmp_path}/table")
    for hour in range(1, 13):
        write_load(tmp_path, hour, ("/a", 5))
    for _ in range(2):
        assert_rows(
            merge().where("user_id IN ('ana', 'user-7')"),
            [("ana", 12, 1_200), ("user-7", 1, -7)],
        )
    new_row_counts = [
        n
        for path, n in count_rows_per_file(f"{tmp_path}/table").items()
        if path not in initial_files
    ]
    assert 1 < sum(new_row_counts) < 8


def test_leading_byte_order_mark_is_preserved_on_every_line(spark, tmp_path):
    lines = ["\ufeffa", "\ufeffa", "\ufeffa b"]
    write_table(tmp_path / "text_lines.parquet", "line", [(line,) for line in lines])
    write_table(
        tmp_path / "click_lines.parquet", "seq line", list(enumerate([*lines, ""]))
    )
    assert_rows(
        words.word_count_files(spark, str(tmp_path)), [("\ufeffa", 3), ("b", 1)]
    )
    assert_rows(
        words.stream_word_totals(spark, str(tmp_path)),
        [("b", 1), *(("\ufeffa", n) for n in (1, 2, 3))],
    )
    assert_rows(
        delivery.click_lines_to_topic(spark, str(tmp_path)).select("payload"),
        zip([*lines, ""]),
    )


def test_merge_resumes_after_mid_load_interruption(spark, tmp_path, monkeypatch):
    def merge():
        return loads.merge_resent_clicks(
            spark, f"{tmp_path}/loads", f"{tmp_path}/table", f"{tmp_path}/aside"
        )

    def fail_on_second_version(staging, target, commit=OwnedFolder.commit_as):
        if target.path.endswith("v00000001"):
            raise InterruptedError
        return commit(staging, target)

    write_load(tmp_path, 1, (None, 5), ("", 5))
    write_load(tmp_path, 2, (None, 5), ("/a", None))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnedFolder, "commit_as", fail_on_second_version)
        merge()
    assert_rows(merge(), [(100, "ana", None, 5, 2), (101, "ana", "", 5, 1)])
    assert_rows(read_table(spark, f"{tmp_path}/aside").select("seq"), [(201,)])


def test_rerun_overwrites_side_output_tables(spark, odd_tables, tmp_path):
    sources = APP_PAYMENTS.path_in(odd_tables), PROVIDER_PAYMENTS.path_in(odd_tables)
    output_paths = [f"{tmp_path}/{name}" for name in ("books", "unmatched", "aside")]
    for tolerance in (0, 5_000):
        payments.reconcile_payments(spark, *sources, *output_paths, tolerance)
    reconciled_df, unmatched_df, excluded_df = (
        VersionedTable(spark, path).read() for path in output_paths
    )
    assert_rows(unmatched_df, to_tuples(reconciled_df.where("gap_ms IS NULL")))
    reconciled_count = reconciled_df.selectExpr(
        "count(app_seq) + count(provider_seq)"
    ).first()[0]
    assert reconciled_count + excluded_df.count() == sum(
        spark.read.parquet(source).count() for source in sources
    )


def test_dropped_clicks_retain_all_columns_for_replay(spark, tmp_path):
    clicks = LandingFolder(spark, PAGE_VIEWS, tmp_path / "clicks")
    clicks.land(("ana", "/a", 15_000, 1), ("ben", "/b", 9_999, 2))
    traffic.split_late_clicks(
        spark, clicks.path, f"{tmp_path}/all", f"{tmp_path}/dropped"
    )
    dropped_df = VersionedTable(spark, f"{tmp_path}/dropped").read()
    assert_rows(dropped_df, [(2, "ben", "/b", 9_999, 2, 10_000, "dropped")])
