"""Tests for exports, cleaned tables and incrementally updated tables."""

import csv
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error

from fleetgauge.jobs import cleaning, extracts
from fleetgauge.jobs.incremental import StoredDailySpeeds, StoredSummary
from fleetgauge.queries import definitions
from fleetgauge.queries.quality import (
    MALFORMED_LINE_QUARANTINE_SQL,
    RECORD_VALIDATION_SQL,
)
from fleetgauge.sources import keyed_table
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.tables import driving_records, record_lines
from fleetgauge.sources.versions import VersionedFolder
from tests.building import make_records_df, report, rows, sorted_rows
from tests.comparing import assert_same_table, run_sql

SECONDS_PER_DAY = 86_400


def test_export_preserves_row_order_across_part_files(spark, awkward_dir, tmp_path):
    records_df = driving_records(spark, awkward_dir)
    extracts.export_search(
        records_df, str(tmp_path / "out"), "", "direction", descending=True
    )
    files = sorted((tmp_path / "out").glob("part-*"))
    row_numbers = []
    for file in files:
        with file.open(newline="") as csv_file:
            row_numbers += [int(row["row_num"]) for row in csv.DictReader(csv_file)]
    assert len(files) > 1
    assert row_numbers == list(range(1, records_df.count() + 1))


def test_non_quarantined_lines_are_parsed_into_typed_records(
    spark, awkward_dir, tmp_path
):
    clean_df, _ = cleaning.quarantine_lines(
        record_lines(spark, awkward_dir), str(tmp_path / "out")
    )
    expected_sql = f"""
        SELECT line_id, file_day, {definitions.RECORD_FIELD_LIST} FROM {definitions.PARSED_LINES}
        ANTI JOIN ({MALFORMED_LINE_QUARANTINE_SQL}) USING (line_id)"""
    assert_same_table(clean_df, run_sql(expected_sql, awkward_dir))


def test_every_record_is_either_clean_or_quarantined_once(spark, awkward_dir, tmp_path):
    records_df = driving_records(spark, awkward_dir)
    clean_df, quarantine_df = cleaning.quarantine_records(
        records_df, str(tmp_path / "out")
    )
    for actual_df, join_type in (
        (clean_df, "ANTI"),
        (quarantine_df.drop("broken_rules"), "SEMI"),
    ):
        expected_sql = f"FROM driving_records {join_type} JOIN ({RECORD_VALIDATION_SQL}) USING (id)"
        assert_same_table(actual_df, run_sql(expected_sql, awkward_dir))


def test_upserts_are_null_safe_and_idempotent(spark, tmp_path):
    def make_updates_df(*pairs):
        return spark.createDataFrame(list(pairs), "name string, n int")

    table = KeyedTable(spark, str(tmp_path), ["name"])
    assert table.upsert(make_updates_df((None, 1), ("a", 1)), "feed", 0)
    assert table.upsert(make_updates_df((None, 2), ("b", 2)), "feed", 1)
    assert not table.upsert(make_updates_df(("a", 9)), "feed", 1)
    assert table.upsert(make_updates_df(), "feed", 2)
    assert sorted_rows(table.read()) == [(None, 2), ("a", 1), ("b", 2)]
    assert sorted_rows(table.read(version=1)) == [(None, 1), ("a", 1)]


def test_upsert_compacts_day_partition_when_patch_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), ["day", "name"], day=col("day"))
    day, expected, folder_counts = date(2024, 3, 9), {}, []
    batches = [
        [(day, "a"), (day, "b")],
        [(day, "a"), (None, "a")],
        [(day, None), (None, "a")],
    ]
    for batch_id, keys in enumerate([*batches, [(day, None)], [(day, "b")]]):
        updates = [(*key, batch_id) for key in keys]
        table.upsert(
            spark.createDataFrame(updates, "day date, name string, n int"),
            "feed",
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert Counter(rows(table.read())) == Counter(
            (*key, n) for key, n in expected.items()
        )
        folder_counts.append(len(table.folders_in_use()))
    assert folder_counts == [1, 3, 5, 3, 4]


def test_versioned_folder_finds_latest_version_and_rejects_duplicate_commit(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(1, 12):
        assert folder.version() == version - 1
        folder.commit(version, {"n": version})
    with pytest.raises(FileExistsError):
        folder.commit(11, {})
    assert folder.note(11) == {"n": 11}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    summary = StoredSummary(spark, str(tmp_path))
    summary.merge(
        make_records_df(spark, [report(speed=10), report(speed=10), report(speed=11)]),
        "first",
    )
    second_batch_df = make_records_df(spark, [report(speed=50, overspeed_secs=7)])
    with pytest.raises(Exception, match="power cut"):
        summary.merge(
            second_batch_df.withColumn("speed", raise_error("power cut").cast("int")),
            "second",
        )
    assert rows(summary.read(), "records", "avg_speed", "overspeed_total_secs") == [
        (3, 10.3, None)
    ]

    reopened_summary = StoredSummary(spark, str(tmp_path))
    assert reopened_summary.merge(second_batch_df, "second")
    assert not reopened_summary.merge(second_batch_df, "first")
    assert rows(summary.read(), "records", "avg_speed", "overspeed_total_secs") == [
        (4, 20.3, 7)
    ]


def test_late_records_rewrite_only_affected_day_partitions(spark, tmp_path):
    daily_speeds = StoredDailySpeeds(spark, str(tmp_path))
    initial_reports = [
        report(0, speed=10),
        report(SECONDS_PER_DAY, speed=20),
        report(SECONDS_PER_DAY, driver_id=None, speed=5),
    ]
    daily_speeds.merge(make_records_df(spark, initial_reports), "earlier")
    assert set(rows(daily_speeds.latest_changes(), "change")) == {("inserted",)}
    initial_folders = daily_speeds.table.folders_in_use()

    new_batch_df = make_records_df(
        spark,
        [
            report(SECONDS_PER_DAY, speed=40),
            report(2 * SECONDS_PER_DAY),
            report(None, speed=1),
        ],
    )
    assert daily_speeds.merge(new_batch_df, "newest")
    assert not daily_speeds.merge(new_batch_df, "newest")
    assert sorted_rows(daily_speeds.latest_changes()) == [
        (None, date(2024, 3, 10), 1, 5.0, 5.0, "untouched"),
        ("ann", date(2024, 3, 9), 1, 10.0, 10.0, "untouched"),
        ("ann", date(2024, 3, 10), 2, 30.0, 20.0, "updated"),
        ("ann", date(2024, 3, 11), 1, None, None, "inserted"),
    ]
    (unchanged_folder,) = set(initial_folders) & set(
        daily_speeds.table.folders_in_use()
    )
    assert unchanged_folder.endswith("2024-03-09")
