"""Tests for detecting and deduplicating re-sent reports at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetgauge.operators import quality
from fleetgauge.plans import sieve, sizing
from tests.building import time_at, make_records_df, report, sorted_rows, values


@pytest.mark.parametrize("flood", [0, 5000])
def test_deduplicate_bounds_partition_sizes(spark, monkeypatch, flood):
    original_spread = sizing.spread
    partition_sizes = []

    def spread_spy(*args):
        repartitioned = original_spread(*args)
        partition_sizes.extend(
            values(repartitioned.groupBy(spark_partition_id()).count(), "count")
        )
        return repartitioned

    monkeypatch.setattr(sizing, "spread", spread_spy)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(sizing, "FLOOD_ROWS", 100)
    monkeypatch.setattr(sizing, "SAMPLE_SHARE", 0.5)
    records = make_records_df(
        spark, [report(n) for n in range(3000)] * 2 + [report(0)] * flood
    )
    deduplicated = sorted_rows(
        quality.deduplicate(records), "id", "event_time", "copies"
    )
    assert deduplicated == [
        (1, time_at(0), 2 + flood),
        *((n + 1, time_at(n), 2) for n in range(1, 3000)),
    ]
    assert sum(partition_sizes) == (5998 if flood else 6000)
    assert max(partition_sizes) < 600


def test_audit_does_not_aggregate_before_repartitioning(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    today = time_at(0).date()
    tomorrow = time_at(86_400).date()
    late_reports = [report(n, file_day=tomorrow) for n in range(900, 1400)]
    audit = quality.file_delivery_audit(
        make_records_df(spark, late_reports + [*map(report, range(1000))])
    )
    audit.explain()
    _, repartition_marker, child_plan = capsys.readouterr().out.partition(
        ", 15), REPARTITION_BY_NUM"
    )
    assert repartition_marker
    assert "Aggregate" not in child_plan
    assert sorted_rows(audit, "file_day", "records", "late", "resent") == [
        (today, 1000, 0, 0),
        (tomorrow, 500, 500, 100),
    ]


@pytest.mark.parametrize(("size", "tasks"), [(300, 150), (900, 200), (1700, 850)])
def test_partitions_grow_before_exceeding_shuffle_bypass_threshold(
    spark, monkeypatch, capsys, size, tasks
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    audit = quality.file_delivery_audit(
        make_records_df(spark, [report(n // 2) for n in range(size)])
    )
    audit.explain()
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted_rows(audit, "records", "resent") == [(size, size // 2)]


def test_audit_avoids_hash_aggregate_on_full_records(spark, capsys):
    # The two flagged reports differ, but their hashes collide because nulls are skipped.
    reports = [report(0, fatigue="1"), report(0, oil_leak="1"), report(None)] * 2
    audit = quality.file_delivery_audit(make_records_df(spark, reports))
    audit.explain()
    assert not re.search(
        r"HashAggregate\(keys=\[[^]]*latitude", capsys.readouterr().out
    )
    assert sorted_rows(audit, "records", "undated", "resent") == [(6, 2, 3)]


def test_audit_filters_out_most_unique_records_before_shuffle(spark, monkeypatch):
    original_spread = sizing.spread
    shuffled_counts = []

    def spread_spy(df, *args):
        shuffled_counts.append(df.count())
        return original_spread(df, *args)

    monkeypatch.setattr(sizing, "spread", spread_spy)
    reports = [report(n) for n in [*range(3000), *range(100)]]
    audit = quality.file_delivery_audit(make_records_df(spark, reports))
    assert sorted_rows(audit, "records", "resent") == [(3100, 100)]
    assert 200 <= sum(shuffled_counts) < 600


@pytest.mark.parametrize(("resent", "words"), [(0, 64), (300, 64), (300, 1)])
def test_deduplicate_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, resent, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    yesterday = time_at(-86_400).date()
    today = time_at(0).date()
    earlier_reports = [report(n, file_day=yesterday) for n in range(resent)]
    deduplicated = quality.deduplicate(
        make_records_df(spark, [*map(report, range(1000)), *earlier_reports])
    )
    assert sorted_rows(
        deduplicated, "id", "event_time", "first_file_day", "copies"
    ) == [
        *((n + 1, time_at(n), yesterday, 2) for n in range(resent)),
        *((n + 1, time_at(n), today, 1) for n in range(resent, 1000)),
    ]


@pytest.mark.parametrize(("flood", "scans"), [(0, 4), (1000, 5)])
def test_row_count_and_hot_key_detection_share_one_scan(
    spark, monkeypatch, flood, scans
):
    records = make_records_df(
        spark, [*map(report, range(500)), *[report(0)] * (1 + flood)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(sizing, "FLOOD_ROWS", 100)
    monkeypatch.setattr(sizing, "SAMPLE_SHARE", 0.5)
    deduplicated = quality.deduplicate(records.mapInArrow(count_rows, records.schema))
    assert sorted(values(deduplicated, "copies")) == [1] * 499 + [2 + flood]
    assert rows_read.value <= scans * records.count()


def test_null_records_and_duplicate_ids_are_deduplicated_by_field_values(spark):
    null_report = report(None, driver_id=None, plate=None)
    reports = [
        null_report,
        null_report,
        {**null_report, "plate": ""},
        *[report(0, id=7)] * 2,
        report(1, id=7),
    ]
    records = make_records_df(spark, reports)
    deduplicated = sorted_rows(
        quality.deduplicate(records), "id", "event_time", "copies"
    )
    assert deduplicated == [
        (1, None, 2),
        (3, None, 1),
        (7, time_at(0), 2),
        (7, time_at(1), 1),
    ]
    for empty_df in (records.limit(0), records.filter("id < 0")):
        assert quality.deduplicate(empty_df).isEmpty()
