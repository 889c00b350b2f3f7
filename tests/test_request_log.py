"""Tests for shallow and deep pagination over large search results."""

from itertools import product

import pytest
from pyspark import TaskContext

from fleetgauge.operators import request_log
from fleetgauge.queries import browsing
from fleetgauge.sources.tables import browse_requests, driving_records
from tests.building import with_load_metadata, report, sorted_rows, write_tables
from tests.comparing import assert_same_table, run_sql


def test_shallow_pages_prune_rows_before_sort_and_match_sql(
    spark, tmp_path, monkeypatch
):
    reports = [
        report(
            n % 977, speed=n % 7 or None, site_name=None if n % 900 else f"depot {n}"
        )
        for n in range(10_000)
    ]
    searches = product(
        ["", "depot"], ["speed", "site_name", "event_time", "plate"], ["asc", "desc"]
    )
    requests = [
        dict(
            request_id=n,
            start=5,
            length=20,
            term=term,
            order_by=column,
            order_dir=direction,
        )
        for n, (term, column, direction) in enumerate(searches)
    ]
    data_dir = write_tables(
        tmp_path, driving_records=with_load_metadata(reports), browse_requests=requests
    )
    original_fn = request_log._early_rows
    input_counts = []

    def row_count_spy(entries, depth):
        input_counts.append(entries.count())
        return original_fn(entries, depth)

    monkeypatch.setattr(request_log, "FEW_MATCHES", 1000)
    monkeypatch.setattr(request_log, "_early_rows", row_count_spy)
    result = browsing.browse_request_batch(spark, data_dir)
    assert_same_table(result, run_sql(browsing.BROWSE_REQUEST_BATCH_SQL, data_dir))
    assert 0 < sum(input_counts) < 8 * len(reports) / 5


@pytest.fixture(scope="module")
def paged_dir(tmp_path_factory):
    """Write records with many ties and nulls, plus page requests.

    The requests cover first pages, deep pages, partial last pages and out-of-range offsets.
    """
    reports = [
        report(
            n % 977, speed=n % 7 or None, site_name=f"depot {n % 50}" if n % 3 else None
        )
        for n in range(20_000)
    ]
    pages = [
        ("", "speed", 0),
        ("", "speed", 12_000),
        (None, "site_name", 19_990),
        ("", "plate", 2**40),
        ("DEPOT", "event_time", 9000),
        ("depot _7", "site_name", 980),
        ("depot _7", "site_name", 990),
        ("nowhere", "id", 0),
    ]
    requests = [
        dict(
            request_id=n,
            start=start,
            length=20,
            term=term,
            order_by=column,
            order_dir=direction,
        )
        for n, ((term, column, start), direction) in enumerate(
            product(pages, ["asc", "desc"])
        )
    ]
    data_dir = tmp_path_factory.mktemp("paged")
    return write_tables(
        data_dir, driving_records=with_load_metadata(reports), browse_requests=requests
    )


def assert_pages_match_sql(spark, data_dir, records):
    result = request_log.get_request_pages(browse_requests(spark, data_dir), records)
    assert_same_table(result, run_sql(browsing.BROWSE_REQUEST_BATCH_SQL, data_dir))


@pytest.mark.parametrize("few", [1000, 100_000])
def test_batch_of_shallow_and_deep_pages_scans_input_twice(
    spark, paged_dir, monkeypatch, few
):
    records = driving_records(spark, paged_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(request_log, "FEW_MATCHES", few)
    assert_pages_match_sql(
        spark, paged_dir, records.mapInArrow(count_rows, records.schema)
    )
    assert rows_read.value == 2 * records.count()


@pytest.mark.parametrize("drawn", ["speed IS NULL", "speed = 6", "id < 0"])
def test_biased_sample_does_not_change_pages(spark, paged_dir, monkeypatch, drawn):
    records = driving_records(spark, paged_dir)
    sample = request_log._Sample(records.filter(drawn), 0.1)
    monkeypatch.setattr(request_log, "_sample_of", lambda _: sample)
    assert_pages_match_sql(spark, paged_dir, records)


def test_task_retries_do_not_double_count(spark, paged_dir, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError

    monkeypatch.setattr(request_log, "FEW_MATCHES", 1000)
    records = driving_records(spark, paged_dir)
    assert_pages_match_sql(
        spark, paged_dir, records.mapInArrow(fail_first_attempt, records.schema)
    )


def test_pagination_handles_duplicate_and_null_ids(spark, tmp_path, monkeypatch):
    ids = [None] * 3 + [n // 2 for n in range(16_000)]
    pages = [(0, "asc"), (0, "desc"), (10_000, "asc"), (10_000, "desc")]
    requests = [
        dict(request_id=n, start=start, length=5, order_by="speed", order_dir=direction)
        for n, (start, direction) in enumerate(pages)
    ]
    reports = with_load_metadata(report(id=n) for n in ids)
    data_dir = write_tables(tmp_path, driving_records=reports, browse_requests=requests)
    monkeypatch.setattr(request_log, "FEW_MATCHES", 1000)
    page_rows = sorted_rows(
        browsing.browse_request_batch(spark, data_dir), "request_id", "row_num", "id"
    )
    assert [n for _, _, n in page_rows] == ids[:5] * 2 + ids[10_000:10_005] + ids[
        10_003:10_008
    ]
