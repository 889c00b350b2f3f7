"""Tests for the record browser, using the eight hand-checked records and the fleet dataset."""

import json

import pytest

from fleetgauge.functions.search import matches_with_prefilter, searchable_text
from fleetgauge.jobs import extracts
from fleetgauge.operators import browse
from fleetgauge.operators.request_log import get_request_pages
from fleetgauge.schema import BROWSE_COLUMNS
from fleetgauge.session import overridden
from fleetgauge.sources.tables import driving_records
from tests.building import (
    arrow_table,
    make_records_df,
    report,
    rows,
    sorted_rows,
    values,
)


@pytest.mark.parametrize(
    ("term", "ids"),
    [
        ("", [1, 2, 3, 4, 5, 6, 7, 8]),
        ("BOB", [4, 6, 7]),
        ("125", [2]),
        ("01-02 09", [6, 7]),
        ("ramp_5", [4, 5]),
        ('pier%"east"', [3]),
        ("777", []),
        ("ann%ab", []),
        ("ann\nab", []),
        ("o'neil", []),
        ("%\\", []),
        ("a.n%", []),
    ],
)
def test_search(tiny, term, ids):
    assert sorted(values(browse.search(tiny, term), "id")) == ids
    assert (
        sorted(
            values(tiny.filter(matches_with_prefilter(term, searchable_text())), "id")
        )
        == ids
    )


def test_literal_search_disables_wildcards(tiny):
    assert values(browse.search(tiny, "ramp_5", literal=True), "id") == [4]


def test_search_accepts_custom_columns(tiny):
    assert values(browse.search(tiny, "777", columns=["direction"]), "id") == [8]


def test_wildcard_search_is_case_insensitive_for_unicode(spark):
    records = make_records_df(
        spark, [report(site_name="Οδος Α"), report(site_name="İzmir Склад")]
    )
    assert values(browse.search(records, "ΟΔΟΣ_Α"), "id") == [1]
    assert values(browse.search(records, "İZ%СКЛАД"), "id") == [2]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    records = make_records_df(
        spark, [report(site_name="a" * 5000), report(site_name="a" * 5000 + "z")]
    )
    assert values(browse.search(records, "a%" * 30 + "z"), "id") == [2]


@pytest.mark.parametrize("shallow_rows", [0, 1000])
@pytest.mark.parametrize(
    ("order_by", "descending", "start", "length", "ids"),
    [
        ("speed", False, 0, 3, [7, 8, 4]),
        ("speed", True, 5, 10, [4, 7, 8]),
        ("latitude", False, 4, 2, [5, 4]),
        ("id", True, 1, 2, [7, 6]),
        ("speed", False, 8, 3, []),
        ("speed", False, 2, 0, []),
    ],
)
def test_pagination(
    tiny, monkeypatch, shallow_rows, order_by, descending, start, length, ids
):
    monkeypatch.setattr(browse, "SHALLOW_PAGE_ROWS", shallow_rows)
    page = browse.get_page(tiny, order_by, descending, start, length)
    assert rows(page, "row_num", "id") == list(enumerate(ids, start + 1))


def test_concatenated_pages_match_sorted_table(spark, fleet_dir):
    records = driving_records(spark, fleet_dir)
    bounds = [0, 700, 1400, 20_000, 10**12]
    pages = [
        browse.get_page(records, "overspeed", True, start, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    paged_rows = [row for page in pages for row in rows(page, "row_num", "id")]
    sorted_ids = values(
        browse.sort_records(records, "overspeed", descending=True), "id"
    )
    assert paged_rows == list(enumerate(sorted_ids, 1))


@pytest.mark.parametrize(
    "request_fields",
    [
        {"start": -1},
        {"length": -1},
        {"order_by": "file_day"},
        {"order_by": "speed) --"},
    ],
)
def test_invalid_requests_are_rejected(tiny, request_fields):
    with pytest.raises(ValueError):
        browse.browse(tiny, **request_fields)


def parse_response(response) -> dict:
    return json.loads("".join(values(response, "json")))


def test_large_response_is_one_json_document_across_part_files(
    spark, fleet_dir, tmp_path
):
    records = driving_records(spark, fleet_dir)
    output_dir = tmp_path / "response"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        extracts.export_response(
            records, str(output_dir), None, "speed", True, 5, 2**31 - 1
        )
    files = sorted(output_dir.glob("part-*"))
    data = json.loads("".join(file.read_text() for file in files))["data"]
    assert len(files) > 1 and len(data) > 10_000
    assert [row["id"] for row in data] == values(
        browse.sort_records(records, "speed", True), "id"
    )[5:]


def test_sorted_export_shuffles_once(tiny, capsys):
    numbered = browse.sort_with_row_number(tiny, "speed", True, size=8, partitions=3)
    numbered.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows(numbered, "row_num", "id") == list(
        enumerate([2, 3, 1, 5, 6, 4, 7, 8], 1)
    )


def test_many_shallow_pages_of_one_search_scan_records_twice(spark, fleet_dir):
    records = driving_records(spark, fleet_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    search_params = {
        "draw": 1,
        "length": 10,
        "term": "a",
        "order_by": "speed",
        "order_dir": "desc",
    }
    requests = [{"request_id": n, "start": 10 * n, **search_params} for n in range(96)]
    requests_df = spark.createDataFrame(arrow_table("browse_requests", requests))
    pages = get_request_pages(
        requests_df, records.mapInArrow(count_rows, records.schema)
    )
    expected = rows(
        browse.get_page(browse.search(records, "a"), "speed", True, 0, 960),
        "row_num",
        "id",
    )
    assert sorted_rows(pages, "row_num", "id") == expected
    assert rows_read.value == 2 * records.count()


def test_empty_page_includes_record_counts(tiny):
    null_fields = (None,) * (1 + len(BROWSE_COLUMNS))
    assert rows(browse.browse(tiny, "bob", start=3)) == [(8, 3, *null_fields)]
    assert list(
        parse_response(browse.browse_response(tiny, "nobody", draw=2)).values()
    ) == [2, 8, 0, []]


def test_response_preserves_page_order_and_nulls(tiny):
    response = browse.browse_response(
        tiny, "ANN", "speed", True, start=2, length=5, draw=7
    )
    payload = parse_response(response)
    data = payload.pop("data")
    assert payload == {"draw": 7, "records_total": 8, "records_filtered": 4}
    assert [tuple(record) for record in data] == [BROWSE_COLUMNS] * 2
    assert [
        (record["id"], record["event_time"], record["oil_leak"]) for record in data
    ] == [
        (1, "2024-01-01 08:00:00", None),
        (5, "2024-01-02 00:00:00", "1"),
    ]
