"""Tests for the driver summary, the speed series and the jobs that publish them."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetgauge.jobs import dashboard
from fleetgauge.operators.speed import daily_speed, series_json, speed_series
from fleetgauge.operators.summary import driver_summary
from fleetgauge.sources.versions import get_published_path
from tests.building import make_records_df, report, rows, sorted_rows

TINY_SUMMARY = [
    ("Bob", 42.5, 0, 0, 1, 7, 0, None, 1, 1, 0),
    ("ann", 91.3, 1, 1, 0, None, 1, 12, 1, 0, 1),
    ("cy", None, 0, 0, 0, None, 0, None, 0, 0, 0),
]


def read_published_lines(spark, path) -> list[str]:
    published_dir = Path(get_published_path(spark, str(path)))
    return [
        line
        for file in published_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_summary(tiny):
    assert sorted_rows(driver_summary(tiny)) == TINY_SUMMARY


def test_series_include_null_for_day_without_speeds(tiny):
    assert sorted_rows(series_json(speed_series(tiny))) == [
        ("Bob", 2, '["2024-01-01","2024-01-02"]', "[40.0,45.0]"),
        ("ann", 2, '["2024-01-01","2024-01-02"]', "[101.7,60.0]"),
        ("cy", 1, '["2024-01-02"]', "[null]"),
    ]


def test_daily_speeds_can_be_ordered(tiny):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    expected = [
        ("Bob", day1),
        ("Bob", day2),
        ("ann", day1),
        ("ann", day2),
        ("cy", day2),
    ]
    assert rows(daily_speed(tiny, ordered=True), "driver_id", "day") == expected


def test_averages_round_half_away_from_zero_without_negative_zero(spark):
    speeds_by_day = [[-1, 0, 0, 0], [-1] + [0] * 99, [23] + [0] * 19]
    reports = [
        report(86_400 * day, speed=speed)
        for day, speeds in enumerate(speeds_by_day)
        for speed in speeds
    ]
    charts = series_json(speed_series(make_records_df(spark, reports)))
    assert rows(charts, "avg_speeds_json") == [("[-0.3,0.0,1.2]",)]


def test_report_has_header_and_is_overwritten_on_rerun(spark, tiny, tmp_path):
    dashboard.write_report(driver_summary(tiny), str(tmp_path))
    assert sorted_rows(dashboard.read_report(spark, str(tmp_path))) == TINY_SUMMARY
    dashboard.write_report(
        driver_summary(tiny.filter("driver_id = 'Bob'")), str(tmp_path)
    )
    assert [
        ";".join(row) for row in csv.reader(read_published_lines(spark, tmp_path))
    ] == [
        "Driver ID;AVG Speed;Rapidly Speedup;Rapidly Slowdown;Neutral Slide;Total Neutral Slide;"
        "Overspeed;Total Overspeed;Fatigue Driving;Throttle Stop;Oil Leak",
        "Bob;42.5;0;0;1;7;0;;1;1;0",
    ]


def test_series_are_one_json_line_per_driver(spark, tiny, tmp_path):
    dashboard.write_series(speed_series(tiny), str(tmp_path))
    series = [json.loads(line) for line in read_published_lines(spark, tmp_path)]
    assert len(series) == 3
    assert {"driver_id": "cy", "days": ["2024-01-02"], "avg_speeds": [None]} in series


def test_refresh_replaces_outputs_atomically(spark, tiny_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    empty_dir = tmp_path / "nothing"
    empty_dir.mkdir()
    expected_manifest = [
        ("records", 8, 3, 6),
        ("speed_series", 3, 3, 4),
        ("summary", 3, 3, 2),
    ]
    assert (
        sorted_rows(dashboard.refresh_dashboard(spark, tiny_dir, output_dir))
        == expected_manifest
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dashboard, "speed_series", lambda records: 1 / 0)
        dashboard.refresh_dashboard(spark, str(empty_dir), output_dir)
    assert sorted_rows(dashboard.manifest(spark, output_dir)) == expected_manifest

    empty_run_manifest = dashboard.refresh_dashboard(spark, str(empty_dir), output_dir)
    assert sorted_rows(empty_run_manifest) == [
        (name, 0, 0, 0) for name, *_ in expected_manifest
    ]


def test_refresh_with_missing_input_writes_nothing(spark, tmp_path):
    with pytest.raises(AnalysisException):
        dashboard.refresh_dashboard(
            spark, str(tmp_path / "missing"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_reruns_leave_one_report_at_a_fixed_path(spark, tiny, tmp_path):
    for record_id in range(4, 9):
        dashboard.write_report(
            driver_summary(tiny.filter(f"id = {record_id}")), str(tmp_path)
        )
    assert [folder.name for folder in tmp_path.iterdir()] == ["current"]
    assert rows(
        spark.read.csv(str(tmp_path / "current"), header=True), "Driver ID"
    ) == [("cy",)]


def test_output_from_another_run_is_backed_up_not_deleted(spark, tiny, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "earlier.csv").write_text("Driver ID\nold\n")
    dashboard.write_report(driver_summary(tiny), str(tmp_path))
    assert len(list(tmp_path.glob("_replaced-*/earlier.csv"))) == 1
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 3
    )
