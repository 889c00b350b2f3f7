"""End-to-end tests for the CLI commands."""

import json

import pyarrow.parquet as pq
import pytest

from fleetgauge.cli import main
from fleetgauge.jobs import dashboard
from fleetgauge.jobs.incremental import StoredSummary
from fleetgauge.sources.keyed_table import KeyedTable
from tests.building import arrow_table, time_at, report, sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def refreshed(spark, tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    main(["refresh", tiny_dir, output_dir])
    return output_dir


def test_export(spark, refreshed, tmp_path):
    main(
        [
            "export",
            refreshed,
            str(tmp_path / "out"),
            "--term",
            "ramp",
            "--order-by",
            "speed",
        ]
    )
    exported = spark.read.csv(str(tmp_path / "out"), header=True)
    assert sorted_rows(exported, "row_num", "site_name") == [
        ("1", "Ramp_5%"),
        ("2", "Ramp 50"),
    ]


def test_compare(spark, refreshed, tmp_path):
    live_reports = [
        report(0, driver_id="Bob", speed=speed, received_at=time_at(1))
        for speed in (45, 46)
    ]
    pq.write_to_dataset(arrow_table("live_reports", live_reports), tmp_path / "feed")
    main(["compare", refreshed, str(tmp_path / "feed"), str(tmp_path)])
    hourly_stats = KeyedTable(
        spark, str(tmp_path / "table"), ["driver_id", "hour_start"]
    ).read()
    assert sorted_rows(hourly_stats) == [("Bob", time_at(0), 2, 46, 45, 1)]


def test_browse(refreshed, capsys):
    main(["browse", refreshed, "--term", "bob", "--order-by", "speed", "--descending"])
    response = json.loads(capsys.readouterr().out)
    assert [record["speed"] for record in response["data"]] == [45, 40, None]


@pytest.mark.parametrize(
    ("command", "read"),
    [("report", dashboard.read_report), ("charts", dashboard.read_series)],
)
def test_single_output_commands(spark, tiny_dir, tmp_path, command, read):
    main([command, tiny_dir, str(tmp_path)])
    assert sorted_rows(read(spark, str(tmp_path)), "driver_id") == [
        ("Bob",),
        ("ann",),
        ("cy",),
    ]


def test_merge_is_idempotent(spark, tiny_dir, tmp_path, capsys):
    for day in ("01", "02", "02"):
        main(["merge", day, f"{tiny_dir}/records_2024_01_{day}", str(tmp_path)])
    assert capsys.readouterr().out.endswith("daily_speeds: already has 02\n")
    summary = StoredSummary(spark, str(tmp_path / "summary")).read()
    assert sorted_rows(summary, "records", "avg_speed") == [
        (1, None),
        (3, 42.5),
        (4, 91.3),
    ]


def test_watch(spark, tiny_dir, tmp_path):
    main(["watch", "speed-monitor", tiny_dir, str(tmp_path)])
    assert (
        KeyedTable(spark, str(tmp_path / "table"), ["driver_id", "day"]).read().count()
        == 5
    )


def test_query(spark, awkward_dir, tmp_path):
    main(["query", "field_profile", awkward_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 19


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["report", str(tmp_path / "missing"), str(tmp_path)])
    assert "does not exist" in capsys.readouterr().err
