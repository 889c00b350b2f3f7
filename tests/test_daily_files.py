"""Tests for reading daily files: malformed input, record IDs, the temp view and file dates."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from fleetgauge.operators.quality import check_lines
from fleetgauge.queries import loading
from fleetgauge.schema import RECORD_SCHEMA
from fleetgauge.sources.daily_files import (
    load_records,
    read_lines,
    read_records,
    with_record_id,
)
from tests.building import time_at, sorted_rows, values
from tests.comparing import assert_same_table, run_sql

# Synthetic, intentionally malformed rows.
MALFORMED_CSV = """\
d1,P,1,2,fast,0,bad speed,2024-03-09 00:00:00
d2,P,1,2,12.5,0,decimal speed,2024-03-09 00:00:00
d3,P,1,2,10,0,bad time,yesterday

d4,P,1,2,10,0,too long,2024-03-09 00:00:00,,,,,,,,,,,1,extra
d5,P,1,2,10,0,quoted empty flag,2024-03-09 00:00:00,""
d6,P,1,2,10,0,space flag,2024-03-09 00:00:00, ,
d7,P
d8,P,1,2,+10,0,"cut, off
d9,P,1,2,10,0,"
"""


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    (tmp_path / "day").write_text(MALFORMED_CSV)
    columns = (
        "driver_id",
        "speed",
        "site_name",
        "event_time",
        "rapid_speedup",
        "oil_leak",
    )
    assert sorted_rows(read_records(spark, str(tmp_path)), *columns) == [
        ("d1", None, "bad speed", time_at(0), None, None),
        ("d2", None, "decimal speed", time_at(0), None, None),
        ("d3", 10, "bad time", None, None, None),
        ("d4", 10, "too long", time_at(0), None, "1"),
        ("d5", 10, "quoted empty flag", time_at(0), None, None),
        ("d6", 10, "space flag", time_at(0), " ", None),
        ("d7", None, None, None, None, None),
        ("d8", 10, "cut, off", None, None, None),
        ("d9", 10, None, None, None, None),
    ]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(0)

    def generate_field() -> str:
        return "".join(rng.choices('a ,"\\#é', k=rng.randint(1, 5)))

    expected = [
        (f"{n:04d}", generate_field(), generate_field(), generate_field())
        for n in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(expected)
    (tmp_path / "day").write_text(buffer.getvalue())
    records = read_records(spark, str(tmp_path))
    assert (
        sorted_rows(records, "driver_id", "plate", "latitude", "longitude") == expected
    )


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_records(spark, str(tmp_path / "missing"))


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert read_records(spark, str(tmp_path)).schema == RECORD_SCHEMA
    assert load_records(spark, str(tmp_path)).count() == 0


def test_file_day_is_parsed_from_filename_with_parent_directory_fallback(
    spark, tmp_path
):
    for name in (
        "a_2024_01_02_08",
        "2024-01-03/b",
        "2024-01-03/c-2024-01-04",
        "2024-01-05/x/d",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text((tmp_path / name).name[0])
    assert sorted_rows(read_lines(spark, str(tmp_path)), "line", "file_day") == [
        ("a", date(2024, 1, 2)),
        ("b", date(2024, 1, 3)),
        ("c", date(2024, 1, 4)),
        ("d", None),
    ]


def test_loaded_records_have_stable_ids_and_do_not_reread_source_files(spark, tmp_path):
    (tmp_path / "day").write_text(MALFORMED_CSV)
    records = load_records(spark, str(tmp_path), "loaded", cache=True)
    before = sorted_rows(records, "id", "driver_id")
    assert spark.catalog.isCached("loaded")
    records.unpersist()
    (tmp_path / "day").write_text("someone else\n")
    assert sorted_rows(spark.sql("SELECT id, driver_id FROM loaded")) == before


def test_with_record_id_preserves_existing_ids(tiny):
    assert sorted(values(with_record_id(tiny), "id")) == list(range(1, 9))


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
@pytest.mark.parametrize("query", [loading.load_daily_files, loading.record_id])
def test_each_line_becomes_one_record_with_unique_id(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    records = query(spark, data_dir).toArrow()
    assert len(records["id"].drop_null().unique()) == records.num_rows
    assert_same_table(
        records.drop_columns("id"), run_sql(loading.CSV_SCAN_SQL, data_dir)
    )


def test_malformed_line_reports_first_failed_check(spark):
    # Synthetic, intentionally malformed lines.
    expected = [
        ('"a"x,b,1,2,3,4,,', None, "bad_quoting"),
        ('a"b,b,1,2,3,4,,', None, "bad_quoting"),
        ('a, "b",1,2,3,4,,', None, "bad_quoting"),
        ('a,"b,c",1,2,fast', 5, "too_few_fields"),
        ('a,b,1,2,"",4,"x,""y""",""', 8, None),
        ("a,b,1,2,3,4,,,,,,,x", 13, "bad_duration"),
        ("a,b,1,2,3,4,,never,,,,,x", 13, "bad_time"),
        ("a,b,1,2,fast" + "," * 15, 20, "too_many_fields"),
        ("a,b,1,2,fast,4,,never", 8, "bad_speed"),
        ("a,b,1,2,٤٢,4,,", 8, "bad_speed"),
    ]
    lines = spark.createDataFrame([row[:1] for row in expected], "line string")
    assert sorted_rows(check_lines(lines), "line", "field_count", "reason") == expected


def test_reload_unpersists_previously_cached_records(spark, tiny_dir):
    loads = [load_records(spark, tiny_dir, "reloaded", cache=True) for _ in range(3)]
    assert [records.storageLevel.useMemory for records in loads] == [False, False, True]
    spark.catalog.dropTempView("reloaded")
