"""Tests for writing the repaired records table."""

from itertools import product

import pytest

from fleetgauge.jobs import cleaning
from fleetgauge.operators import repair
from fleetgauge.plans import sieve, skew
from tests.building import make_records_df, report, sorted_rows

REPAIRED_COLUMNS = [
    "id",
    "repaired_driver_id",
    "lat",
    "lon",
    "driver_filled",
    "position_filled",
]

# (input report, expected repaired row) pairs. The data quality issues are synthetic.
COMPLETE_CASES = [
    (report(0, id=1, latitude="1", longitude="2"), (1, "ann", 1, 2, False, False)),
    (
        report(20, id=2, latitude="1.0625", longitude="2"),
        (2, "ann", 1.0625, 2, False, False),
    ),
]
INTERPOLATION_CASES = [
    (report(10, id=3, driver_id=None), (3, "ann", 1.03125, 2, True, True)),
    (
        report(10, id=3, latitude="", longitude="N/A"),
        (3, "ann", 1.03125, 2, False, True),
    ),
    (
        report(5, id=4, driver_id=None, latitude="3", longitude="4"),
        (4, "ann", 3, 4, True, False),
    ),
    (report(5, id=5, driver_id=""), (5, "", None, None, False, False)),
]
MISSING_KEY_CASES = [
    (report(10, id=6, plate=None, driver_id=None), (6, None, None, None, False, False)),
    (
        report(None, id=7, latitude="0", longitude="0"),
        (7, "ann", None, None, False, False),
    ),
]
NO_NEIGHBOR_CASES = [(report(10, id=8, plate=""), (8, "ann", None, None, False, False))]
ALL_CASES = COMPLETE_CASES + INTERPOLATION_CASES + MISSING_KEY_CASES + NO_NEIGHBOR_CASES


def test_input_is_scanned_once(spark, tmp_path):
    records = make_records_df(spark, [row for row, _ in ALL_CASES])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    repaired = cleaning.write_repaired(
        records.mapInArrow(count_rows, records.schema), f"{tmp_path}/out"
    )
    assert repaired.count() == rows_read.value == len(ALL_CASES)


@pytest.mark.parametrize(
    "cases", [[], COMPLETE_CASES, NO_NEIGHBOR_CASES, ALL_CASES, ALL_CASES * 3], ids=len
)
def test_writes_each_record_once_and_preserves_input_columns(
    spark, tmp_path, monkeypatch, cases
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 2)
    records = make_records_df(spark, [row for row, _ in cases])
    output_dir = tmp_path / "repaired"
    repaired = cleaning.write_repaired(records, f"{output_dir}/")
    assert sorted_rows(repaired, *REPAIRED_COLUMNS) == sorted(
        expected for _, expected in cases
    )
    assert sorted_rows(repaired, *records.columns) == sorted_rows(records)
    stored = spark.read.parquet(str(output_dir))
    assert sorted_rows(stored) == sorted_rows(repair.repair_records(records))
    assert list(tmp_path.iterdir()) == [output_dir]


def test_reports_far_from_missing_values_are_pruned_before_sort(
    spark, tmp_path, monkeypatch
):
    original_fn, input_counts = repair._offers, []

    def row_count_spy(df, *args):
        input_counts.append(df.count())
        return original_fn(df, *args)

    monkeypatch.setattr(repair, "_offers", row_count_spy)
    reports = [report(30 * n, latitude="1", longitude="2") for n in range(3000)]
    records = make_records_df(spark, [report(45_015), *reports])
    repaired = cleaning.write_repaired(records, f"{tmp_path}/out")
    assert sorted_rows(repaired.filter("position_filled"), "id", "lat", "lon") == [
        (1, 1, 2)
    ]
    assert 0 < sum(input_counts) < 300


@pytest.mark.parametrize("words", [0, 1, 64])
def test_interpolation_uses_neighbours_within_five_minutes_inclusive(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    coordinates = {"latitude": "1", "longitude": "2"}
    reports = []
    times = [-300.5, 0, 299.5, 300, 599.5, 21_600]
    for time, gap in product(times, [300, 300.25]):
        plate = f"{time} {gap}"
        reports += [
            report(time + offset, plate=plate, **coordinates) for offset in (-gap, gap)
        ]
        reports += [report(time, plate=plate)]
    repaired = cleaning.write_repaired(
        make_records_df(spark, reports), f"{tmp_path}/out"
    )
    filled_plates = sorted_rows(repaired.filter("position_filled"), "plate")
    assert filled_plates == sorted((f"{time} 300",) for time in times)


def test_failed_repair_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def raise_error(*_):
        raise RuntimeError

    monkeypatch.setattr(cleaning, "repair_records", raise_error)
    with pytest.raises(RuntimeError):
        cleaning.write_repaired(
            make_records_df(spark, [row for row, _ in ALL_CASES]), f"{tmp_path}/out"
        )
    assert not list(tmp_path.iterdir())


def test_existing_output_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(FileExistsError):
        cleaning.write_repaired(make_records_df(spark, [report()]), str(tmp_path))
    assert list(tmp_path.iterdir()) == [tmp_path / "kept"]
