"""Tests for the JSON export's output files."""

import gzip

from fleetgauge.jobs.extracts import export_records_json
from fleetgauge.sources import exports
from tests.building import make_records_df, report, sorted_rows


def test_compressed_json_export_splits_files_and_preserves_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "LINES_PER_COMPRESSED_FILE", 200)
    reports = [
        report(n, speed=n % 90, site_name='Écluse "4"\n货运') for n in range(500)
    ]
    records = make_records_df(spark, reports).coalesce(1)
    exported = sorted_rows(export_records_json(records, str(tmp_path / "packed")))
    assert exported == sorted_rows(
        export_records_json(records, str(tmp_path / "plain"), "none")
    )

    compressed = [file.read_bytes() for file in sorted(tmp_path.glob("packed/part-*"))]
    (uncompressed,) = [file.read_bytes() for file in tmp_path.glob("plain/part-*")]
    assert [gzip.decompress(part).count(b"\n") for part in compressed] == [
        200,
        200,
        100,
    ]
    assert b"".join(map(gzip.decompress, compressed)) == uncompressed
    assert sorted(uncompressed.decode().splitlines()) == sorted(
        line for _, line in exported
    )
    assert sum(map(len, compressed)) < len(uncompressed) / 10
