"""Tests for writing clean and quarantined records."""

import time

from fleetgauge.jobs.cleaning import quarantine_records
from tests.building import position, make_records_df, report


def test_clean_and_quarantine_writes_start_before_input_is_exhausted(spark, tmp_path):
    output_dir = tmp_path / "checked"

    def yield_then_wait_for_outputs(batches):
        for batch in batches:
            yield from (
                batch.slice(start, 100) for start in range(0, batch.num_rows, 100)
            )
        deadline = time.monotonic() + 30
        while len({file.parent.name for file in output_dir.rglob("part-*")}) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its rows back.")
            time.sleep(0.1)

    reports = [
        report(n, speed=50 if n % 4 else 999, **position(n)) for n in range(8000)
    ]
    records = make_records_df(spark, reports).coalesce(1)
    outputs = quarantine_records(
        records.mapInArrow(yield_then_wait_for_outputs, records.schema), str(output_dir)
    )
    assert (outputs.clean.count(), outputs.quarantine.count()) == (6000, 2000)
