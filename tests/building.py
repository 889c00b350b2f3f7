"""Helpers for creating test tables from Python rows and collecting results as Python rows."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetgauge.plans.workspace import store
from fleetgauge.sources.tables import LIVE_SCHEMA, LOADED_SCHEMA

MIDNIGHT = datetime(2024, 3, 9, tzinfo=timezone.utc)
METRES_PER_DEGREE = 111_194.92664455873

SCHEMAS = {
    "driving_records": to_arrow_schema(LOADED_SCHEMA),
    "live_reports": to_arrow_schema(LIVE_SCHEMA),
    "record_lines": pa.schema(
        {"line_id": "int64", "file_day": "date32", "line": "string"}
    ),
    "browse_requests": pa.schema(
        {"request_id": "int64", "draw": "int32", "start": "int64", "length": "int32"}
        | dict.fromkeys(["term", "order_by", "order_dir"], "string")
    ),
}


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def report(seconds: float | None = 0, **fields) -> dict:
    """Build a report for driver ann and plate AB-1, with ``fields`` overriding the defaults."""
    event_time = None if seconds is None else time_at(seconds)
    return {"driver_id": "ann", "plate": "AB-1", "event_time": event_time, **fields}


def position(north_metres: float, east_metres: float = 0) -> dict:
    """Return the coordinates at the given offset from a reference point on the equator."""
    return {
        "latitude": f"{north_metres / METRES_PER_DEGREE:.10f}",
        "longitude": f"{10 + east_metres / METRES_PER_DEGREE:.10f}",
    }


def with_load_metadata(reports: Iterable[dict]) -> list[dict]:
    """Add a 1-based ``id`` and a ``file_day`` to each report, preserving existing values."""
    return [
        {"id": n, "file_day": MIDNIGHT.date(), **row}
        for n, row in enumerate(reports, 1)
    ]


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_records_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Create a materialized DataFrame of reports with load metadata."""
    return store(
        spark.createDataFrame(
            arrow_table("driving_records", with_load_metadata(reports))
        ),
        "input",
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = df.select(*columns or "*").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    return sorted(rows(df, *columns), key=lambda row: [(v is not None, v) for v in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]
