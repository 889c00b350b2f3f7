"""Lossless CSV and JSON exports for users and downstream tools."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import format_utc
from fleetgauge.schema import TIME_FORMAT

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}

# Compressed files are not splittable: each is read by a single task, regardless of size.
LINES_PER_COMPRESSED_FILE = 500_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def to_json(column: Column | str) -> Column:
    """Serialize a struct or array to compact JSON, preserving nulls and using UTC timestamps."""
    return F.to_json(column, JSON_OPTIONS)


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write one UTF-8 JSON object per row, preserving null fields."""
    writer = df.select(to_json(struct("*"))).write
    if compression != "none":
        writer = writer.option("maxRecordsPerFile", LINES_PER_COMPRESSED_FILE)
    writer.text(path, compression=compression)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files written by `write_json_lines`."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and doubled quotes. Nulls are empty fields; empty strings are ``""``."""
    formatted_timestamps = {
        name: format_utc(name, exact=True)
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    df.withColumns(formatted_timestamps).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`, validating the header against ``schema``."""
    # Spark also reads "" as null unless nullValue is set to a different string.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
