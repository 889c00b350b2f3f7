"""Read and write daily files: headerless CSV with one 19-field record per line.

Parsing is permissive. Blank lines are skipped, short lines are padded with nulls, extra fields are
dropped and a malformed number or timestamp makes only that field null. ``file_day`` is the date in
the file name, falling back to the date in the parent directory name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    translate,
    trim,
    when,
)

from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.workspace import store
from fleetgauge.schema import RECORD_FIELDS, is_text

# Non-string fields in the record schema.
TYPED_FIELDS = tuple(name for name in RECORD_FIELDS if not is_text(name))

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS)
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}

# Spark fails the whole job on a line with more fields than this, even in permissive mode.
_MAX_FIELDS = 20_000
_RECORD_FIELDS_PATTERN = r'(?:(?:"(?:[^"]++|"")*+)?+[^,]*+,?){19}'

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PATH_DATE_PATTERN = r".*(\d{4}[-_]\d\d[-_]\d\d)[^/]*(/[^/]*)?$"


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the 19 fields of ``line`` as string columns."""
    line = col("line")
    # Spark closes an unterminated quote at the end of the line, unless it is the last character.
    ends_with_open_quote = line.endswith('"') & (regexp_count(line, lit('"')) % 2 == 1)
    repaired_line = when(ends_with_open_quote, concat(line, lit('"'))).otherwise(line)
    is_short = octet_length(line) < _MAX_FIELDS
    safe_line = when(is_short, repaired_line).otherwise(
        regexp_extract(repaired_line, _RECORD_FIELDS_PATTERN, 0)
    )
    fields = from_csv(safe_line, _TEXT_SCHEMA, _CSV_OPTIONS)
    parsed_lines = lines.filter(trim(line) != "").withColumn(
        "_fields", evaluate_once(fields)
    )
    return parsed_lines.select(*lines.columns, "_fields.*")


def cast_field(field: str) -> Column:
    """Cast one of the `TYPED_FIELDS` from string to its schema type, or null if malformed."""
    raw_value = col(field)
    if field == "event_time":
        return when(
            raw_value.rlike(_TIMESTAMP_PATTERN),
            concat(raw_value, lit("Z")).try_cast("timestamp"),
        )
    return when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast("int"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the typed record fields parsed from ``line``."""
    return split_lines(lines).withColumns(
        {field: cast_field(field) for field in TYPED_FIELDS}
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_day`` and ``line`` from all files under ``path``. Raise if it does not exist."""
    return _as_lines(spark.read.text(path, recursiveFileLookup=True))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` and parse them into the 19 record fields."""
    return parse_lines(read_lines(spark, path)).select(*RECORD_FIELDS)


def stream_records(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream ``file_day`` and the 19 record fields from files arriving under ``path``.

    ``max_batch_bytes`` splits a backlog into micro-batches, ordered by file modification time.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return parse_lines(_as_lines(reader.text(path))).drop("line")


def _as_lines(raw_lines: DataFrame) -> DataFrame:
    path_date = translate(
        regexp_extract("_metadata.file_path", _PATH_DATE_PATTERN, 1), "_", "-"
    )
    return raw_lines.select(
        path_date.try_cast("date").alias("file_day"), col("value").alias("line")
    )


def write_daily_files(lines: DataFrame, path: str) -> None:
    """Append archived lines to ``path``, partitioned by ``file_day`` with a part file per task."""
    lines.select("file_day", "line").write.mode("append").partitionBy("file_day").text(
        path
    )


def with_record_id(records: DataFrame) -> DataFrame:
    """Prepend a unique ``id`` column unless one already exists.

    Generated IDs depend on input partitioning, so write the result before reusing it.
    """
    if "id" in records.columns:
        return records
    return records.select(monotonically_increasing_id().alias("id"), "*")


def register_records(
    records: DataFrame, view_name: str = "records", cache: bool = False
) -> DataFrame:
    """Register the records as the temporary view ``view_name``, caching them if ``cache`` is set.

    An existing view with the same name is replaced and uncached.
    """
    records.sparkSession.catalog.dropTempView(view_name)
    if cache:
        records = records.cache()
    records.createOrReplaceTempView(view_name)
    return records


def load_records(
    spark: SparkSession, path: str, view_name: str = "records", cache: bool = False
) -> DataFrame:
    """Parse the daily files once, assign record IDs and register the view ``view_name``.

    The records are written to shared storage, so their IDs remain stable after executor loss.
    """
    records_with_ids = store(with_record_id(read_records(spark, path)), "records")
    return register_records(records_with_ids, view_name, cache)
