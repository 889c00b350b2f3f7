"""Data quality jobs that split the input into clean and quarantined rows and write both.

The input is validated once and written in a single pass, partitioned by status, so every row
ends up in exactly one partition.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, size, when

from fleetgauge.operators import quality
from fleetgauge.operators.repair import (
    with_default_repair_columns,
    needs_repair,
    repair_records,
)
from fleetgauge.schema import RECORD_FIELDS
from fleetgauge.session import overridden
from fleetgauge.sources import files


class ValidationResult(NamedTuple):
    """Validated rows, read back from the ``status=clean`` and ``status=quarantine`` partitions."""

    clean: DataFrame
    quarantine: DataFrame


def quarantine_lines(lines: DataFrame, path: str) -> ValidationResult:
    """Write valid lines as typed records and quarantine invalid ones verbatim with a ``reason``."""
    is_invalid = isnotnull("reason")
    validated_df = quality.check_lines(lines).withColumn(
        "line", when(is_invalid, col("line"))
    )
    valid_df, invalid_df = _write_by_status(validated_df, is_invalid, path)
    return ValidationResult(
        valid_df.drop("line", "field_count", "reason"), invalid_df.drop(*RECORD_FIELDS)
    )


def quarantine_records(records: DataFrame, path: str) -> ValidationResult:
    """Write valid records as is; quarantine each invalid one once with all its ``broken_rules``."""
    valid_df, invalid_df = _write_by_status(
        quality.check_records(records), size("broken_rules") > 0, path
    )
    return ValidationResult(valid_df.drop("broken_rules"), invalid_df)


def write_deduplicated(records: DataFrame, path: str) -> DataFrame:
    """Deduplicate re-sent records, write the result and read it back."""
    deduplicated_df = quality.deduplicate(records)
    deduplicated_df.write.parquet(path)
    return records.sparkSession.read.schema(deduplicated_df.schema).parquet(path)


def write_repaired(records: DataFrame, path: str) -> DataFrame:
    """Write all records with the columns added by `repair_records` and read the table back.

    The input is scanned once into a staging directory next to ``path``. Records that need no repair
    are final at that point. The rest are repaired and appended, then the table moves to ``path``.
    """
    spark = records.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_dir = f"{path.rstrip('/')}.draft-{uuid.uuid4().hex}"
    clean_dir = f"{staging_dir}/status=clean"
    try:
        clean_df, to_repair_df = _write_by_status(
            with_default_repair_columns(records), needs_repair(), staging_dir
        )
        repair_records(to_repair_df.select(*records.columns), clean_df).write.mode(
            "append"
        ).parquet(clean_dir)
        files.rename(spark, clean_dir, path)
    finally:
        files.delete(spark, staging_dir)
    return spark.read.schema(clean_df.schema).parquet(path)


def _write_by_status(df: DataFrame, is_invalid: Column, path: str) -> ValidationResult:
    tagged_df = df.withColumn(
        "status", when(is_invalid, "quarantine").otherwise("clean")
    )
    # Allow one concurrent writer per status, plus a spare, so Spark can skip the per-task sort.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(
            len(ValidationResult._fields) + 1
        )
    }
    with overridden(df.sparkSession, writer_conf):
        tagged_df.write.partitionBy("status").parquet(path)
    written_df = df.sparkSession.read.schema(tagged_df.schema).parquet(path)
    return ValidationResult(
        *(
            written_df.filter(col("status") == status).drop("status")
            for status in ValidationResult._fields
        )
    )
