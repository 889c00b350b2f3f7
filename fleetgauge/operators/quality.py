"""Data quality checks: malformed lines, rule violations, duplicates and their summary impact."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import utc_day, format_utc
from fleetgauge.functions.geo import has_valid_position
from fleetgauge.functions.measures import has_plausible_speed, max_speed, row_count
from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.sizing import Measure, aggregate_small_groups
from fleetgauge.schema import (
    BEHAVIOURS,
    DURATION_BEHAVIOURS,
    RECORD_FIELDS,
    TRACK_KEYS,
    is_text,
)
from fleetgauge.sources.daily_files import TYPED_FIELDS, split_lines, cast_field

# Trailing flags are optional, but all fields up to and including event_time are required.
MIN_FIELDS = RECORD_FIELDS.index("event_time") + 1

# Matches a fully quoted field. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'

_DURATION_COLUMNS = [f"{name}_secs" for name in DURATION_BEHAVIOURS]


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines and flag those that would not load correctly.

    Adds the record fields, ``field_count`` and ``reason``, which is null for a valid line.
    """

    def any_cast_fails(*fields: str) -> Column:
        cast_failures = (isnotnull(name) & isnull(cast_field(name)) for name in fields)
        return reduce(operator.or_, cast_failures)

    # Strip properly quoted fields, so any remaining comma is a delimiter and any quote is an error.
    stripped = when(
        col("line").contains('"'), regexp_replace("line", _QUOTED_FIELD, "")
    )
    stripped = stripped.otherwise(col("line"))
    comma_count = octet_length(stripped) - octet_length(replace(stripped, lit(",")))
    field_count_expr = when(~stripped.contains('"'), comma_count + 1)
    field_count = col("field_count")
    reason = (
        when(field_count.isNull(), "bad_quoting")
        .when(field_count < MIN_FIELDS, "too_few_fields")
        .when(field_count > len(RECORD_FIELDS), "too_many_fields")
        .when(any_cast_fails("speed"), "bad_speed")
        .when(any_cast_fails("event_time"), "bad_time")
        .when(any_cast_fails(*_DURATION_COLUMNS), "bad_duration")
    )
    return (
        split_lines(lines)
        .withColumn("field_count", evaluate_once(field_count_expr))
        .withColumn("reason", reason)
        .withColumns({field: cast_field(field) for field in TYPED_FIELDS})
    )


def check_records(records: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of failed validation rules (empty for a valid record)."""

    def is_blank(field: str) -> Column:
        return isnull(field) | (trim(field) == "")

    rules = {
        "no_driver": is_blank("driver_id"),
        "no_plate": is_blank("plate"),
        "no_time": isnull("event_time"),
        "future_time": utc_day() > col("file_day"),
        "bad_position": ~has_valid_position(),
        "bad_speed": ~has_plausible_speed(),
        "bad_direction": ~col("direction").rlike(r"\A([0-2]?[0-9]{1,2}|3[0-5][0-9])\z"),
        "bad_duration": least(*_DURATION_COLUMNS) < 0,
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return records.withColumn(
        "broken_rules", array_except(violations, array(lit(None)))
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Deduplicate on all 19 fields, keeping the lowest id, first file day and number of copies."""
    return aggregate_small_groups(
        records,
        RECORD_FIELDS,
        id=Measure(F.min("id"), col("id")),
        first_file_day=Measure(F.min("file_day"), col("file_day")),
        copies=Measure(count("*"), lit(1).cast("bigint")),
    ).select("id", *RECORD_FIELDS, "first_file_day", "copies")


def conflicting_reports(records: DataFrame) -> DataFrame:
    """Return each track and timestamp with conflicting reports, and the id that arrived last."""
    event_keys = [*TRACK_KEYS, "event_time"]
    # Encode (file_day, id) as one sortable number. A struct would force a sort-based aggregation.
    arrival = expr(f"unix_date(file_day) * {2**64}BD + id")
    return (
        records.dropna(subset=event_keys)
        .groupBy(*RECORD_FIELDS)
        .agg(
            row_count(),
            F.max(arrival).alias("arrival"),
            max_by("id", arrival).alias("id"),
        )
        .groupBy(*event_keys)
        .agg(
            F.sum("records").alias("records"),
            row_count("versions"),
            F.min("speed").alias("min_speed"),
            max_speed(),
            max_by("id", "arrival").alias("latest_id"),
        )
        .filter(col("versions") > 1)
    )


def file_delivery_audit(records: DataFrame) -> DataFrame:
    """Count the on-time, late, future-dated, undated and re-sent records in each daily file."""
    day, file_day = col("day"), col("file_day")

    def count_records_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0)).alias(name)

    delivered_counts = records.groupBy("file_day", utc_day().alias("day")).agg(
        row_count()
    )
    first_seen_counts = (
        deduplicate(records)
        .groupBy(col("first_file_day").alias("file_day"))
        .agg(row_count("originals"))
    )
    return (
        delivered_counts.unionByName(first_seen_counts, allowMissingColumns=True)
        .groupBy("file_day")
        .agg(
            F.sum("records").alias("records"),
            count_records_where(day == file_day, "same_day"),
            count_records_where(day < file_day, "late"),
            count_records_where(day > file_day, "future"),
            count_records_where(day.isNull(), "undated"),
            count_if(day < file_day).alias("days_restated"),
            (F.sum("records") - zeroifnull(F.sum("originals"))).alias("resent"),
        )
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each field as a string: null count, distinct count, top value and maximum length."""
    string_casts = {
        name: format_utc(name) if name == "event_time" else col(name).cast("string")
        for name in RECORD_FIELDS
        if not is_text(name)
    }
    value_counts = (
        records.withColumns(string_casts)
        .select(posexplode(array(*RECORD_FIELDS)).alias("place", "value"))
        .filter(isnotnull("value"))
        .groupBy("place", "value")
        .agg(row_count())
    )
    profiles = value_counts.groupBy("place").agg(
        F.sum("records").alias("filled"),
        row_count("distinct_count"),
        min_by("value", struct(-col("records"), "value")).alias("top_value"),
        F.max("records").alias("top_count"),
        F.max(length("value")).alias("max_length"),
    )
    fields = records.agg(row_count()).select(
        "records", posexplode(lit(list(RECORD_FIELDS))).alias("place", "field")
    )
    return (
        fields.join(profiles, "place", "left")
        .fillna(0, ["filled", "distinct_count", "top_count"])
        .select(
            "field",
            (col("records") - col("filled")).alias("null_count"),
            "distinct_count",
            "top_value",
            "top_count",
            "max_length",
        )
    )


def summary_distortion(records: DataFrame) -> DataFrame:
    """Compare the summary's totals with strictly validated totals, per driver and behaviour.

    The summary treats any non-null flag as set and sums every duration. Here ``confirmed`` counts
    only flags equal to ``1``, and ``ended_secs`` sums only durations whose end flag is ``1``.
    """

    def build_audit(name: str) -> Column:
        durations = [lit(None).cast("bigint")] * 3
        if name in DURATION_BEHAVIOURS:
            secs = col(f"{name}_secs")
            ended = col(f"{name}_end") == "1"
            durations = [
                F.sum(secs),
                F.sum(when(ended, secs)),
                count_if(ended & secs.isNull()),
            ]
        counts = [count(name), count_if(col(name) == "1")]
        return struct(lit(name), *counts, *durations).cast(
            "struct<behaviour: string, counted: bigint, confirmed: bigint,"
            " total_secs: bigint, ended_secs: bigint, ends_without_secs: bigint>"
        )

    audits = records.groupBy("driver_id").agg(
        array(*map(build_audit, BEHAVIOURS)).alias("audits")
    )
    return audits.select("driver_id", inline("audits"))
