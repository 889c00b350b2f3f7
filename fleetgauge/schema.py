"""Telemetry record schema and the column groups used by the analyses."""

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 19 record fields, in daily file column order. Coordinates and flags remain strings
# because the record browser searches and sorts on their raw values.
RECORD_SCHEMA = StructType(
    [
        StructField("driver_id", StringType()),
        StructField("plate", StringType()),
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
        StructField("speed", IntegerType()),
        StructField("direction", StringType()),
        StructField("site_name", StringType()),
        StructField("event_time", TimestampType()),
        StructField("rapid_speedup", StringType()),
        StructField("rapid_slowdown", StringType()),
        StructField("neutral_slide", StringType()),
        StructField("neutral_slide_end", StringType()),
        StructField("neutral_slide_secs", IntegerType()),
        StructField("overspeed", StringType()),
        StructField("overspeed_end", StringType()),
        StructField("overspeed_secs", IntegerType()),
        StructField("fatigue", StringType()),
        StructField("throttle_stop", StringType()),
        StructField("oil_leak", StringType()),
    ]
)

RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())

# Timestamp format for daily files, exports and searches. Timestamps are always UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Behaviour flag columns. Any non-null value counts as set.
BEHAVIOURS = (
    "rapid_speedup",
    "rapid_slowdown",
    "neutral_slide",
    "overspeed",
    "fatigue",
    "throttle_stop",
    "oil_leak",
)

# Behaviours that also have an end flag (NAME_end) and a duration (NAME_secs).
DURATION_BEHAVIOURS = ("neutral_slide", "overspeed")

# Behaviours that endanger other road users.
DANGEROUS_BEHAVIOURS = ("overspeed", "rapid_speedup", "rapid_slowdown")

# Columns that the record browser searches, displays and sorts by.
SEARCH_COLUMNS = (
    "driver_id",
    "plate",
    "latitude",
    "longitude",
    "speed",
    "site_name",
    "event_time",
)
BROWSE_COLUMNS = ("id", *(name for name in RECORD_FIELDS if name != "direction"))
SORT_COLUMNS = ("id", *RECORD_FIELDS)

# Composite key of a track: one driver in one vehicle.
TRACK_KEYS = ("driver_id", "plate")

# Column headers for the driver summary report.
SUMMARY_LABELS = {
    "driver_id": "Driver ID",
    "avg_speed": "AVG Speed",
    "rapid_speedup_count": "Rapidly Speedup",
    "rapid_slowdown_count": "Rapidly Slowdown",
    "neutral_slide_count": "Neutral Slide",
    "neutral_slide_total_secs": "Total Neutral Slide",
    "overspeed_count": "Overspeed",
    "overspeed_total_secs": "Total Overspeed",
    "fatigue_count": "Fatigue Driving",
    "throttle_stop_count": "Throttle Stop",
    "oil_leak_count": "Oil Leak",
}


def is_text(column: str) -> bool:
    """Return whether ``column`` is a string field in the record schema."""
    return column in RECORD_FIELDS and RECORD_SCHEMA[column].dataType == StringType()
