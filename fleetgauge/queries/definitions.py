"""DuckDB SQL fragments shared by the reference queries."""

from fleetgauge.schema import (
    BEHAVIOURS,
    BROWSE_COLUMNS,
    RECORD_FIELDS,
    SEARCH_COLUMNS,
    is_text,
)

RECORD_FIELD_LIST = ", ".join(RECORD_FIELDS)
BROWSE_COLUMN_LIST = ", ".join(BROWSE_COLUMNS)
DAY = "CAST(timezone('UTC', event_time) AS DATE)"
PLAUSIBLE_SPEED = "speed BETWEEN 0 AND 250"


def text(column: str) -> str:
    """Return SQL that formats a column as the string displayed in the record browser."""
    if column == "event_time":
        return "strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S')"
    return f"CAST({column} AS VARCHAR)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def floor_time(timestamp: str, interval_secs: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``interval_secs`` seconds."""
    return (
        f"to_timestamp(floor(epoch({timestamp}) / {interval_secs}) * {interval_secs})"
    )


def mean(total: str = "sum(speed)", count: str = "count(speed)") -> str:
    """Return SQL for a mean rounded to one decimal place.

    Uses integer arithmetic and rounds half away from zero.
    """
    tenths = (
        f"sign({total}) * ((20 * abs({total}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"CAST({tenths} AS DOUBLE) / 10"


def contains_term(column: str, term_expr: str) -> str:
    """Return a predicate that searches one column for the SQL expression ``term_expr``."""
    return f"lower({text(column)}) LIKE '%' || lower({term_expr}) || '%'"


def matches(term_expr: str) -> str:
    """Return a predicate that searches a record for the SQL expression ``term_expr``."""
    any_match = " OR ".join(
        contains_term(column, term_expr) for column in SEARCH_COLUMNS
    )
    return f"coalesce({term_expr} = '' OR {any_match}, false)"


def distance_metres(left: str, right: str) -> str:
    """Return SQL for the haversine distance between rows or structs with ``lat`` and ``lon``."""
    return f"""(2 * 6371000 * asin(sqrt(
        (pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
         + cos(radians({left}.lat)) * cos(radians({right}.lat))
         * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)) * (1 - 1e-15))))"""


def on_time_reports(max_delay: int = 600) -> str:
    """Return a subquery of live reports that arrived in under ``max_delay`` seconds."""
    delay = seconds_between("event_time", "received_at")
    return f"(FROM live_reports WHERE {delay} >= 0 AND {delay} < {max_delay})"


AVG_SPEED = f"{mean()} AS avg_speed"

MEASURES = f"""{AVG_SPEED},
    count(rapid_speedup) AS rapid_speedup_count,
    count(rapid_slowdown) AS rapid_slowdown_count,
    count(neutral_slide) AS neutral_slide_count,
    sum(neutral_slide_secs)::BIGINT AS neutral_slide_total_secs,
    count(overspeed) AS overspeed_count,
    sum(overspeed_secs)::BIGINT AS overspeed_total_secs,
    count(fatigue) AS fatigue_count,
    count(throttle_stop) AS throttle_stop_count,
    count(oil_leak) AS oil_leak_count"""

# Unpivot the behaviour columns into seven (behaviour, flag) rows per record.
FLAGS = "({})".format(
    " UNION ALL ".join(
        f"SELECT *, '{name}' AS behaviour, {name} AS flag FROM driving_records"
        for name in BEHAVIOURS
    )
)

# The end flag and duration for the behaviour in each FLAGS row.
END_FLAG = """CASE behaviour
    WHEN 'neutral_slide' THEN neutral_slide_end WHEN 'overspeed' THEN overspeed_end END"""
DURATION = """CASE behaviour
    WHEN 'neutral_slide' THEN neutral_slide_secs WHEN 'overspeed' THEN overspeed_secs END"""

_EXACT_LAT = "TRY_CAST(latitude AS DECIMAL(38, 30))"
_EXACT_LON = "TRY_CAST(longitude AS DECIMAL(38, 30))"

VALID_POSITION = f"""coalesce(
    regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?')
    AND regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?')
    AND abs({_EXACT_LAT}) <= 90 AND abs({_EXACT_LON}) <= 180
    AND ({_EXACT_LAT} <> 0 OR {_EXACT_LON} <> 0), false)"""

DEGREES = "TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon"

LOCATED_RECORDS = f"""(
    SELECT *, {DEGREES},
        TRY(floor(100 * {_EXACT_LAT})::INT) AS cell_lat,
        TRY(floor(100 * {_EXACT_LON})::INT) AS cell_lon
    FROM driving_records WHERE {VALID_POSITION})"""

TRACKS = """(
    FROM driving_records
    WHERE driver_id IS NOT NULL AND plate IS NOT NULL AND event_time IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY driver_id, plate, event_time))"""

TRACK_WINDOW = "(PARTITION BY driver_id, plate ORDER BY event_time)"
SECONDS_SINCE_PREVIOUS = seconds_between(
    f"lag(event_time) OVER {TRACK_WINDOW}", "event_time"
)
SECONDS_UNTIL_NEXT = seconds_between(
    "event_time", f"lead(event_time) OVER {TRACK_WINDOW}"
)

# Track records sessionised into trips, numbered sequentially within each track.
TRIPS = f"""(
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 300) OVER {TRACK_WINDOW} AS trip
    FROM (SELECT *, {SECONDS_SINCE_PREVIOUS} AS gap FROM {TRACKS}))"""

# Non-blank CSV lines, each split into a list of string fields.
SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: nullif(
            if(field LIKE '"%',
               replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
               field),
            '')) AS fields
    FROM record_lines WHERE NOT regexp_full_match(line, ' *'))"""


def typed_field(name: str) -> str:
    """Return SQL that parses a typed record field from the ``fields`` list in `SPLIT_LINES`."""
    field = f"fields[{RECORD_FIELDS.index(name) + 1}]"
    if is_text(name):
        return field
    if name == "event_time":
        timestamp = f"try_strptime({field}, '%Y-%m-%d %H:%M:%S')"
        is_valid = f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {field} AND year({timestamp}) > 0"
        return f"CASE WHEN {is_valid} THEN timezone('UTC', {timestamp}) END"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS INT) END"


PARSED_LINES = "(SELECT line_id, file_day, line, fields, {} FROM {})".format(
    ", ".join(f"{typed_field(name)} AS {name}" for name in RECORD_FIELDS), SPLIT_LINES
)


def daily_speeds(relation: str) -> str:
    """Return a subquery of average speed per driver and day."""
    return f"(SELECT driver_id, {DAY} AS day, {AVG_SPEED} FROM {relation} GROUP BY ALL)"


def charts(relation: str) -> str:
    """Return SQL that aggregates each driver's days and daily speeds into JSON arrays."""
    return f"""
        SELECT driver_id, count(*) AS points,
            to_json(list(day ORDER BY day))::VARCHAR AS days_json,
            to_json(list(avg_speed ORDER BY day))::VARCHAR AS avg_speeds_json
        FROM {daily_speeds(relation)} WHERE day IS NOT NULL GROUP BY driver_id"""
