"""Queries that search, sort, paginate and export the loaded records."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import extracts
from fleetgauge.operators import browse, request_log
from fleetgauge.plans.workspace import new_folder_path, store
from fleetgauge.queries import definitions as sql
from fleetgauge.schema import SEARCH_COLUMNS, SORT_COLUMNS
from fleetgauge.sources.tables import browse_requests, driving_records


def _numbered_sql(sort_expr: str, term: str = "") -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {sort_expr}, id) AS row_num, {sql.BROWSE_COLUMN_LIST}
        FROM driving_records WHERE {sql.matches(f"'{term}'")}"""


def browse_page(
    spark: SparkSession,
    data_dir: str,
    term: str = "Depot",
    order_by: str = "speed",
    descending: bool = True,
    start: int = 20,
    length: int = 10,
) -> DataFrame:
    """Write the JSON response to a browse request and return its rows with the record counts."""
    records = driving_records(spark, data_dir)
    output_dir = new_folder_path(spark, "response")
    return extracts.export_response(
        records, output_dir, term, order_by, descending, start, length
    )


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records."""
    return browse.record_counts(driving_records(spark, data_dir)).select(
        "records_total"
    )


def count_filtered(
    spark: SparkSession, data_dir: str, term: str = "Depot"
) -> DataFrame:
    """Count all records and those matching the search term."""
    return browse.record_counts(driving_records(spark, data_dir), term)


COUNT_TOTAL_SQL = "SELECT count(*) AS records_total FROM driving_records"

COUNT_FILTERED_SQL = f"""
SELECT count(*) AS records_total, count(*) FILTER ({sql.matches("'Depot'")}) AS records_filtered
FROM driving_records
"""

BROWSE_PAGE_SQL = f"""
SELECT * FROM ({COUNT_FILTERED_SQL})
LEFT JOIN ({_numbered_sql("speed DESC NULLS LAST", "Depot")}) ON row_num BETWEEN 21 AND 30
"""


def browse_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request and return its record counts and the IDs on its page."""
    requests = browse_requests(spark, data_dir)
    records = driving_records(spark, data_dir)
    return request_log.get_request_pages(requests, records)


_REQUESTED_ORDER = ", ".join(
    f"if(order_by = '{column}' AND lower(order_dir) = '{direction}', {column}, NULL)"
    f" {direction} NULLS {null_order}"
    for column in SORT_COLUMNS
    for direction, null_order in (("asc", "FIRST"), ("desc", "LAST"))
)

BROWSE_REQUEST_BATCH_SQL = f"""
WITH requests AS (
    SELECT *, coalesce(start >= 0 AND length >= 0 AND order_by IN {SORT_COLUMNS}
        AND lower(order_dir) IN ('asc', 'desc'), false) AS valid
    FROM browse_requests),
found AS (
    SELECT request_id, id,
        row_number() OVER (PARTITION BY request_id ORDER BY {_REQUESTED_ORDER}, id) AS row_num,
        row_num - start BETWEEN 1 AND length AS on_page
    FROM requests JOIN driving_records ON valid AND {sql.matches("coalesce(term, '')")})
SELECT request_id, draw, valid,
    if(valid, (SELECT count(*) FROM driving_records), NULL) AS records_total,
    if(valid, coalesce(hits, 0), NULL) AS records_filtered, row_num, id
FROM requests
LEFT JOIN (SELECT request_id, count(*) AS hits FROM found GROUP BY request_id) USING (request_id)
LEFT JOIN (FROM found WHERE on_page) USING (request_id)
"""


def browse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns displayed in the record browser."""
    return browse.select_browse_columns(driving_records(spark, data_dir))


BROWSE_PROJECTION_SQL = f"SELECT {sql.BROWSE_COLUMN_LIST} FROM driving_records"


def search_text(spark: SparkSession, data_dir: str, term: str = "ÉCLUSE") -> DataFrame:
    """Return records matching a case-insensitive, Unicode-aware search."""
    return browse.select_browse_columns(
        browse.search(driving_records(spark, data_dir), term)
    )


SEARCH_TEXT_SQL = f"""{BROWSE_PROJECTION_SQL} WHERE {sql.matches("'ÉCLUSE'")}"""


def search_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches for two wildcard terms, flagging those that also match literally."""
    matches = browse.explain_matches(
        driving_records(spark, data_dir), ["ramp_5", "dock%gate"]
    )
    return matches.select("term", "id", "driver_id", "site_name", "literal_match")


SEARCH_WILDCARD_SQL = f"""
SELECT term, id, driver_id, site_name,
    coalesce({" OR ".join(f"contains(lower({sql.text(c)}), term)" for c in SEARCH_COLUMNS)}, false)
        AS literal_match
FROM (VALUES ('ramp_5'), ('dock%gate')) AS terms (term)
JOIN driving_records ON {sql.matches("term")}
"""


def search_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text matches for a partial timestamp and a number, with the field that matched."""
    matches = browse.explain_matches(
        driving_records(spark, data_dir), ["01-15 08", "125"]
    )
    return matches.select("term", "id", "matched_field", "speed", "event_time")


SEARCH_TYPED_SQL = f"""
SELECT term, id,
    CASE {" ".join(f"WHEN {sql.contains_term(c, 'term')} THEN '{c}'" for c in SEARCH_COLUMNS)} END
        AS matched_field,
    speed, event_time
FROM (VALUES ('01-15 08'), ('125')) AS terms (term)
JOIN driving_records ON {sql.matches("term")}
"""


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching records and distinct drivers for each search term in the request log."""
    records = driving_records(spark, data_dir)
    total = browse.record_counts(records).select("records_total").scalar()
    counts = request_log.count_term_matches(browse_requests(spark, data_dir), records)
    return counts.select(
        "term", total.alias("records_total"), "records_filtered", "drivers"
    )


SEARCH_TERM_COUNTS_SQL = f"""
SELECT term, (SELECT count(*) FROM driving_records) AS records_total,
    count(id) AS records_filtered, count(DISTINCT driver_id) AS drivers
FROM (SELECT DISTINCT coalesce(term, '') AS term FROM browse_requests)
LEFT JOIN driving_records ON {sql.matches("term")}
GROUP BY term
"""


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all records by descending speed."""
    return browse.sort_records(
        browse_projection(spark, data_dir), "speed", descending=True
    )


SORT_RECORDS_SQL = f"{BROWSE_PROJECTION_SQL} ORDER BY speed DESC NULLS LAST, id"


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers, ordering by longitude as a string."""
    records = driving_records(spark, data_dir).select("id", "longitude")
    return browse.with_row_number(records, "longitude").select(
        "id", "longitude", "row_num"
    )


GLOBAL_ROW_NUMBER_SQL = f"""
SELECT id, longitude, row_num FROM ({_numbered_sql("longitude NULLS FIRST")})
"""


def row_number(spark: SparkSession, data_dir: str, term: str = "Depot") -> DataFrame:
    """Number all search matches by descending speed, without pagination."""
    matches = store(search_text(spark, data_dir, term), "matches")
    return browse.with_row_number(matches, "speed", descending=True)


ROW_NUMBER_SQL = _numbered_sql("speed DESC NULLS LAST", "Depot")


def row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the second half of the records by row number, ordered by plate."""
    records = browse_projection(spark, data_dir)
    total = records.count()
    return browse.select_numbered_range(
        records, "plate", False, start=total // 2, length=total, size=total
    )


ROW_RANGE_SQL = f"""
FROM ({_numbered_sql("plate NULLS FIRST")}) WHERE row_num > ({COUNT_TOTAL_SQL}) // 2
"""


def page_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of 25 records in the browser's default order (by driver ID)."""
    return browse.get_page(
        browse_projection(spark, data_dir), "driver_id", start=50, length=25
    )


PAGE_OFFSET_SQL = f"""
FROM ({_numbered_sql("driver_id NULLS FIRST")}) WHERE row_num BETWEEN 51 AND 75
"""


def deep_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 records at an offset of 90% of the row count, ordered newest first."""
    records = browse_projection(spark, data_dir)
    total = records.count()
    return browse.get_page(
        records, "event_time", True, start=9 * total // 10, length=100, size=total
    )


DEEP_PAGE_SQL = f"""
FROM ({_numbered_sql("event_time DESC NULLS LAST")})
WHERE row_num - 9 * ({COUNT_TOTAL_SQL}) // 10 BETWEEN 1 AND 100
"""


def records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each record to the JSON object sent to the browser."""
    return browse.records_json(driving_records(spark, data_dir))


def records_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as gzipped JSON Lines files and read them back."""
    return extracts.export_records_json(
        driving_records(spark, data_dir), new_folder_path(spark, "json")
    )


RECORDS_JSON_SQL = f"""
SELECT id, to_json(shown)::VARCHAR AS json
FROM (
    SELECT * REPLACE ({sql.text("event_time")} AS event_time)
    FROM ({BROWSE_PROJECTION_SQL})) shown
"""
RECORDS_JSON_EXPORT_SQL = RECORDS_JSON_SQL


def sorted_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export matches for ``gate`` to CSV, sorted by descending site name, and read them back."""
    records = driving_records(spark, data_dir)
    output_dir = new_folder_path(spark, "export")
    return extracts.export_search(
        records, output_dir, "gate", "site_name", descending=True
    )


SORTED_SEARCH_EXPORT_SQL = _numbered_sql("site_name DESC NULLS LAST", "gate")
