"""Search, sorting, row numbering and pagination for the record browser."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)

from fleetgauge.functions.clock import format_utc
from fleetgauge.functions.search import first_matching_field, matches
from fleetgauge.plans.literals import literal_table
from fleetgauge.plans.ordering import sort_with_position, with_position
from fleetgauge.schema import BROWSE_COLUMNS, SEARCH_COLUMNS, SORT_COLUMNS
from fleetgauge.sources.exports import to_json

# A page that ends within this many rows is a top-k query: one scan and no shuffle.
SHALLOW_PAGE_ROWS = 1_000


def select_browse_columns(records: DataFrame) -> DataFrame:
    """Select the columns shown in the browser: ``id`` and every field except ``direction``."""
    return records.select(*BROWSE_COLUMNS)


def records_json(records: DataFrame) -> DataFrame:
    """Return each record's ``id`` and its ``json`` payload for the browser, preserving nulls."""
    return records.select("id", to_json(struct(*BROWSE_COLUMNS)).alias("json"))


def search(
    records: DataFrame,
    term: str | None,
    columns: Sequence[str] = SEARCH_COLUMNS,
    literal: bool = False,
) -> DataFrame:
    """Filter to records matching ``term`` in any of ``columns``. An empty term matches all."""
    return records.filter(matches(term, columns, literal))


def explain_matches(records: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per term and matching record, using a single scan.

    Adds ``term``, ``matched_field`` (the first matching field) and ``literal_match``
    (whether the record still matches when wildcards are treated as literal characters).
    """
    terms = list(dict.fromkeys(terms))
    term_matches = [
        struct(
            lit(term).alias("term"), first_matching_field(term).alias("matched_field")
        )
        for term in terms
    ]
    literal_matches = [
        when(col("term") == term, matches(term, literal=True)) for term in terms
    ]
    return (
        records.select("*", inline(array(*term_matches)))
        .filter(isnotnull("matched_field"))
        .withColumn("literal_match", coalesce(*literal_matches))
    )


def record_counts(records: DataFrame, term: str | None = None) -> DataFrame:
    """Return one row with ``records_total`` and ``records_filtered``, counted in a single pass."""
    return records.agg(
        count("*").alias("records_total"),
        count_if(matches(term)).alias("records_filtered"),
    )


def sort_records(
    records: DataFrame, order_by: str, descending: bool = False
) -> DataFrame:
    """Sort by one column, treating nulls as lowest and breaking ties by ascending ``id``."""
    _check_sort_column(order_by)
    return records.orderBy(desc(order_by) if descending else asc(order_by), "id")


def with_row_number(
    records: DataFrame, order_by: str, descending: bool = False
) -> DataFrame:
    """Prepend a 1-based ``row_num`` column that follows the order of `sort_records`."""
    return _add_row_numbers(records, order_by, descending, records.count())


def sort_with_row_number(
    records: DataFrame, order_by: str, descending: bool, size: int, partitions: int
) -> DataFrame:
    """Like `with_row_number` for ``size`` rows, but sort into ``partitions`` in the same shuffle."""
    _check_sort_column(order_by)
    with_tiebreaker = records.select("*", _tie(descending))
    numbered = sort_with_position(
        with_tiebreaker, [order_by, "_tie"], size, partitions, descending
    )
    return numbered.select(col("position").alias("row_num"), *records.columns)


def select_numbered_range(
    records: DataFrame,
    order_by: str,
    descending: bool,
    start: int,
    length: int,
    size: int,
) -> DataFrame:
    """Return the `row_range` of ``size`` records, unordered. Only nearby rows are shuffled."""
    _check_paging(start, length)
    if length == 0 or start >= size:
        return _top_n(records, order_by, descending, 0)
    span = ascending_span(start, length, size, descending)
    return _add_row_numbers(records, order_by, descending, size, [span])


def row_range(numbered: DataFrame, start: int, length: int) -> DataFrame:
    """Select a page of numbered records: skip ``start`` rows and keep the next ``length``."""
    _check_paging(start, length)
    return numbered.filter((col("row_num") - start).between(1, length))


def get_page(
    records: DataFrame,
    order_by: str,
    descending: bool = False,
    start: int = 0,
    length: int = 10,
    size: int | None = None,
) -> DataFrame:
    """Return one page of the sorted records, in order, with ``row_num`` as the first column.

    Deep pages are located using row counts, so only records near the page are shuffled. Pass the
    record count as ``size`` if it is known.
    """
    _check_paging(start, length)
    if start + length <= SHALLOW_PAGE_ROWS:
        return row_range(
            _top_n(records, order_by, descending, start + length), start, length
        )
    size = records.count() if size is None else size
    return select_numbered_range(
        records, order_by, descending, start, length, size
    ).orderBy("row_num")


def ascending_span(
    start: int, length: int, size: int, descending: bool
) -> tuple[int, int]:
    """Return a page's first and last position in ascending order, for either sort direction."""
    first, last = start + 1, min(start + length, size)
    return (size + 1 - last, size + 1 - first) if descending else (first, last)


def browse(
    records: DataFrame,
    term: str | None = None,
    order_by: str = "id",
    descending: bool = False,
    start: int = 0,
    length: int = 10,
) -> DataFrame:
    """Return a page of matching records, with both `record_counts` columns on every row.

    An empty page returns a single row with only the counts populated.
    """
    _check_paging(start, length)
    _check_sort_column(order_by)
    counts = record_counts(records, term).first().asDict()
    num_matches = counts["records_filtered"]
    page = get_page(
        search(records, term), order_by, descending, start, length, num_matches
    )
    page = page.select("row_num", *BROWSE_COLUMNS)
    if length == 0 or start >= num_matches:
        null_row = literal_table(records.sparkSession, [{}], "row_num: bigint")
        page = page.limit(0).unionByName(null_row, allowMissingColumns=True)
    return page.select(
        *(lit(n).cast("bigint").alias(name) for name, n in counts.items()), "*"
    )


def browse_response(
    records: DataFrame,
    term: str | None = None,
    order_by: str = "id",
    descending: bool = False,
    start: int = 0,
    length: int = 10,
    draw: int | None = None,
) -> DataFrame:
    """Return the `browse` result as fragments of one JSON document (see `response_parts`)."""
    page = browse(records, term, order_by, descending, start, length)
    return response_parts(page, start, length, draw)


def response_parts(
    page: DataFrame, start: int, length: int, draw: int | None
) -> DataFrame:
    """Serialise each row of a `browse` result to a ``json`` fragment, preserving order.

    Concatenated, the fragments form one object with the caller's ``draw`` counter, both counts and
    the page as ``data``, so a page of any length can be written or streamed without collecting it.
    """
    metadata = struct(
        lit(draw).cast("int").alias("draw"), "records_total", "records_filtered"
    )
    prefix = replace(to_json(metadata), lit("}"), lit(',"data":['))
    row_num = col("row_num")
    has_next_row = (row_num - start < length) & (row_num < col("records_filtered"))
    fragment = concat(
        when(row_num - start > 1, "").otherwise(prefix),
        when(row_num.isNull(), "").otherwise(to_json(struct(*BROWSE_COLUMNS))),
        when(has_next_row, ",").otherwise("]}"),
    )
    return page.withColumn("event_time", format_utc(exact=True)).select(
        fragment.alias("json")
    )


def _top_n(records: DataFrame, order_by: str, descending: bool, n: int) -> DataFrame:
    """Return the first ``n`` records with row numbers. They must fit in a single array."""
    entry = struct(order_by, _tie(descending), struct(*records.columns).alias("record"))
    return (
        sort_records(records, order_by, descending)
        .limit(n)
        .agg(sort_array(collect_list(entry), asc=not descending).alias("entries"))
        .select(posexplode("entries.record").alias("index", "record"))
        .select((col("index") + 1).cast("bigint").alias("row_num"), "record.*")
    )


def _add_row_numbers(
    records: DataFrame,
    order_by: str,
    descending: bool,
    size: int,
    spans: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    _check_sort_column(order_by)
    numbered = with_position(
        records.select("*", _tie(descending)), [order_by, "_tie"], size, spans
    )
    row_num = size + 1 - col("position") if descending else col("position")
    return numbered.select(row_num.alias("row_num"), *records.columns)


def _tie(descending: bool) -> Column:
    """Return a tiebreaker that keeps ids ascending even when the sort order is reversed."""
    return (bitwise_not("id") if descending else col("id")).alias("_tie")


def _check_sort_column(order_by: str) -> None:
    if order_by not in SORT_COLUMNS:
        raise ValueError(
            f"Cannot sort by {order_by!r}; choose from {', '.join(SORT_COLUMNS)}."
        )


def _check_paging(start: int, length: int) -> None:
    if start < 0 or length < 0:
        raise ValueError(
            f"start and length must not be negative, got {start} and {length}."
        )
