"""Batch processing of a browse request log, using scans shared across requests.

The log's distinct searches are compiled into predicates in batches of `SEARCHES_PER_SCAN`. This
handles a log of any length without joining it to the records.

A sample is used to estimate the sort key bounds of the requested pages. A single scan then counts
a batch's matches and keeps those within the bounds. The sample affects how much data is sorted,
never the result.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    try_add,
    unix_micros,
    when,
    zeroifnull,
)

from fleetgauge.functions.chance import hash_uniform
from fleetgauge.functions.measures import distinct_drivers, row_count
from fleetgauge.functions.search import matches_with_prefilter, searchable_text
from fleetgauge.operators.browse import SHALLOW_PAGE_ROWS, ascending_span
from fleetgauge.plans.literals import array_literal, literal_table
from fleetgauge.plans.ordering import with_position
from fleetgauge.plans.workspace import (
    new_folder_path,
    store,
    store_and_count,
    store_and_measure,
)
from fleetgauge.schema import SORT_COLUMNS, is_text

SEARCHES_PER_SCAN = 32

# Up to this many matches per search, sorting them all is cheaper than pruning them first.
FEW_MATCHES = 100_000

# Sample SAMPLE_SHARE of the n records, then downsample to SAMPLE_FACTOR * sqrt(n) rows. Both the
# sample size and the number of candidates for an early page grow with sqrt(n).
SAMPLE_SHARE = 0.01
SAMPLE_FACTOR = 5

_SEARCH = ["term", "order_by", "descending"]
_SORT_KEY = ["number", "text", "tie"]
_SEARCH_COLUMNS = (
    "term: string, order_by: string, descending: boolean, search: int,"
    " records_total: bigint, records_filtered: bigint"
)

# Pages are joined to results on blocks of this size, to avoid joining every row of the search.
_BLOCK_ROWS = 256


class _Sample(NamedTuple):
    """Sampled records and their sampling fraction, ``share``."""

    records: DataFrame
    share: float


class _MatchRange(NamedTuple):
    """The span of row numbers, ``(start, end]``, that a search's pages may include."""

    search: int
    term: str
    order_by: str
    descending: bool
    start: int
    end: int

    @property
    def is_early(self) -> bool:
        return self.end <= SHALLOW_PAGE_ROWS


class _RetainedRange(NamedTuple):
    """A span's total number of ``matches`` and the row numbers retained, ``(start, end]``."""

    matches: int
    start: int
    end: int

    def covers(self, span: _MatchRange) -> bool:
        return self.start <= span.start and min(span.end, self.matches) <= self.end


def check_requests(requests: DataFrame) -> DataFrame:
    """Add ``valid`` and ``descending``, and replace a null term with an empty string."""
    direction = lower("order_dir")
    is_valid = (
        (col("start") >= 0)
        & (col("length") >= 0)
        & col("order_by").isin(*SORT_COLUMNS)
        & direction.isin("asc", "desc")
    )
    return requests.withColumns(
        {
            "valid": coalesce(is_valid, lit(False)),
            "descending": direction == "desc",
            "term": coalesce("term", lit("")),
        }
    )


def get_request_pages(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the record counts and the ids on the requested page for every request.

    An empty page produces one row with null ``row_num`` and ``id``. So does an invalid request,
    whose counts are also null.
    """
    checked_requests = check_requests(requests)
    valid_requests = checked_requests.filter("valid")
    end = try_add("start", "length")
    is_early = end <= SHALLOW_PAGE_ROWS
    searches = valid_requests.groupBy(*_SEARCH).agg(
        F.min("start").alias("start"),
        zeroifnull(F.max(when(is_early, end))).alias("early_end"),
        F.min(when(~is_early, col("start"))).alias("deep_start"),
        F.max(end).alias("deep_end"),
    )
    sample = _sample_of(records)
    results = store(
        _process_in_batches(
            searches, lambda batch: _run_search_batch(batch, records, sample)
        ),
        "answers",
    )
    with_counts = valid_requests.join(
        results.filter("row_num IS NULL").drop("row_num", "id"), _SEARCH
    )
    has_rows = expr("length > 0 AND start < records_filtered")
    last_offset = "start + least(length, records_filtered - start) - 1"
    blocks = expr(
        f"explode(sequence(start DIV {_BLOCK_ROWS}, ({last_offset}) DIV {_BLOCK_ROWS}))"
    )
    matches = results.selectExpr(
        *_SEARCH, f"(row_num - 1) DIV {_BLOCK_ROWS} AS block", "row_num", "id"
    )
    return (
        with_counts.filter(has_rows)
        .withColumn("block", blocks)
        .join(matches, [*_SEARCH, "block"])
        .filter("row_num - start BETWEEN 1 AND length")
        .unionByName(with_counts.filter(~has_rows), allowMissingColumns=True)
        .unionByName(checked_requests.filter("NOT valid"), allowMissingColumns=True)
        .select(
            "request_id",
            "draw",
            "valid",
            "records_total",
            "records_filtered",
            "row_num",
            "id",
        )
    )


def count_term_matches(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count matching records (``records_filtered``) and ``drivers`` for each distinct ``term``."""

    def count_batch(batch: list[Row]) -> DataFrame:
        terms = dict(enumerate(row.term for row in batch))
        match_counts = (
            _match_search_terms(records, terms)
            .groupBy("search")
            .agg(row_count("records_filtered"), distinct_drivers())
        )
        term_rows = [{"search": index, "term": term} for index, term in terms.items()]
        term_lookup = literal_table(
            records.sparkSession, term_rows, "search: int, term: string"
        )
        return term_lookup.join(match_counts, "search", "left").drop("search").fillna(0)

    return _process_in_batches(check_requests(requests).select("term"), count_batch)


def _process_in_batches(
    searches: DataFrame, process_batch: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Process distinct ``searches`` in batches, staging results in Parquet if there are several."""
    searches = searches.distinct().orderBy(*searches.columns)
    head = searches.limit(SEARCHES_PER_SCAN + 1).collect()
    if len(head) <= SEARCHES_PER_SCAN:
        return process_batch(head)
    staging_path = new_folder_path(searches.sparkSession, "answers")
    remaining = searches.toLocalIterator()
    while batch := list(islice(remaining, SEARCHES_PER_SCAN)):
        process_batch(batch).write.mode("append").parquet(staging_path)
    return searches.sparkSession.read.parquet(staging_path)


def _match_search_terms(
    records: DataFrame, terms: Mapping[int, str], counts: Observation | None = None
) -> DataFrame:
    """Return one row per record and matching term, with the term's index as ``search``.

    ``counts`` observes the total row count as ``records`` and term N's match count as ``hit_N``.
    """
    predicates = {
        index: matches_with_prefilter(term, col("_text"))
        for index, term in terms.items()
    }
    searchable = records.withColumn("_text", searchable_text())
    if counts is not None:
        hit_columns = {
            f"hit_{index}": is_match for index, is_match in predicates.items()
        }
        hit_counts = (count_if(name).alias(name) for name in hit_columns)
        searchable = searchable.withColumns(hit_columns).observe(
            counts, row_count(), *hit_counts
        )
        predicates = dict(zip(predicates, map(col, hit_columns)))
    term_indices = array(
        *(when(is_match, index) for index, is_match in predicates.items())
    ).cast("array<int>")
    return searchable.withColumn("search", explode(term_indices)).filter(
        isnotnull("search")
    )


def _sample_of(records: DataFrame) -> _Sample | None:
    """Return a materialized sample, or None if there are too few records to need one."""
    sampled, sample_size = store_and_count(
        records.filter(hash_uniform("id") < SAMPLE_SHARE), "sample"
    )
    if sample_size <= FEW_MATCHES * SAMPLE_SHARE:
        return None
    fraction = min(SAMPLE_SHARE, SAMPLE_FACTOR / math.sqrt(sample_size / SAMPLE_SHARE))
    return _Sample(sampled.filter(hash_uniform("id") < fraction), fraction)


def _run_search_batch(
    batch: list[Row], records: DataFrame, sample: _Sample | None
) -> DataFrame:
    """Return a row of counts for each search, plus the ranked matches its pages may include."""
    early_limit = max((search.early_end for search in batch), default=0)
    spans = _build_spans(batch, early_limit)
    bounds = _estimate_span_bounds(sample, spans) if sample and spans else None
    candidates, total, retained = _scan_candidates(records, spans, bounds)
    if uncovered := [n for n, span in enumerate(spans) if not retained[n].covers(span)]:
        # The estimated bounds did not cover these spans, so rescan and keep all their matches.
        valid_bounds = bounds.filter(~col("span").isin(uncovered))
        candidates, total, retained = _scan_candidates(records, spans, valid_bounds)

    match_counts = {
        span.search: retained_range.matches
        for span, retained_range in zip(spans, retained)
    }
    search_rows = [
        {
            **search.asDict(),
            "search": n,
            "records_total": total,
            "records_filtered": match_counts[n],
        }
        for n, search in enumerate(batch)
    ]
    search_lookup = literal_table(records.sparkSession, search_rows, _SEARCH_COLUMNS)

    nonempty_spans = {
        n: span
        for n, span in enumerate(spans)
        if span.start < min(span.end, retained[n].end)
    }
    search = array_literal([span.search for span in spans], "int")[col("span")]
    results = search_lookup.selectExpr(
        "search", "bigint(NULL) AS row_num", "bigint(NULL) AS id"
    )
    if early_indices := [n for n, span in nonempty_spans.items() if span.is_early]:
        top_rows = _early_rows(
            candidates.filter(col("span").isin(early_indices)), early_limit
        )
        results = results.union(top_rows.select(search, "row_num", "id"))
    if deep_spans := {
        n: span for n, span in nonempty_spans.items() if not span.is_early
    }:
        results = results.union(
            _rank_deep_page_rows(candidates, deep_spans, retained).select(
                search, "row_num", "id"
            )
        )
    # The lookup table has one row per search, so at most SEARCHES_PER_SCAN rows are broadcast.
    return results.join(broadcast(search_lookup), "search").drop("search")


def _build_spans(batch: list[Row], early_limit: int) -> list[_MatchRange]:
    """Build each search's spans: its first ``early_limit`` matches, its deep pages, or both."""
    spans = []
    for index, search in enumerate(batch):
        early_span = _MatchRange(
            index, search.term, search.order_by, search.descending, 0, early_limit
        )
        if search.start < early_limit or search.deep_start is None:
            spans.append(early_span)
        if search.deep_start is not None:
            spans.append(
                early_span._replace(
                    start=max(search.deep_start, early_limit), end=search.deep_end
                )
            )
    return spans


def _estimate_span_bounds(sample: _Sample, spans: Sequence[_MatchRange]) -> DataFrame:
    """Estimate sort keys ``first`` and ``last`` that enclose each span with high probability.

    A null key means that side is unbounded.
    """

    def error_margin(expected: float) -> float:
        """Return four standard deviations of a sample count, plus padding for small counts."""
        return 4 * math.sqrt(expected) + 10

    expected_starts = [span.start * sample.share for span in spans]
    expected_ends = [span.end * sample.share for span in spans]
    lower_ranks = [math.floor(start - error_margin(start)) for start in expected_starts]
    upper_ranks = [math.ceil(end + error_margin(end)) for end in expected_ends]
    lower_rank, upper_rank = (
        array_literal(ranks, "bigint")[col("span")]
        for ranks in (lower_ranks, upper_ranks)
    )
    sort_key = struct(*_SORT_KEY)
    row_num = col("row_num")
    return (
        _early_rows(_build_sort_entries(sample.records, spans), max(upper_ranks))
        .groupBy("span")
        .agg(
            max_by(sort_key, when(row_num <= lower_rank, row_num)).alias("first"),
            max_by(sort_key, when(row_num == upper_rank, row_num)).alias("last"),
        )
    )


def _scan_candidates(
    records: DataFrame, spans: Sequence[_MatchRange], bounds: DataFrame | None
) -> tuple[DataFrame, int, list[_RetainedRange]]:
    """Materialize the `_build_sort_entries` rows within ``bounds`` in a single scan.

    Returns those rows, the total record count and the retained range of each span.

    The counts are exact as long as there is no shuffle between the observations and the write.
    Spark counts each task in a job's final stage only once, even if it is rerun.
    """

    def precedes(left: Column, right: Column) -> Column:
        return (
            when(col("descending"), left > right)
            .otherwise(left < right)
            .eqNullSafe(True)
        )

    counts, skip_counts = Observation(), Observation()
    entries = _build_sort_entries(records, spans, counts)
    sort_key = struct(*_SORT_KEY)
    flagged = entries.withColumn("skipped", lit(False))
    if bounds is not None:
        flagged = (
            entries.join(broadcast(bounds), "span", "left")
            .filter(~precedes(col("last"), sort_key))
            .select(*entries.columns, precedes(sort_key, col("first")).alias("skipped"))
        )
    retained_aggs = {f"kept_{n}": count_if(col("span") == n) for n in range(len(spans))}
    skipped_aggs = [
        count_if((col("span") == n) & col("skipped")).alias(f"skipped_{n}")
        for n, span in enumerate(spans)
        if not span.is_early
    ]
    in_bounds = (
        flagged.observe(skip_counts, row_count(), *skipped_aggs)
        .filter("NOT skipped")
        .drop("skipped")
    )
    candidates, metrics = store_and_measure(
        in_bounds, "matches", kept=row_count(), **retained_aggs
    )

    metrics |= skip_counts.get | counts.get
    offsets = [metrics.get(f"skipped_{n}", 0) for n in range(len(spans))]
    retained = [
        _RetainedRange(metrics[f"hit_{n}"], offset, offset + metrics[f"kept_{n}"])
        for n, offset in enumerate(offsets)
    ]
    return candidates, counts.get["records"], retained


def _early_rows(entries: DataFrame, limit: int) -> DataFrame:
    """Return each span's first ``limit`` matches. Tasks apply the limit before the shuffle."""
    ascending_keys = [
        when(~col("descending"), col(name)) for name in ("number", "text")
    ]
    window = Window.partitionBy("span").orderBy(
        *ascending_keys, desc("number"), desc("text"), "id"
    )
    ranked = entries.withColumn("row_num", row_number().over(window))
    return ranked.filter(col("row_num") <= limit)


def _rank_deep_page_rows(
    candidates: DataFrame,
    spans: Mapping[int, _MatchRange],
    kept: Sequence[_RetainedRange],
) -> DataFrame:
    """Order the candidates for all ``spans`` together, and rank those that fall in their span."""
    position_ranges = []
    origins = [0] * len(kept)
    offset = 0
    for index, span in spans.items():
        _, skipped, end = kept[index]
        start = span.start - skipped
        length = span.end - span.start
        size = end - skipped
        first, last = ascending_span(start, length, size, span.descending)
        position_ranges.append((offset + first, offset + last))
        origins[index] = offset + end + 1 if span.descending else offset - skipped
        offset += size
    entries = candidates.filter(col("span").isin(list(spans)))
    ranked = with_position(
        entries, ["span", *_SORT_KEY], offset, position_ranges, ["id"]
    )
    row_num = F.abs(col("position") - array_literal(origins, "bigint")[col("span")])
    return ranked.select("span", row_num.alias("row_num"), "id")


def _build_sort_entries(
    records: DataFrame, spans: Sequence[_MatchRange], counts: Observation | None = None
) -> DataFrame:
    """Return one row per ``span`` and match, with the sort value in ``number`` or ``text``."""

    def in_spans(indices: Iterable[int]) -> Column:
        return col("search").isin(list(indices))

    numeric_keys = [lit(None).cast("bigint")]
    text_keys = [lit(None).cast("string")]
    for column in sorted({span.order_by for span in spans}):
        is_sort_column = in_spans(
            n for n, span in enumerate(spans) if span.order_by == column
        )
        value = unix_micros(column) if column == "event_time" else col(column)
        (text_keys if is_text(column) else numeric_keys).append(
            when(is_sort_column, value)
        )
    descending = in_spans(n for n, span in enumerate(spans) if span.descending)
    # On early pages, a null id sorts first among ties in either direction.
    sorts_first = in_spans(n for n, span in enumerate(spans) if span.is_early) & isnull(
        "id"
    )
    tiebreaker = (
        when(~descending, col("id"))
        .when(sorts_first, 2**63 - 1)
        .otherwise(bitwise_not("id"))
    )
    return _match_search_terms(
        records, {n: span.term for n, span in enumerate(spans)}, counts
    ).select(
        "id",
        col("search").alias("span"),
        descending.alias("descending"),
        coalesce(*numeric_keys).alias("number"),
        coalesce(*text_keys).alias("text"),
        tiebreaker.alias("tie"),
    )
