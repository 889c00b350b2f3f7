"""Record browser search: a case-insensitive substring match within any single searchable field.

In a search term, ``%`` matches any sequence of characters and ``_`` matches exactly one; backslash
is not an escape character. Terms enter the query plan only as literals, never as SQL text.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, rlike, when

from fleetgauge.functions.clock import format_utc
from fleetgauge.schema import SEARCH_COLUMNS, is_text

_WILDCARD = re.compile("[%_]")
_NUMERIC_OR_TIME_TERM = re.compile("[-+0-9: %_]*")
_FIELD_SEPARATOR = "\n"


def as_text(column: str) -> Column:
    """Format a column as the record browser displays it."""
    return format_utc(column) if column == "event_time" else col(column).cast("string")


def matches(
    term: str | None, columns: Sequence[str] = SEARCH_COLUMNS, literal: bool = False
) -> Column:
    """Return whether a record matches ``term``; never null. An empty term matches every record.

    If ``literal`` is set, wildcards are treated as ordinary characters.
    """
    if not term:
        return lit(True)
    predicates = _field_predicates(term, columns, literal).values()
    return coalesce(reduce(operator.or_, predicates, lit(False)), lit(False))


def first_matching_field(term: str, columns: Sequence[str] = SEARCH_COLUMNS) -> Column:
    """Return the name of the first column that matches ``term``, or null if none does."""
    names = [
        when(cond, name)
        for name, cond in _field_predicates(term, columns, False).items()
    ]
    return coalesce(*names, lit(None).cast("string"))


def searchable_text() -> Column:
    """Concatenate the searchable fields into one lowercase string for reuse across terms."""
    return concat_ws(_FIELD_SEPARATOR, *map(_lowercase_text, SEARCH_COLUMNS))


def matches_with_prefilter(term: str | None, text: Column) -> Column:
    """Evaluate `matches` more cheaply by prefiltering on the record's `searchable_text`."""
    prefilter = _contains_longest_literal(text, term or "")
    may_span_fields = term and (_WILDCARD.search(term) or _FIELD_SEPARATOR in term)
    return prefilter & matches(term) if may_span_fields else prefilter


def _contains_longest_literal(text: Column, term: str) -> Column:
    """Check ``text`` for the term's longest wildcard-free substring, as a cheap prefilter."""
    substring = max(_WILDCARD.split(term), key=len)
    return text.contains(lower(lit(substring))) if substring else lit(True)


def _lowercase_text(column: str) -> Column:
    return lower(column) if is_text(column) else as_text(column)


def _field_predicates(
    term: str, columns: Sequence[str], literal: bool
) -> dict[str, Column]:
    """Build a predicate for each field that could match ``term``.

    Numeric and timestamp columns are skipped for text terms to avoid the cost of formatting them.
    """
    if not _NUMERIC_OR_TIME_TERM.fullmatch(term):
        columns = [column for column in columns if is_text(column)]
    if literal or not _WILDCARD.search(term):
        lowercase_term = lower(lit(term))
        return {
            column: _lowercase_text(column).contains(lowercase_term)
            for column in columns
        }
    pattern = lit(_wildcard_regex(term.lower()))
    texts = {column: _lowercase_text(column) for column in columns}
    return {
        name: _contains_longest_literal(text, term) & rlike(text, pattern)
        for name, text in texts.items()
    }


def _wildcard_regex(term: str) -> str:
    """Build a regex that matches the ``%``-separated parts of ``term`` in order.

    The first occurrence of each part is always sufficient, so the groups are atomic. LIKE would
    backtrack through the others, and a term with many ``%`` could stall a task on a long string.
    """
    parts = (
        ".".join(map(re.escape, part.split("_"))) for part in term.split("%") if part
    )
    return "(?s)^" + "".join(f"(?>.*?{part})" for part in parts)
