"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before, or -1 if there is none.
    lower: int


def maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those to its left and right, by position.

    ``hits`` are (position, score) pairs with positive scores, in ascending position order. Other
    positions get the non-positive ``background_score``, so each gap is processed in one step.
    """
    candidates: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        total += background_score * (position - prev_position - 1)
        first, total_before = position, total
        total, prev_position = total + score, position
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= total:
                break
            to_merge = candidates[lower_idx]
            del candidates[lower_idx:]
            first = to_merge.first
            total_before = to_merge.total_before
            lower_idx = to_merge.lower
        candidates.append(_Candidate(first, position, total_before, total, lower_idx))
    return [
        Segment(c.first, c.last, c.total_after - c.total_before) for c in candidates
    ]
