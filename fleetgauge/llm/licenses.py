"""Licence notice detection with a positional index of rare words, using only Spark expressions.

Each template is indexed by its anchors: the words of one key phrase with the lowest document
frequency in the corpus. A document's anchor words are looked up in the index, and each posting
votes for a candidate start position of its template. Where all of a template's anchors agree, its
key phrases are verified at that position. Matching runs within each row, without a shuffle.

Anchors are required words, so corpus statistics affect only speed, not whether a notice is found.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from fleetgauge.llm.license_templates import SEPARATORS, TEMPLATES, Template
from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.literals import array_literal

ANCHORS_PER_TEMPLATE = 2

# The anchored key phrase fixes the position. Other phrases may be shifted by up to this many words.
SLACK_WORDS = 4

_POSTINGS_SCHEMA = "array<struct<template: int, offset: int>>"
_ENTRY_SCHEMA = (
    "struct<label: string, length: int, weights: array<struct<word: string, weight: double>>,"
    " phrases: array<struct<spaced: string, offset: int, length: int>>>"
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``notices`` for every row of ``documents``.

    Each notice has the template's zero-based ``start`` word offset, the ``template`` index, its
    ``label`` and a ``score``: the IDF-weighted fraction of the template's words found near that
    position. All occurrences are listed, including overlapping ones, ordered by start and template.
    Null or empty text has no words and no notices. Null and duplicate ids are preserved.
    """
    if not templates:
        raise ValueError("There must be a template to look for.")
    tokenized = documents.select("doc_id", evaluate_once(_words()).alias("words"))
    idf = _compute_idf(tokenized, {word for t in templates for word in t.words()})
    postings, entries = defaultdict(list), []
    for template_idx, template in enumerate(templates):
        anchors = _select_anchors(template, idf)
        for offset in anchors:
            postings[template.words()[offset]].append(
                {"template": template_idx, "offset": offset}
            )
        entries.append(_build_template_entry(template, anchors[0], idf))

    words = col("words")
    with_votes = tokenized.withColumn(
        "votes", evaluate_once(_anchor_votes(words, postings))
    )
    notices = _verify_candidates(
        words,
        _unanimous_candidates(col("votes")),
        array_literal(entries, _ENTRY_SCHEMA),
    )
    n_words = size(words).cast("bigint")
    return with_votes.select(
        "doc_id", n_words.alias("n_words"), notices.alias("notices")
    )


def _words() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, f"[{SEPARATORS}]+"), "")


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the IDF of each licence word. An empty-string sentinel counts the documents."""
    present = array_intersect("words", array_literal(sorted(vocabulary), "string"))
    doc_words = tokenized.select(explode(array_append(present, "")).alias("word"))
    doc_freq = Counter(dict(doc_words.groupBy("word").count().collect()))
    return {
        word: math.log((doc_freq[""] + 2) / (doc_freq[word] + 1)) for word in vocabulary
    }


def _select_anchors(template: Template, idf: Mapping[str, float]) -> list[int]:
    """Return the positions of the rarest words in the key phrase where their total IDF is highest."""
    words = template.words()
    candidates = [
        (
            sorted(phrase, key=lambda i: (-idf[words[i]], -len(words[i])))
            * ANCHORS_PER_TEMPLATE
        )[:ANCHORS_PER_TEMPLATE]
        for phrase in template.key_phrases()
    ]
    return max(
        candidates, key=lambda positions: sum(idf[words[i]] for i in set(positions))
    )


def _build_template_entry(
    template: Template, anchor: int, idf: Mapping[str, float]
) -> dict:
    """Build the verification data: key phrases with their search windows, and word weights."""
    words, phrases = template.words(), []
    for phrase in template.key_phrases():
        slack = 0 if anchor in phrase else SLACK_WORDS
        padded = f" {' '.join(words[phrase.start : phrase.stop])} "
        phrases.append(
            {
                "spaced": padded,
                "offset": phrase.start - slack,
                "length": len(phrase) + 2 * slack,
            }
        )
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    weights = [
        {"word": word, "weight": idf[word] / total_idf} for word in distinct_words
    ]
    return {
        "label": template.label,
        "length": len(words),
        "weights": weights,
        "phrases": phrases,
    }


def _anchor_votes(words: Column, postings: Mapping[str, list[dict]]) -> Column:
    """Return a (``start``, ``template``) vote for each posting of each anchor word in the text."""
    anchor_words = array_literal(list(postings), "string")
    index = map_from_arrays(
        anchor_words, array_literal(list(postings.values()), _POSTINGS_SCHEMA)
    )

    def get_votes_at(position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = (position - posting["offset"]).alias("start")
            return struct(start, posting["template"].alias("template"))

        return transform(index[words[position]], build_vote)

    positions = transform(
        words, lambda word, position: when(word.isin(*postings), position)
    )
    votes = flatten(transform(array_compact(positions), get_votes_at))
    return when(arrays_overlap(words, anchor_words), votes).otherwise(array())


def _unanimous_candidates(votes: Column) -> Column:
    """Return the candidates that received a vote from every anchor of their template.

    Each anchor votes for a candidate at most once, so these candidates appear in the sorted votes
    as runs of length ``ANCHORS_PER_TEMPLATE``.
    """

    def find_run_ends(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda vote, i: vote == get(sorted_votes, i - (ANCHORS_PER_TEMPLATE - 1)),
        )

    return _bind_once(sort_array(votes), find_run_ends)


def _verify_candidates(words: Column, candidates: Column, entries: Column) -> Column:
    def slice_words(start: Column, length: Column) -> Column:
        clamped_start = greatest(start, lit(0))
        return F.slice(
            words, clamped_start + 1, greatest(start + length - clamped_start, lit(0))
        )

    def has_key_phrases(candidate: Column) -> Column:
        def contains_phrase(phrase: Column) -> Column:
            window = slice_words(
                candidate["start"] + phrase["offset"], phrase["length"]
            )
            return concat_ws(" ", lit(""), window, lit("")).contains(phrase["spaced"])

        return forall(entries[candidate["template"]]["phrases"], contains_phrase)

    def build_notice(candidate: Column) -> Column:
        entry = entries[candidate["template"]]

        def compute_score(window: Column) -> Column:
            matched = F.filter(
                entry["weights"], lambda x: array_contains(window, x["word"])
            )
            return aggregate(
                matched["weight"], lit(0.0), lambda total, weight: total + weight
            )

        context = slice_words(
            candidate["start"] - SLACK_WORDS, entry["length"] + 2 * SLACK_WORDS
        )
        return struct(
            greatest(candidate["start"], lit(0)).cast("bigint").alias("start"),
            candidate["template"].alias("template"),
            entry["label"].alias("label"),
            F.round(_bind_once(context, compute_score), 6).alias("score"),
        )

    return transform(F.filter(candidates, has_key_phrases), build_notice)


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` uses it in a loop."""
    return transform(array(value), fn)[0]
