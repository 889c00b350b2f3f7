"""Learn a lexicon of toxic words and stems, scored by log-odds with a Dirichlet prior.

The prior follows Monroe, Colaresi and Quinn (2008): it is centred on a term being equally frequent
in both classes, so the scores of rare terms shrink towards 0.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.llm.batches import slice_batches
from fleetgauge.llm.words import split_tokens, split_words
from fleetgauge.plans.workspace import store

NUM_FOLDS = 5

# Lengths of the prefixes used as fallback stems when a token is not in the lexicon.
STEM_LENGTHS = (4, 5, 6, 7)

# Dirichlet prior mass per term, split between the classes in proportion to their sizes.
PRIOR_MASS = 1.0

# Minimum log-odds and log-likelihood ratio for including a term in the lexicon. The null
# hypothesis is that the term is equally frequent in both classes.
MIN_LOG_ODDS = 2.5
MIN_EVIDENCE = 9.0

# The empty stem is a prefix of every token, so its counts are the totals over all tokens.
_ANY_TOKEN = ""
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]


class Lexicon(NamedTuple):
    """Toxic ``terms`` with their ``log_odds``, and a ``background`` score for all other tokens."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def scores(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-odds, falling back to its longest known stem, then ``background``."""
        scores = np.full(len(tokens), self.background)
        for terms in _extract_terms(tokens):
            indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            scores[indices >= 0] = self.log_odds[indices[indices >= 0]]
        return scores


class TermCounts(NamedTuple):
    """The ``counts`` of ``terms`` and the ``totals`` over all tokens, by fold and label."""

    terms: pa.Array
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, held_out_fold: int | None = None) -> Lexicon:
        """Fit a lexicon on all examples, optionally holding out one fold."""
        counts, totals = self._by_label(held_out_fold)
        log_odds, is_selected = _score_terms(counts, totals)

        # The background score is the log of the share of toxic-class tokens outside the lexicon.
        # Terms with the same shortest stem overlap, so count only the most frequent one.
        terms = self.terms.filter(is_selected)
        stems = pc.utf8_slice_codeunits(terms, 0, STEM_LENGTHS[0]).dictionary_encode()
        stem_counts = np.zeros(len(stems.dictionary))
        np.maximum.at(stem_counts, stems.indices.to_numpy(), counts[is_selected, 1])
        background = float(np.log1p(-stem_counts.sum() / totals[1]))
        return Lexicon(terms, log_odds[is_selected], background)

    def in_any_lexicon(self) -> np.ndarray:
        """Return a mask of the terms selected on the full data or with any one fold held out."""
        masks = [
            _score_terms(*self._by_label(fold))[1] for fold in (None, *range(NUM_FOLDS))
        ]
        return np.any(masks, axis=0)

    def _by_label(self, held_out_fold: int | None) -> tuple[np.ndarray, np.ndarray]:
        train_mask = np.arange(NUM_FOLDS) != held_out_fold
        return (
            self.counts[:, train_mask].sum(axis=1),
            self.totals[train_mask].sum(axis=0) + 1,
        )


def count_terms(examples: DataFrame) -> TermCounts:
    """Count terms in rows of ``text``, ``label`` and ``fold``, and collect the toxic ones.

    Each token counts once per document, so no single document can dominate a term's score. Terms
    are scored on the executors, and all that qualify for a lexicon are collected, with no limit.
    """
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    counts_df = store(
        examples.mapInArrow(_count_batch_terms, f"term string, {count_fields}")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("clean", sum(map(col, _COUNT_COLUMNS[0::2])))
        .withColumn("toxic", sum(map(col, _COUNT_COLUMNS[1::2])))
        .filter((col("toxic") > 1) | (col("term") == _ANY_TOKEN)),
        "terms",
    )
    totals_row = counts_df.filter(col("term") == _ANY_TOKEN).first()
    totals = np.array(
        [totals_row[name] if totals_row else 0 for name in _COUNT_COLUMNS]
    ).reshape(NUM_FOLDS, 2)

    def select_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_build_term_counts(batch, totals).in_any_lexicon())

    selected = (
        counts_df.filter(col("term") != _ANY_TOKEN)
        .mapInArrow(select_terms, counts_df.schema)
        .toArrow()
    )
    return _build_term_counts(
        selected.sort_by([("toxic", "descending"), ("term", "ascending")]), totals
    )


def _build_term_counts(
    rows: pa.Table | pa.RecordBatch, totals: np.ndarray
) -> TermCounts:
    counts = np.column_stack([rows[name].to_numpy() for name in _COUNT_COLUMNS])
    terms = pa.array(rows["term"].to_pylist(), pa.string())
    return TermCounts(terms, counts.reshape(-1, NUM_FOLDS, 2), totals)


def _score_terms(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's log-odds and whether it qualifies for the lexicon, given counts by label."""
    class_proportions = totals / totals.sum()
    smoothed = counts + PRIOR_MASS * class_proportions
    clean_log_odds, toxic_log_odds = np.log(
        smoothed / (totals + PRIOR_MASS - smoothed)
    ).T
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_proportions
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=1
    )
    log_odds = toxic_log_odds - clean_log_odds
    return log_odds, (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= MIN_EVIDENCE)


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, _ = split_tokens(split_words(batch["text"]))
        doc_token_pairs = pc.unique(
            pa.array(tokens.owners() << 32 | tokens.codes)
        ).to_numpy()
        col_indices = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
            doc_token_pairs >> 32
        ]
        vocab_size = len(tokens.vocabulary)
        counts = np.bincount(
            col_indices * vocab_size + (doc_token_pairs & 0xFFFFFFFF),
            minlength=len(_COUNT_COLUMNS) * vocab_size,
        )
        token_counts = dict(
            zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), vocab_size))
        )
        all_terms = [
            pa.repeat(_ANY_TOKEN, vocab_size),
            *_extract_terms(tokens.vocabulary),
        ]
        rows = pa.concat_tables(
            pa.table({"term": terms, **token_counts}) for terms in all_terms
        )
        groups = rows.drop_null().group_by("term", use_threads=False)
        term_counts = groups.aggregate([(name, "sum") for name in _COUNT_COLUMNS])
        yield from term_counts.rename_columns(["term", *_COUNT_COLUMNS]).to_batches()


def _extract_terms(tokens: pa.Array) -> Iterator[pa.Array]:
    """Yield stems by increasing length (null if the token is too short), then space-suffixed tokens."""
    lengths = pc.utf8_length(tokens)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
    yield pc.binary_join_element_wise(tokens, "", " ")
