"""Toxic passage detection and document scoring based on maximal-scoring segments.

Each token is scored by its log-odds of appearing in toxic versus clean text, and a single linear
scan finds all maximal segments. The top segment score in clean text follows an extreme value
distribution that shifts with the log of the text length (Karlin and Altschul, PNAS 1990). This
null distribution gives each segment a p-value, so long texts are not penalized for their length
and short insults are not diluted. The negative log p-values are summed into a document's evidence,
which is calibrated to a probability. Both the null distribution and the calibration are fitted on
out-of-fold scores.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.llm.batches import apply_kernel, slice_batches, sanitize_text
from fleetgauge.llm.examples import sample_labels
from fleetgauge.llm.segments import maximal_segments
from fleetgauge.llm.toxic_terms import NUM_FOLDS, MIN_LOG_ODDS, Lexicon, count_terms
from fleetgauge.llm.words import shingle_sets, split_tokens, split_words
from fleetgauge.plans.workspace import store

# Maximum p-value for a segment to be reported as a passage. The p-value is the probability that
# clean text of the same length contains a segment scoring at least as high.
SIGNIFICANCE = 0.05

# Evidence well below this scale is expected by chance and has little effect on the score.
EVIDENCE_SCALE = 5.0

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SCAN = "struct<tokens: bigint, segments: array<struct<start: bigint, length: bigint, score: double>>>"
_SEGMENTS = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "score": pa.float64()})
)

# (evidence, label) pseudo-observations that regularize the calibration when labels are scarce.
_ANCHORS = np.array([(0.0, 0)] * 8 + [(100.0, 1)] * 2)


class NullDistribution(NamedTuple):
    """Null model for clean text: ``rate`` segments per token, with exponential score ``decay``."""

    rate: float
    decay: float

    def surprise(self, score: Column, num_tokens: Column) -> Column:
        """Return the negative log p-value of a segment ``score`` in ``num_tokens`` clean tokens."""
        log_expected = log(self.rate * num_tokens) - self.decay * (score - MIN_LOG_ODDS)
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, scan: Column) -> Column:
        """Sum the negative log p-values of a text's segments. Insignificant ones add little."""
        return aggregate(
            scan["segments"],
            lit(0.0),
            lambda acc, segment: acc + self.surprise(segment["score"], scan["tokens"]),
        )


class ToxicityModel(NamedTuple):
    """Models log-odds as ``intercept + slope * log(1 + (evidence / EVIDENCE_SCALE) ** 2)``."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and its significant ``passages``.

        Each passage has a zero-based ``start`` and a ``length`` in characters, plus ``log_odds``
        and ``p_value``. Scores depend only on the text, so identical texts score the same. Null or
        empty text has no passages and gets the lowest score.
        """
        scan = col("passages")

        def to_passage(segment: Column) -> Column:
            return struct(
                segment["start"].alias("start"),
                segment["length"].alias("length"),
                segment["score"].alias("log_odds"),
                exp(-self.law.surprise(segment["score"], scan["tokens"])).alias(
                    "p_value"
                ),
            )

        scan_expr = apply_kernel(
            sanitize_text(), _SCAN, lambda: lambda texts: _scan(texts, self.lexicon)
        )
        log_evidence = log1p((self.law.evidence(scan) / EVIDENCE_SCALE) ** 2)
        log_odds = self.intercept + self.slope * log_evidence
        passages = transform(scan["segments"], to_passage)
        return (
            documents.withColumn("passages", scan_expr)
            .withColumn("score", 1 / (1 + exp(-log_odds)))
            .withColumn(
                "passages", F.filter(passages, lambda x: x["p_value"] <= SIGNIFICANCE)
            )
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``documents`` that score below ``threshold``, unchanged."""
        scored = self.score(documents.select(struct("*").alias("row"), "text"))
        return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` documents labeled 0 or 1 in ``labels``.

    Exact duplicates and most near-duplicates count as one example. Null ids and labels are
    dropped. Unless both classes are present, no terms are learned and every text gets the same
    score. Different texts that share an id all get its label; calibration still uses at most
    ``max_examples`` texts.
    """
    labeled = documents.select("doc_id", sanitize_text().alias("text")).join(
        sample_labels(labels, label, max_examples), "doc_id"
    )
    examples = store(
        labeled.withColumn(
            "family", apply_kernel(col("text"), "bigint", lambda: _min_hash)
        )
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "family", "text", "label", pmod("family", lit(NUM_FOLDS)).alias("fold")
        ),
        "examples",
    )
    counts = count_terms(examples)
    scans = store(
        _scan_out_of_fold(
            examples, [counts.lexicon(fold) for fold in range(NUM_FOLDS)]
        ),
        "scans",
    )
    null_dist = _fit_null_distribution(scans.filter("label = 0"))
    calibration_sample = scans.orderBy(xxhash64("family"), "label").limit(max_examples)
    outcomes = np.array(
        calibration_sample.select(null_dist.evidence(col("scan")), "label").collect()
    )
    return ToxicityModel(
        counts.lexicon(), null_dist, *_fit_probability(outcomes.reshape(-1, 2))
    )


def _min_hash(texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width=5)
    min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return pa.array(np.where(np.diff(offsets) > 0, min_hashes, 0))


def _scan(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Return each text's token count and maximal segments, expanded to word boundaries."""
    words = split_words(texts)
    tokens, word_offsets = split_tokens(words)
    scores = lexicon.scores(tokens.vocabulary)
    hits = np.flatnonzero((scores > 0)[tokens.codes])
    scored_hits = list(zip(hits.tolist(), scores[tokens.codes[hits]].tolist()))
    hit_to_word = dict(
        zip(hits.tolist(), (word_offsets.searchsorted(hits, "right") - 1).tolist())
    )

    segments_by_row = [[] for _ in range(len(texts))]
    for row, (begin, end) in enumerate(
        pairwise(hits.searchsorted(tokens.offsets).tolist())
    ):
        if begin == end:
            continue
        matches = list(_WORD.finditer(texts[row].as_py()))
        row_hits = [(hit - hits[begin], score) for hit, score in scored_hits[begin:end]]
        for segment in maximal_segments(row_hits, lexicon.background):
            start = matches[
                hit_to_word[hits[begin] + segment.first] - words.offsets[row]
            ].start()
            stop = matches[
                hit_to_word[hits[begin] + segment.last] - words.offsets[row]
            ].end()
            segments_by_row[row].append((start, stop - start, segment.score))
    columns = [pa.array(tokens.counts), pa.array(segments_by_row, _SEGMENTS)]
    return pa.StructArray.from_arrays(columns, ["tokens", "segments"])


def _scan_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Return each example's ``family``, ``label`` and ``scan``, using its out-of-fold lexicon."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                scans = _scan(fold_batch["text"], lexicon)
                yield fold_batch.select(["family", "label"]).append_column(
                    "scan", scans
                )

    return examples.mapInArrow(
        scan_partition, f"family bigint, label int, scan {_SCAN}"
    )


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit a peaks-over-threshold model: Poisson segment counts with exponential excesses.

    One pseudo-observation gives a prior decay of 1, the theoretical value for true log-odds.
    """
    excess = aggregate(
        "scan.segments.score", lit(0.0), lambda acc, x: acc + x - MIN_LOG_ODDS
    )
    sums = clean_scans.agg(
        F.sum("scan.tokens"), F.sum(size("scan.segments")), F.sum(excess)
    ).first()
    num_tokens, num_segments, total_excess = (
        round(1 + (value or 0), 6) for value in sums
    )
    return NullDistribution(
        rate=num_segments / num_tokens, decay=num_segments / total_excess
    )


def _fit_probability(outcomes: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to (evidence, label) rows using Newton's method."""
    evidence, labels = np.array(sorted(np.vstack([outcomes, _ANCHORS]).tolist())).T
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    features = np.column_stack(
        [np.ones(len(labels)), np.log1p((evidence / EVIDENCE_SCALE) ** 2)]
    )
    weights = np.zeros(2)
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        weights += step / max(np.abs(step).max(), 1)
    return float(weights[0]), float(weights[1])
