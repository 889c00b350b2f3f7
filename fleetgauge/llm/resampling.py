"""Select high-quality text by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the target (positively
labelled text) and one on the raw corpus. A document's importance weight is its likelihood ratio
under the two. Adding Gumbel noise to the log weights and taking the top k samples k documents in
proportion to their weights, without replacement. The text column is never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, struct, when

from fleetgauge.functions.chance import hash_uniform
from fleetgauge.llm.batches import apply_kernel, slice_batches, sanitize_text
from fleetgauge.llm.examples import sample_labels
from fleetgauge.llm.words import extend_hashes, split_tokens, split_words
from fleetgauge.plans.ordering import with_position
from fleetgauge.plans.workspace import store_and_count

NUM_BUCKETS = 10_000

# The target model is smoothed towards the raw model with this average pseudocount per bucket.
PRIOR_PER_BUCKET = 5

# Log weights of longer documents are normalised to this many n-grams. Otherwise document length
# would dominate the weight.
PASSAGE_NGRAMS = 256

# Sentinel hash for a word that repeats the previous word.
_STUTTER = np.uint64(1)


class ImportanceModel(NamedTuple):
    """Log ratio of target to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray

    def log_weight(self, column: str = "text") -> Column:
        """Return the log importance weight of each text, or 0 if it is null or empty."""

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            buckets, doc_idx = _hash_ngrams(texts)
            sums = np.bincount(doc_idx, self.log_ratios[buckets], minlength=len(texts))
            n_passages = np.bincount(doc_idx, minlength=len(texts)) / PASSAGE_NGRAMS
            return pa.array(sums / np.maximum(n_passages, 1), pa.float64())

        return apply_kernel(
            sanitize_text(column), "double", lambda: compute_log_weights
        )


class Resample(NamedTuple):
    """The result of `importance_resample`.

    ``decisions`` has one row per document: ``doc_id``, ``log_weight``, ``sort_key`` (the log weight
    plus Gumbel noise) and ``kept``, which is true when ``sort_key`` is at least ``cut``.
    """

    decisions: DataFrame
    model: ImportanceModel
    cut: float
    seed: int

    def select(self, documents: DataFrame) -> DataFrame:
        """Filter ``documents`` to the sampled rows, recomputing weights to avoid a shuffle."""
        rows = documents.select(struct("*").alias("row"), "doc_id", "text")
        scored = _with_sort_key(rows, self.model, self.seed)
        return scored.filter(col("sort_key") >= self.cut).select("row.*")


def importance_resample(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    k: int | None = None,
    max_examples: int = 50_000,
    seed: int = 0,
) -> Resample:
    """Sample ``k`` documents that resemble those whose ``label`` is 1.

    At most ``max_examples`` labels are used; the raw model, weighting and sampling cover every
    document. If ``k`` is None, it is the number of positive documents in the corpus, estimated from
    held-out labels. If those lack either class, all documents are selected.

    A null or empty text has a neutral log weight of 0. Rows with a null id are unlabelled but
    sampled normally. The noise is a hash of ``seed``, id and text, so reruns are deterministic and
    duplicate rows get the same decision. Only duplicates can tie at the cutoff; all ties are kept.
    """
    if k is not None and k < 0:
        raise ValueError(f"k must not be negative, got {k}.")
    is_held_out = lit(k is None) & ((col("label") == 0) | (F.hash("doc_id") % 2 == 0))
    texts = (
        documents.select("doc_id", "text")
        .join(sample_labels(labels, label, max_examples), "doc_id", "left")
        .select(
            "doc_id",
            "text",
            ((col("label") == 1) & ~is_held_out).alias("is_target"),
            when(is_held_out, col("label")).alias("label"),
        )
    )
    model = fit_importance(texts, col("is_target"))
    scored = _with_sort_key(texts, model, seed).select(
        "doc_id", "log_weight", "sort_key", "label"
    )
    scored, n_rows = store_and_count(scored, "weights")
    cutoff = _kth_largest_key(
        scored, n_rows, _estimate_target_count(scored) if k is None else k
    )
    decisions = scored.drop("label").withColumn("kept", col("sort_key") >= cutoff)
    return Resample(decisions, model, cutoff, seed)


def fit_importance(documents: DataFrame, is_target: Column) -> ImportanceModel:
    """Fit the importance model by counting raw and target n-grams in a single pass."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, NUM_BUCKETS), dtype=np.int64)
        for batch in slice_batches(batches):
            buckets, doc_idx = _hash_ngrams(batch["text"])
            target_mask = batch["is_target"].to_numpy(zero_copy_only=False)[doc_idx]
            raw += np.bincount(buckets, minlength=NUM_BUCKETS)
            target += np.bincount(buckets[target_mask], minlength=NUM_BUCKETS)
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    flagged = documents.select(
        sanitize_text().alias("text"),
        coalesce(is_target, lit(False)).alias("is_target"),
    )
    counts = flagged.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    raw, target = np.ones(NUM_BUCKETS), np.zeros(NUM_BUCKETS)
    for bucket, raw_count, target_count in (
        counts.groupBy("bucket").sum("raw", "target").collect()
    ):
        raw[bucket] += raw_count
        target[bucket] += target_count
    raw /= raw.sum()
    target += PRIOR_PER_BUCKET * NUM_BUCKETS * raw
    return ImportanceModel(np.log(target / target.sum() / raw))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram."""
    words = split_words(texts)
    is_repeat = np.zeros(len(words.codes), dtype=bool)
    is_repeat[1:] = (np.diff(words.codes) == 0) & (np.diff(words.owners()) == 0)
    tokens, word_offsets = split_tokens(words)
    unigrams = np.where(
        np.repeat(is_repeat, np.diff(word_offsets)), _STUTTER, tokens.hashes()
    )
    doc_idx = tokens.owners()
    is_same_doc = doc_idx[:-1] == doc_idx[1:]
    ngrams = np.concatenate(
        [unigrams, extend_hashes(unigrams[:-1], unigrams[1:])[is_same_doc]]
    )
    buckets = ((ngrams >> np.uint64(32)) * np.uint64(NUM_BUCKETS)) >> np.uint64(32)
    return buckets.view(np.int64), np.concatenate([doc_idx, doc_idx[1:][is_same_doc]])


def _with_sort_key(texts: DataFrame, model: ImportanceModel, seed: int) -> DataFrame:
    uniform = hash_uniform(lit(seed), "doc_id", "text") * (1 - 2**-53)
    scored = texts.withColumn("noise", -log(-log(uniform)))
    scored = scored.withColumn("log_weight", model.log_weight())
    return scored.withColumn("sort_key", col("log_weight") + col("noise"))


def _estimate_target_count(scored: DataFrame) -> int:
    """Count the documents above the weight threshold that best separates the held-out labels.

    Labelled rows with the same id count as one example, using their maximum log weight.
    """
    labelled = scored.filter("label IS NOT NULL").groupBy("doc_id", "label")
    examples = (
        labelled.agg(F.max("log_weight").alias("log_weight")).drop("doc_id").toArrow()
    )
    weights, weight_idx = np.unique(
        examples["log_weight"].to_numpy(), return_inverse=True
    )
    is_positive = examples["label"].to_numpy() == 1
    # Only half of the positive examples were held out, so each counts twice.
    error_deltas = np.cumsum(np.bincount(weight_idx, np.where(is_positive, 2, -1)))[:-1]
    if not is_positive.any() or error_deltas.min(initial=0) >= 0:
        return scored.count()
    last_rejected = int(error_deltas.argmin())
    threshold = weights[last_rejected : last_rejected + 2].mean()
    return scored.filter(col("log_weight") > float(threshold)).count()


def _kth_largest_key(scored: DataFrame, n_rows: int, k: int) -> float:
    """Find the k-th largest sort key by counting, so that only nearby keys are shuffled."""
    if k == 0 or k >= n_rows:
        return -np.inf if k else np.inf
    rank = n_rows + 1 - k
    return with_position(
        scored.select("sort_key"), ["sort_key"], n_rows, [(rank, rank)]
    ).first()[0]
