"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fleetgauge.plans.workspace import store


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_examples`` documents, with a broadcast hint.

    Sampling uses a hash of the id, so it is deterministic across runs. Rows with a null id or a
    label other than 0 or 1 are dropped. A document with both labels is labelled 1.
    """
    sampled = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return broadcast(store(sampled, "labels"))
