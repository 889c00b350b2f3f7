from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.resampling import (
    NUM_BUCKETS,
    ImportanceModel,
    Resample,
    importance_resample,
)
from tests.llm.corpora import (
    LABELS,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    make_df,
    generate_text,
    read_stored_rows,
)

# Every fifth document is synthetic low-quality text, alternating symbol noise and word repetition.
MIXED_QUALITY_DOCUMENTS = [
    (
        n,
        (
            [
                generate_text(n, 120).replace(" ", "$$$ "),
                f"{generate_text(n, 1)} " * 120,
            ][n % 2]
            if n % 5 == 0
            else generate_text(n, 120)
        ),
    )
    for n in range(100, 600)
]
MIXED_QUALITY_LABELS = [(n, int(n % 5 > 0), 0) for n in range(100, 400)]


def test_selects_unlabelled_documents_by_similarity_to_target(spark):
    resample = importance_resample(
        make_df(spark, MIXED_QUALITY_DOCUMENTS),
        make_df(spark, MIXED_QUALITY_LABELS, LABELS),
    )
    assert row_counts(resample.decisions, "doc_id", "kept") == Counter(
        (n, n % 5 > 0) for n, _ in MIXED_QUALITY_DOCUMENTS
    )


def test_samples_exactly_k_regardless_of_partitioning(spark):
    labels_df = make_df(spark, MIXED_QUALITY_LABELS, LABELS)
    baseline_df, repartitioned_df = (
        importance_resample(documents_df, labels_df, k=123).decisions
        for documents_df in (
            make_df(spark, MIXED_QUALITY_DOCUMENTS),
            make_df(spark, MIXED_QUALITY_DOCUMENTS[::-1]).repartition(3),
        )
    )
    assert row_counts(baseline_df) == row_counts(repartitioned_df)
    assert [row.kept for row in baseline_df.orderBy("sort_key").collect()] == [
        False
    ] * 377 + [True] * 123


def test_samples_documents_in_proportion_to_weight(spark):
    documents_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, '', 'one') AS text"
    )
    triple_weight_model = ImportanceModel(np.full(NUM_BUCKETS, np.log(3)))
    sample_counts = row_counts(
        Resample(None, triple_weight_model, cut=4.0, seed=1).select(documents_df),
        "text",
    )
    assert sample_counts["one",] / sample_counts["",] == pytest.approx(3, rel=0.15)


def test_accuracy_on_held_out_labels(spark, large_corpus_dir):
    documents_df = spark.read.parquet(f"{large_corpus_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_corpus_dir}/labels.parquet")
    decisions_df = importance_resample(
        documents_df, labels_df.filter("doc_id % 3 > 0")
    ).decisions
    confusion_matrix = row_counts(
        decisions_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, True] > 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] > 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_query_returns_one_decision_per_document(spark, corpus_dir):
    decisions_df = queries.quality_resample(spark, corpus_dir)
    assert row_counts(decisions_df, "doc_id") == Counter(
        read_stored_rows(corpus_dir, "documents", "doc_id")
    )


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    documents_df = odd_documents.unionByName(
        make_df(spark, MIXED_QUALITY_DOCUMENTS), allowMissingColumns=True
    )
    edge_case_labels = [
        (None, 1, 0),
        (4, None, 0),
        (5, 1, 0),
        (5, 1, 0),
        (5, 0, 0),
        (6, 7, 0),
        (1, 1, 0),
    ]
    resample = importance_resample(
        documents_df, make_df(spark, MIXED_QUALITY_LABELS + edge_case_labels, LABELS)
    )
    sampled_df = resample.select(documents_df)
    assert row_counts(resample.decisions, "doc_id") == Counter(
        (n,) for n, _ in EDGE_CASE_DOCUMENTS + MIXED_QUALITY_DOCUMENTS
    )
    assert row_counts(
        resample.decisions.filter("doc_id IN (1, 2, 3)"), "log_weight"
    ) == {(0.0,): 3}
    assert sampled_df.columns == documents_df.columns
    assert row_counts(sampled_df, "doc_id") == row_counts(
        resample.decisions.filter("kept"), "doc_id"
    )


def test_keeps_all_rows_without_labels_and_handles_empty_input(
    spark, odd_documents, no_documents
):
    resample = importance_resample(odd_documents, make_df(spark, [], LABELS))
    assert row_counts(resample.decisions, "kept") == {(True,): len(EDGE_CASE_DOCUMENTS)}
    assert not row_counts(
        importance_resample(
            no_documents, make_df(spark, MIXED_QUALITY_LABELS, LABELS)
        ).decisions
    )


def test_label_counts_once_for_duplicate_doc_ids(spark):
    duplicate_id_rows = [(9, generate_text(seed, 120)) for seed in range(1000, 2000)]
    labels_df = make_df(spark, [*MIXED_QUALITY_LABELS, (9, 0, 0)], LABELS)
    decisions_df = importance_resample(
        make_df(spark, MIXED_QUALITY_DOCUMENTS + duplicate_id_rows), labels_df
    ).decisions
    confusion_matrix = row_counts(
        decisions_df.filter("doc_id != 9").selectExpr("doc_id % 5 > 0 AS good", "kept")
    )
    assert confusion_matrix == {(True, True): 400, (False, False): 100}
