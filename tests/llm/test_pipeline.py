from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from fleetgauge.llm.queries import packing_list
from fleetgauge.llm.sharding import assign_shards
from fleetgauge.plans.workspace import store
from tests.llm.corpora import row_counts, make_df, generate_text, read_stored_rows


def run_pipeline_stages(spark, df, data_dir: str) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = results[name] = store(stage(spark, df, data_dir), name)
    return results


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, corpus_dir, monkeypatch
):
    results = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: results.setdefault(name, store(df, name)),
    )
    pieces_df = corpus_pipeline.run(spark, corpus_dir)
    non_toxic_ids, high_quality_ids, deduplicated_ids = (
        {row.doc_id for row in results[name].collect()} for name in list(results)[:3]
    )
    labels = read_stored_rows(corpus_dir, "labels", "doc_id", "quality", "toxic")
    texts = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))

    def retention_rate(retained_ids: set, quality: int, toxic: int) -> float:
        matching_ids = [
            doc_id for doc_id, *doc_labels in labels if doc_labels == [quality, toxic]
        ]
        return len(retained_ids.intersection(matching_ids)) / len(matching_ids)

    assert deduplicated_ids < high_quality_ids < non_toxic_ids < set(texts)
    assert retention_rate(non_toxic_ids, quality=1, toxic=1) < 0.2
    assert retention_rate(high_quality_ids, quality=0, toxic=0) < 0.1
    assert retention_rate(high_quality_ids, quality=1, toxic=0) > 0.97
    assert len({texts[doc_id] for doc_id in deduplicated_ids}) == len(deduplicated_ids)
    assert row_counts(pieces_df.filter("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in deduplicated_ids
    )


def test_stages_handle_edge_case_rows_and_filters_preserve_schema(
    spark, corpus_dir, odd_documents
):
    *filtered_dfs, pieces_df = run_pipeline_stages(
        spark, odd_documents, corpus_dir
    ).values()
    assert all(df.dtypes == odd_documents.dtypes for df in filtered_dfs)
    assert row_counts(filtered_dfs[-1]) < row_counts(odd_documents)
    assert row_counts(pieces_df.filter("doc_id IN (1, 2, 3)"), "doc_tokens") == {
        (1,): 3
    }
    assert row_counts(pieces_df.filter("start = 0"), "doc_id") == row_counts(
        filtered_dfs[-1], "doc_id"
    )


def test_all_stages_handle_empty_input(spark, corpus_dir, no_documents):
    assert all(
        df.isEmpty()
        for df in run_pipeline_stages(spark, no_documents, corpus_dir).values()
    )


@pytest.mark.parametrize(
    "operator", [packing_list, lambda df: assign_shards(df, shards=3)]
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    documents_df = make_df(
        spark, [(n, generate_text(n % 50, 9 * (n % 50))) for n in range(200)]
    ).repartition(3, "doc_id")
    assert row_counts(
        operator(documents_df.mapInArrow(fail_once, documents_df.schema))
    ) == row_counts(operator(documents_df))
