import math

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import neighbours, queries
from fleetgauge.llm.neighbours import nearest_neighbours
from fleetgauge.llm.vantage_tree import VantageTree
from tests.llm.corpora import make_df, read_stored_rows, with_conflicting_columns

VECTORS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force_neighbours(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(row for row in rows if row[0] % query_stride == 0):
        candidates = [
            (vec_id, v)
            for vec_id, v in rows
            if vec_id != query_id and len(v) == len(query)
        ]
        scored = sorted(
            (-math.fsum(np.multiply(query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return results


def assert_same_neighbours(actual, expected: list[tuple]) -> None:
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


def test_recall_on_corpus_embeddings(spark, large_corpus_dir):
    expected = brute_force_neighbours(
        read_stored_rows(large_corpus_dir, "embeddings", "vec_id", "embedding"), 20, 20
    )
    actual = queries.embedding_neighbours(spark, large_corpus_dir).collect()
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.99 * len(expected)


def test_relaxation_one_is_exact_across_shards_with_hot_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 2_000)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 3)) * rng.uniform(0.1, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = [4, 3, 0.1]
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, rows, VECTORS)
    result_df = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), k=7, relaxation=1)
    assert_same_neighbours(result_df, brute_force_neighbours(rows, 50, 7))


@pytest.mark.parametrize("width", [5, 64])
@pytest.mark.parametrize("skew", ["one long vector", "log-normal", "a long cluster"])
def test_skewed_norms_match_brute_force_at_default_relaxation(spark, skew, width):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if skew == "one long vector":
        vectors[7] *= 10
    elif skew == "log-normal":
        vectors *= rng.lognormal(size=(4000, 1))
    else:
        vectors[:1000] = 10 * vectors[0] + vectors[:1000]
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    df = make_df(spark, rows, VECTORS)
    result_df = nearest_neighbours(df, df.filter("vec_id % 200 = 0"))
    assert_same_neighbours(result_df, brute_force_neighbours(rows, 200, 20))


def test_pruning_remains_effective_with_large_norm_outlier():
    vectors = np.random.default_rng(5).normal(size=(20_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-1] *= 10
    result = VantageTree(vectors[200:]).search(
        vectors[:200], np.zeros((200, 2), int), 20, 1.5
    )
    assert (result.rows == np.argsort(-vectors[:200] @ vectors[200:].T)[:, :20]).all()
    assert result.compared < 0.2 * 200 * 19_800


def test_relaxation_increases_pruning_and_keeps_high_recall():
    vectors = np.random.default_rng(2).normal(size=(20_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree(vectors[200:])
    query_vectors = vectors[:200]
    exact, relaxed = (
        tree.search(query_vectors, np.zeros((200, 2), int), 20, factor)
        for factor in (1, 1.5)
    )
    assert (exact.rows == np.argsort(-query_vectors @ vectors[200:].T)[:, :20]).all()
    assert relaxed.compared < exact.compared < 0.2 * 200 * 19_800
    assert np.mean([np.isin(a, b) for a, b in zip(exact.rows, relaxed.rows)]) > 0.9


def test_returns_k_neighbours_when_leaf_contains_self_match():
    vectors = np.random.default_rng(3).normal(size=(30, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    excluded_ranges = np.arange(30)[:, None] + [0, 1]
    result = VantageTree(vectors).search(vectors, excluded_ranges, 5, 1)
    assert (result.rows == np.argsort(-vectors @ vectors.T)[:, 1:6]).all()


def test_handles_edge_case_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 8)
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [0, 2]),
        (-4, [-1, -1]),
        (5, [1, 2, 3]),
        (6, [3, 2, 1]),
        (7, [9]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [*valid_rows, valid_rows[0], (None, [5, 5]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(make_df(spark, rows, VECTORS))
    assert_same_neighbours(
        nearest_neighbours(df, df), brute_force_neighbours(valid_rows, 1, 20)
    )


def test_handles_empty_input_and_rejects_invalid_relaxation(spark):
    empty_df = make_df(spark, [], VECTORS)
    single_row_df = make_df(spark, [(1, [1.0])], VECTORS)
    assert (
        nearest_neighbours(empty_df, single_row_df).count()
        == nearest_neighbours(single_row_df, empty_df).count()
        == 0
    )
    with pytest.raises(ValueError, match="relaxation"):
        nearest_neighbours(single_row_df, single_row_df, relaxation=0.5)


def test_duplicate_rows_and_ids_do_not_overflow_shards(spark, monkeypatch):
    search_shard = neighbours._search_shard

    def search_shard_with_row_limit(cell, k, relaxation):
        if len(cell) > 300:
            raise MemoryError(f"{len(cell)} rows in one task")
        return search_shard(cell, k, relaxation)

    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 300)
    monkeypatch.setattr(neighbours, "_search_shard", search_shard_with_row_limit)
    vectors = np.random.default_rng(2).normal(size=(800, 3)).astype(np.float32).tolist()
    rows = [(min(index, 201), vector) for index, vector in enumerate(vectors)]
    df = make_df(spark, rows + [rows[40]] * 600, VECTORS)
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k=5, relaxation=1)
    assert_same_neighbours(result_df, brute_force_neighbours(rows, 20, 5))
