"""Nearest-neighbour search by inner product, using vantage-point trees over sharded vectors.

Vectors are partitioned into shards and queries into blocks, both by a hash of the whole row, so a
heavily repeated vector or id does not cause skew. Every block searches the trees of every shard,
and each shard's results are reduced to the top k before the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fleetgauge.llm.floods import HeavyHitters
from fleetgauge.llm.vantage_tree import VantageTree

# Approximate number of vector components per shard and per query block.
SHARD_COMPONENTS = 2**20

_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = 1.5
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs have an integer ``vec_id`` and an ``embedding``. ``score`` is the inner product in
    double precision, and ties go to the smaller id. ``relaxation`` trades recall for speed: 1 is
    exact, and a value r keeps each result within r times the distance of the true neighbour at that
    rank. It applies only to shards whose vector norms are within 5% of each other; other shards
    are searched exactly.

    A query never matches its own id or a vector of a different dimension. Rows are skipped if the
    id is null, or if the vector is null, empty, all zeros or has a null or non-finite component.
    Duplicate rows count once; different queries with the same id share one ranking.
    """
    if k < 1 or not relaxation >= 1:
        raise ValueError(
            f"k and relaxation must be at least 1, got {k} and {relaxation}."
        )
    row_hash = xxhash64("vec_id", "embedding")
    index_side = HeavyHitters(
        _filter_valid_vectors(vectors, is_query=False),
        row_hash,
        col("width"),
        SHARD_COMPONENTS,
    )
    query_side = HeavyHitters(
        _filter_valid_vectors(queries, is_query=True),
        row_hash,
        col("width"),
        SHARD_COMPONENTS,
    )
    n_shards, n_blocks = (
        side.volume // SHARD_COMPONENTS + 1 for side in (index_side, query_side)
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(bucket_col, pmod(row_hash, lit(n_buckets)).cast("int"))
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search(cell: pa.Table) -> pa.Table:
        return _search_shard(cell, k, relaxation)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        bucket_and_replicate(index_side.thinned, "shard", n_shards, "block", n_blocks)
        .unionByName(
            bucket_and_replicate(
                query_side.thinned, "block", n_blocks, "shard", n_shards
            )
        )
        .groupBy("shard", "block", "width")
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return (
        df.select(col("vec_id").cast("bigint"), "embedding")
        .filter(isnotnull("vec_id") & is_finite & exists(embedding, lambda x: x != 0))
        .withColumns({"width": size(embedding), "is_query": lit(is_query)})
    )


def _search_shard(cell: pa.Table, k: int, relaxation: float) -> pa.Table:
    query_rows = cell.filter(cell["is_query"])
    index_rows = cell.filter(pc.invert(cell["is_query"]))
    if not len(query_rows) or not len(index_rows):
        return _FOUND.empty_table()
    (query_ids, queries), (ids, vectors) = _deduplicate_by_id(
        query_rows
    ), _deduplicate_by_id(index_rows)
    keep_idx = _within_duplicate_limit(vectors, k + 1)
    ids, vectors = ids[keep_idx], vectors[keep_idx]
    self_ranges = np.column_stack(
        [ids.searchsorted(query_ids, side) for side in ("left", "right")]
    )
    top_k = VantageTree(vectors).search(queries, self_ranges, k, relaxation)
    query_idx, slot = np.nonzero(top_k.rows >= 0)
    return pa.table(
        [
            query_ids[query_idx],
            ids[top_k.rows[query_idx, slot]],
            top_k.scores[query_idx, slot],
        ],
        _FOUND,
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    _, first_idx = np.unique(
        np.column_stack([ids, _factorize_vectors(vectors)]), axis=0, return_index=True
    )
    return ids[first_idx], vectors[first_idx]


def _within_duplicate_limit(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct vector.

    Identical vectors tie on score, so later duplicates can never reach a query's top k.
    """
    codes = _factorize_vectors(vectors)
    order = np.argsort(codes, kind="stable")
    duplicate_rank = np.arange(len(codes)) - codes[order].searchsorted(codes[order])
    return np.sort(order[duplicate_rank < max_copies])


def _factorize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return an integer code for each vector, with identical vectors sharing a code."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    return np.unique(row_bytes, return_inverse=True)[1]
