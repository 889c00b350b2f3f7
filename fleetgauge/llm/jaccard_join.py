"""Exact Jaccard similarity join of documents on word shingles, and its connected components.

Shingle sets are compared using signature trees, in tiles of bounded size. The steps below assign
sets to tiles without ever enumerating document pairs:

1. Identical sets are deduplicated into one node, and sets with too few shared shingles to match
   any other are pruned.
2. Similar sets must share a prefix shingle. Each node is assigned to the block (``home``) of the
   most typical node it shares one with, which co-locates near-duplicates with their original. A
   large block is split into tiles, and each tile is joined with itself and the block's leader node.
3. Each node then probes the tiles of every block where one of its prefix shingles occurs in a node
   not yet known to be connected to it. This finds every edge that step 2 missed.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetgauge.llm.batches import unpack_arrays
from fleetgauge.llm.shingle_profiles import prepare_texts, row_key, shingle_profiles
from fleetgauge.llm.signature_tree import SignatureJoin
from fleetgauge.plans.components import connected_components
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.workspace import store, store_and_count
from fleetgauge.session import overridden

# Approximate number of shingles on each side of a tile. Each set also adds a fixed overhead.
TILE_SHINGLES = 2**18
_SHINGLES_PER_SET = 128

_EDGES = "a bigint, b bigint"

# Every stage materializes its result, so its shuffle files can be cleaned up early.
_EARLY_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def similarity_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter document is a single shingle. Two documents match if their Jaccard similarity is at
    least ``threshold`` (inclusive). ``component_id`` is the smallest id in the connected component.

    Text that is null or has no words has no shingles and matches nothing. Rows with duplicate ids
    are treated as separate documents. ``component_id`` is null only if all ids in the group are.
    """
    return _assign_groups(documents, width, threshold).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group in `similarity_groups`.

    Rows with the same id and text are deduplicated. Otherwise, all texts without words are kept.
    """
    grouped = _assign_groups(documents, width, threshold)
    representatives = (
        grouped.filter(_document_sort_key() == col("first"))
        .select("doc_id", "row_key")
        .distinct()
    )
    rows = documents.select(
        struct("*").alias("row"), struct("doc_id", row_key()).alias("key")
    )
    keys = representatives.select(struct("doc_id", "row_key").alias("key"))
    # Spark drops extra duplicates before this shuffle, and the join reuses its partitioning.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(lit(0)))
    deduplicated = rows.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(keys, "key", "left_semi").select("row.*")


def similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

    Matching follows `similarity_groups`. Pairs have ``left_id``, ``right_id`` and ``similarity``,
    with each set identified by its smallest document id. The mapping gives that
    ``representative_id`` for every ``doc_id``. The pair count is quadratic in the number of
    near-duplicates, so prefer `similarity_groups` when it is sufficient.
    """
    with overridden(documents.sparkSession, _EARLY_CLEANUP):
        stages = _JoinStages(documents, width, threshold)
        sets = stages.classes.select("node", "size", "first.doc_id")
        pairs = (
            stages.links()
            .join(sets.toDF("a", "size_a", "id_a"), "a")
            .join(sets.toDF("b", "size_b", "id_b"), "b")
            .selectExpr(
                "if(id_a <= id_b, id_a, id_b) AS left_id",
                "if(id_a <= id_b, id_b, id_a) AS right_id",
                "shared / (size_a + size_b - shared) AS similarity",
            )
        )
        members = stages.with_first(stages.classes)
    return pairs, members.select(
        "doc_id", col("first.doc_id").alias("representative_id")
    )


def _assign_groups(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``size`` and ``first`` for every document.

    ``first`` is the smallest `_document_sort_key` in the document's group.
    """
    with overridden(documents.sparkSession, _EARLY_CLEANUP):
        stages = _JoinStages(documents, width, threshold)
        components = connected_components(stages.spanning_links()).toDF(
            "node", "component"
        )
        classes = stages.classes.select("node", "fingerprint", "copies", "first")
        classes = store(classes.join(components, "node", "left"), "classes")
        matched = classes.filter("component IS NOT NULL")
        groups = matched.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("n")
        )
        matched = join_group_facts(
            matched.drop("first"), groups, ["component"], "n", "node"
        )
        return stages.with_first(
            classes.filter("component IS NULL").unionByName(matched.drop("n"))
        )


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")


class _JoinStages:
    """Materialized stages shared by all outputs of the join.

    ``classes`` has one row per distinct set that may have duplicates or matches. A tile assignment
    places a ``node`` in a tile (``home``, ``part``, ``wave``) on the probe side (``is_guest``), the
    build side (``is_host``) or both. Nodes with the same ``label`` are known to be connected.
    """

    def __init__(self, documents: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = prepare_texts(documents)
        self._profiles = store(
            shingle_profiles(self._texts, width, self._threshold), "profiles"
        )
        self.classes = store(self._collapse_copies(), "sets")
        self._sets = self.classes.filter("shingles IS NOT NULL")
        self._residents = store(
            _assign_buckets(store(self._homes(), "homes"), "part", "parts"), "residents"
        )

    def spanning_links(self) -> DataFrame:
        """Return a much smaller edge set (``a``, ``b``) with the same components as `links`."""
        local_edges = store(
            self._in_tiles(self._home_seats(), _merge_tile_components, _EDGES), "edges"
        )
        labels = local_edges.groupBy(col("a").alias("node")).agg(
            F.max("b").alias("label")
        )
        labelled = self._residents.join(labels, "node", "left")
        labelled = store(
            labelled.withColumn("label", coalesce("label", "node")), "residents"
        )
        assignments = self._visiting_seats(labelled)
        return local_edges.union(
            self._in_tiles(assignments, _merge_tile_components, _EDGES)
        )

    def links(self) -> DataFrame:
        """Return every pair of similar nodes (``a``, ``b``) with its ``shared`` shingle count."""
        probe_assignments = self._visiting_seats(
            self._residents.withColumn("label", col("node"))
        )
        assignments = self._home_seats().unionByName(probe_assignments)
        return self._in_tiles(
            assignments, _find_tile_edges, f"{_EDGES}, shared bigint"
        ).distinct()

    def with_first(self, classes: DataFrame) -> DataFrame:
        """Return every document with its class's ``first``, defaulting to its own sort key."""
        profiles = self._profiles.select("doc_id", "row_key", "size", "fingerprint")
        singletons = profiles.filter("fingerprint IS NULL").withColumn(
            "first", _document_sort_key()
        )
        representatives = classes.select("fingerprint", "copies", "first")
        members = join_group_facts(
            profiles, representatives, ["fingerprint"], "copies", "row_key"
        )
        return self._texts.restored(
            singletons.unionByName(members.drop("copies")).drop("fingerprint")
        )

    def _collapse_copies(self) -> DataFrame:
        # A set has no match candidates if its prefix shingles occur only in its own duplicates.
        has_candidates = F.max("prefix_frequency") > count("*")
        return (
            self._profiles.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                count("*").alias("copies"),
                F.min(_document_sort_key()).alias("first"),
                F.max("node").alias("node"),
                F.max("size").alias("size"),
                when(has_candidates, first("prefix", ignorenulls=True)).alias("prefix"),
                when(has_candidates, first("shingles", ignorenulls=True)).alias(
                    "shingles"
                ),
            )
        )

    def _homes(self) -> DataFrame:
        postings = self._sets.select("node", "size", explode("prefix").alias("token"))
        leaders = (
            postings.groupBy("token")
            .agg(F.max("node").alias("leader"), count("*").alias("holders"))
            .filter("holders > 1")
        )
        return (
            join_group_facts(postings, leaders, ["token"], "holders", "node")
            .groupBy("node", "size")
            .agg(F.max("leader").alias("home"))
        )

    def _home_seats(self) -> DataFrame:
        node = explode(array("node", "home")).alias("node")
        return (
            self._residents.select("home", "part", node)
            .distinct()
            .selectExpr(
                "*",
                "-1L AS wave",
                "node AS label",
                "true AS is_guest",
                "true AS is_host",
            )
        )

    def _visiting_seats(self, block_members: DataFrame) -> DataFrame:
        columns = ["home", "part", "wave", "node", "label"]
        probes, probe_count = store_and_count(self._visits(block_members), "visits")
        if not probe_count:
            return self._home_seats().limit(0)
        probes = store(_assign_buckets(probes, "wave", "waves"), "visits")
        probe_side = probes.withColumn("part", _explode_range("parts")).select(*columns)
        probed_blocks = probes.groupBy("home").agg(
            F.max("waves").alias("waves"),
            (F.max("parts") * (TILE_SHINGLES // _SHINGLES_PER_SET)).alias(
                "most_residents"
            ),
        )
        build_side = join_group_facts(
            block_members, probed_blocks, ["home"], "most_residents", "node"
        )
        build_side = build_side.withColumn("wave", _explode_range("waves")).select(
            *columns
        )
        return probe_side.selectExpr("*", "true AS is_guest", "false AS is_host").union(
            build_side.selectExpr("*", "false", "true")
        )

    def _visits(self, block_members: DataFrame) -> DataFrame:
        """Find the blocks to probe. In a candidate pair, the node with the lower label probes.

        Positional filter: the overlap of two sets cannot exceed the number of tokens from their
        first shared token onward. ``reach`` is the size of the largest set for which that overlap
        still meets the threshold.
        """
        num = self._threshold.numerator
        denom = self._threshold.denominator
        postings = (
            self._sets.selectExpr(
                "node", "prefix", "octet_length(shingles) DIV 8 AS shared"
            )
            .join(block_members, "node")
            .select("*", posexplode("prefix").alias("place", "token"))
            .withColumn(
                "reach", expr(f"(shared - place) * {num + denom} DIV {num} - size")
            )
            .select("token", "node", "size", "reach", "label", "home", "parts")
        )
        block_stats = postings.groupBy("token", col("home").alias("there")).agg(
            count("*").alias("holders"),
            F.max("parts").alias("parts"),
            F.max("label").alias("top_label"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("top_reach"),
        )
        return (
            join_group_facts(
                postings.drop("parts"), block_stats, ["token"], "holders", "node"
            )
            .filter("label < top_label AND (home != there OR parts > 1)")
            .filter("least_size <= reach AND size <= top_reach")
            .select("node", "size", "label", col("there").alias("home"), "parts")
            .distinct()
        )

    def _in_tiles(
        self, assignments: DataFrame, tile_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        threshold = self._threshold

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            shingles, offsets = unpack_arrays(tile["shingles"], np.uint64)
            join = SignatureJoin(shingles, offsets, tile["size"].to_numpy(), threshold)
            probe_idx = np.flatnonzero(tile["is_guest"])
            build_idx = np.flatnonzero(tile["is_host"])
            return tile_fn(
                tile,
                join,
                probe_idx,
                probe_idx if np.array_equal(probe_idx, build_idx) else build_idx,
            )

        tile_rows = assignments.join(
            self._sets.select("node", "size", "shingles"), "node"
        )
        return tile_rows.groupBy("home", "part", "wave").applyInArrow(join_tile, schema)


def _assign_buckets(nodes: DataFrame, bucket_col: str, count_col: str) -> DataFrame:
    """Hash each block's nodes into tile-sized buckets, adding the bucket index and bucket count."""
    load = F.sum(least(col("size") + _SHINGLES_PER_SET, lit(TILE_SHINGLES)))
    bucket_counts = nodes.groupBy("home").agg(
        count("*").alias("n"), ceil(load / TILE_SHINGLES).alias(count_col)
    )
    joined = join_group_facts(nodes, bucket_counts, ["home"], "n", "node").drop("n")
    return joined.withColumn(bucket_col, pmod(xxhash64("node"), col(count_col)))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _merge_tile_components(
    tile: pa.Table, join: SignatureJoin, probe_idx: np.ndarray, build_idx: np.ndarray
) -> pa.Table:
    initial_labels = tile["label"].to_numpy()
    labels, first_idx = np.unique(initial_labels, return_index=True)
    merged = join.merged_labels(initial_labels, probe_idx, build_idx)[first_idx]
    return pa.table({"a": labels[labels != merged], "b": merged[labels != merged]})


def _find_tile_edges(
    tile: pa.Table, join: SignatureJoin, probe_idx: np.ndarray, build_idx: np.ndarray
) -> pa.Table:
    left, right, shared = (
        np.array(list(join.links(probe_idx, build_idx)), np.int64).reshape(-1, 3).T
    )
    a, b = np.sort(tile["node"].to_numpy()[[left, right]], axis=0)
    return pa.table({"a": a, "b": b, "shared": shared}).filter(a != b)
