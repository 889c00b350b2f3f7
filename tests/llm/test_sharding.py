import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.sharding import (
    Placement,
    assign_shards,
    pack_by_shard_count,
    pack_by_capacity,
    plan_by_block,
)
from fleetgauge.llm.sorted_set import SortedSet
from fleetgauge.plans import skew
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, row_counts, make_df, read_stored_rows


def shard_loads(placements) -> Counter:
    loads = Counter()
    for size, num_groups, shard in placements:
        loads[shard] += size * num_groups
    return loads


def validate_and_get_shard_sizes(assignments: list, input_rows: list[tuple]) -> Counter:
    """Check completeness, slot contiguity and duplicate co-location; return bytes per shard."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    expected = Counter(
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    )
    assert Counter(row[:3] for row in assignments) == expected
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in contents}
    )
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_loads((row.size, 1, row.shard) for row in assignments)


@given(st.lists(st.integers(0, 40)))
def test_sorted_set_matches_builtin_set(keys):
    sorted_set, reference = SortedSet(), set()
    for key in keys:
        (sorted_set.remove if key in reference else sorted_set.add)(key)
        reference ^= {key}
        assert sorted_set.largest() == max(reference, default=None)
        assert sorted_set.ceiling(key) == min(
            (other for other in reference if other >= key), default=None
        )


def test_sorted_set_handles_ascending_inserts_beyond_recursion_limit():
    sorted_set = SortedSet()
    for key in range(5000):
        sorted_set.add(key)
    assert (sorted_set.ceiling(-1), sorted_set.largest()) == (0, 4999)


@given(st.lists(st.integers(1, 3) | st.integers(1, 300)))
def test_block_plan_maps_positions_to_shards_with_bounded_fanout(run_lengths):
    plan, stride = plan_by_block(
        [Placement(7, num_groups, n) for n, num_groups in enumerate(run_lengths)]
    )
    blocks = defaultdict(list)
    for row in plan.to_pylist():
        blocks[row["block"]].append(row)
    candidates = [
        (n + 1, row) for n in range(sum(run_lengths)) for row in blocks[n // stride]
    ]
    matched_shards = [
        row["shard"]
        for position, row in candidates
        if row["after"] < position <= row["last"]
    ]
    assert matched_shards == [
        shard for shard, num_groups in enumerate(run_lengths) for _ in range(num_groups)
    ]
    assert len(candidates) <= 2 * (sum(run_lengths) + len(run_lengths))


@given(st.lists(st.integers(1, 25)))
def test_pack_by_capacity_matches_best_fit_decreasing(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_shards = [
            shard for shard, load in enumerate(loads) if load + size <= 20
        ]
        if candidate_shards:
            loads[max(candidate_shards, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    assert shard_loads(pack_by_capacity(Counter(sizes).items(), 20)) == dict(
        enumerate(loads)
    )


@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3000), min_size=1), st.integers(1, 9)
)
def test_shard_sizes_differ_by_at_most_the_largest_group(sizes, num_shards):
    loads = shard_loads(pack_by_shard_count(Counter(sizes).items(), num_shards))
    shard_sizes = [loads[shard] for shard in range(num_shards)]
    assert sum(shard_sizes) == sum(sizes)
    assert max(shard_sizes) - min(shard_sizes) <= max(sizes)


def test_corpus_is_split_into_forty_balanced_shards(spark, large_corpus_dir):
    assignments = queries.balanced_shards(spark, large_corpus_dir).collect()
    loads = validate_and_get_shard_sizes(
        assignments, read_stored_rows(large_corpus_dir, "documents", "doc_id", "text")
    )
    assert sorted(loads) == list(range(40))
    assert max(loads.values()) < 1.002 * min(loads.values())


def test_hot_key_is_colocated_and_assignment_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 20)
    rows = [(n, f"{n if n % 3 else 0:04}") for n in range(300)]
    assignments = assign_shards(make_df(spark, rows), shards=5)
    assert sorted(
        validate_and_get_shard_sizes(assignments.collect(), rows).values()
    ) == [1000] * 4 + [2000]
    assert row_counts(
        assign_shards(make_df(spark, rows[::-1]).repartition(7), shards=5)
    ) == row_counts(assignments)


def test_assigns_shards_by_capacity_with_custom_group_key(spark):
    documents = make_df(
        spark, [(n, "x" * size) for n, size in enumerate([4, 3, 6, 4, 3])]
    )
    grouped = documents.selectExpr("*", "greatest(doc_id, 1) AS site")
    assignments = assign_shards(grouped, capacity=10, row_overhead=0, group_by="site")
    assert sorted(row_counts(assignments, "doc_id", "shard")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    assert (
        len(
            validate_and_get_shard_sizes(
                assign_shards(odd_documents, shards=4).collect(), EDGE_CASE_DOCUMENTS
            )
        )
        == 4
    )
    assert assign_shards(no_documents, shards=4).count() == 0
    with pytest.raises(ValueError, match="capacity or"):
        assign_shards(no_documents)
