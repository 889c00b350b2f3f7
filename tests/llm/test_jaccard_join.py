import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import jaccard_join, queries, shingle_profiles, signature_tree
from fleetgauge.llm.batches import lengths_to_offsets
from fleetgauge.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from fleetgauge.llm.signature_tree import SignatureJoin
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, row_counts, make_df, generate_text


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def are_similar(a: frozenset, b: frozenset, threshold: float = 0.75) -> bool:
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def groups_by_brute_force(
    rows: list[tuple], width: int = 5, threshold: float = 0.75
) -> Counter:
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and are_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return Counter(
        (row[0], len(shingle_set), min_id_by_label.get(label))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def generate_near_duplicates(seed: int, count: int) -> list[tuple]:
    """Generate documents by editing or truncating earlier ones. Many share a common heading."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + n, rng.choice([3, 12, 70, 70])).split() for n in range(8)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        words[rng.randrange(len(words))] = rng.choice(["x", "y", f"new{len(texts)}"])
        texts.append(words[rng.choice([0, 0, 0, len(words) // 8]) :])
    ids = rng.sample(range(10 * count), count)
    headings = [rng.choice(["", generate_text(99, 9)]) for _ in texts]
    return [
        (n, " ".join([heading, *words]))
        for n, heading, words in zip(ids, headings, texts)
    ]


def make_signature_join(
    token_sets: list[set], threshold: Fraction = Fraction(3, 4)
) -> SignatureJoin:
    sizes = np.array(list(map(len, token_sets)))
    tokens = np.array(
        [token for token_set in token_sets for token in token_set], np.uint64
    )
    return SignatureJoin(tokens, lengths_to_offsets(sizes), sizes, threshold)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=40),
    st.sampled_from([0.3, 0.75, 1.0]),
    st.sampled_from([0, 32]),
)
def test_signature_join_finds_all_pairs_despite_bit_collisions(
    block_sets, threshold, bits
):
    token_sets = [
        {37 * block + n for block in blocks for n in range(3 + 4 * block)}
        for blocks in block_sets
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(signature_tree, "BITS_PER_TOKEN", bits)
        join = make_signature_join(token_sets, Fraction(str(threshold)))
    indices = np.arange(len(token_sets))
    expected = [
        p
        for p in combinations(indices, 2)
        if are_similar(token_sets[p[0]], token_sets[p[1]], threshold)
    ]

    def find_pairs(left, right):
        return sorted((min(a, b), max(a, b)) for a, b, _ in join.links(left, right))

    assert find_pairs(indices, indices) == expected
    assert find_pairs(indices[:3], indices[3:]) == [
        (a, b) for a, b in expected if a < 3 <= b
    ]


def test_signature_join_prunes_dissimilar_sets():
    token_sets = [
        set(range(100 * (n // 2), 100 * (n // 2) + 60 + n % 2)) for n in range(400)
    ]
    indices = np.arange(400)
    assert (
        len(list(make_signature_join(token_sets).candidates(indices, indices)))
        < 400 * 399 / 2 / 50
    )


def test_groups_match_reference_sql(spark, corpus_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)
    assert_same_table(queries.near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(5, 0.75, 2**18), (3, 0.8, 600)]
)
def test_transitive_near_duplicates_match_brute_force(
    spark, monkeypatch, width, threshold, tile
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    rows = generate_near_duplicates(width, 400)
    groups_df = similarity_groups(make_df(spark, rows), width, threshold)
    assert row_counts(groups_df) == groups_by_brute_force(rows, width, threshold)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 900)
    rows = generate_near_duplicates(11, 200)
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    pairs_df, members_df = similar_pairs(make_df(spark, rows))
    assert row_counts(members_df) == Counter(
        (doc_id, min_id_by_shingles[shingles(text)]) for doc_id, text in rows
    )
    assert row_counts(pairs_df) == Counter(
        (
            *sorted((min_id_by_shingles[a], min_id_by_shingles[b])),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(min_id_by_shingles, 2)
        if are_similar(a, b)
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark, odd_documents):
    boundary_rows = [
        (20, "a b c d e f g"),
        (21, "a b c d e f g h"),
        (22, "a b c d e f"),
        (23, "É"),
        (24, "é"),
    ]
    documents_df = odd_documents.unionByName(
        make_df(spark, boundary_rows), allowMissingColumns=True
    )
    actual = row_counts(similarity_groups(documents_df))
    assert actual == groups_by_brute_force(EDGE_CASE_DOCUMENTS + boundary_rows)
    assert {
        (21, 4, 20),
        (22, 2, 22),
        (2, 0, 2),
        (6, 76, 5),
        (None, 76, 5),
        (24, 1, 24),
    } <= set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    duplicates = Counter(
        [
            (5, generate_text(1, 80)),
            (6, generate_text(1, 80).upper()),
            (None, generate_text(1, 80)),
        ]
    )
    assert deduplicated_df.columns == odd_documents.columns
    assert (
        row_counts(deduplicated_df, "doc_id", "text")
        == Counter(EDGE_CASE_DOCUMENTS) - duplicates
    )


def test_hot_keys_are_deduplicated_without_changing_groups(spark, monkeypatch):
    monkeypatch.setattr(shingle_profiles, "CHUNK_BYTES", 8_000)
    distinct_rows = generate_near_duplicates(5, 60)
    hot_rows = [
        distinct_rows[-1],
        (None, distinct_rows[-2][1]),
        (7_000, generate_text(70, 40)),
        (None, None),
    ]
    rows = distinct_rows + hot_rows * 150
    documents_df = make_df(spark, rows)
    assert shingle_profiles.prepare_texts(documents_df).thinned.count() == len(
        set(rows)
    )
    assert row_counts(similarity_groups(documents_df)) == groups_by_brute_force(rows)
    assert row_counts(drop_near_duplicates(documents_df)) == row_counts(
        drop_near_duplicates(documents_df.distinct())
    )


def test_handles_empty_input_and_rejects_invalid_threshold(no_documents):
    assert similarity_groups(no_documents).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        similarity_groups(no_documents, threshold=0)
