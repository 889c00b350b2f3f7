import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import batches, packing, queries
from fleetgauge.llm.file_tokenizer import load_tokenizer
from fleetgauge.llm.packing import (
    assemble_sequences,
    balance_windows,
    difference,
    assign_spans,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    make_df,
    generate_text,
    read_stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    "it",
    "'S",
    "'ll",
    "É",
    "J",
    "̌",
    "Σ",
    "ß",
    "1",
    ".",
    "!?",
    "'",
    "<|",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    return [
        (doc_id, start, len(ids), ids[start : start + capacity].tobytes())
        for (doc_id, _), ids in zip(rows, token_arrays)
        for start in range(0, len(ids), capacity)
    ]


def contiguous_sequence_lengths(pieces: list) -> list[int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def test_differencing_matches_known_partitions():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [load for load, _ in difference(lengths, 2)] == [14, 16]
    assert [load for load, _ in difference(lengths, 3)] == [8, 11, 11]


def test_window_count_increases_until_no_window_overflows():
    assert len(balance_windows([6, 6, 6], 10)) == 3
    assert len(balance_windows([5, 5, 5, 5, 10], 10)) == 3


@pytest.mark.parametrize("seed", range(3))
def test_typical_lengths_pack_within_one_window_of_lower_bound(seed):
    lengths = (
        np.random.default_rng(seed).lognormal(6.4, 0.9, 3000).astype(int) % 4096 + 1
    )
    windows = balance_windows(lengths.tolist(), 4096)
    assert max(lengths[window].sum() for window in windows) <= 4096
    assert len(windows) <= -(-lengths.sum() // 4096) + 1


def test_items_over_half_capacity_pack_without_retry(monkeypatch):
    window_counts = []

    def difference_spy(lengths, count):
        window_counts.append(count)
        return difference(lengths, count)

    monkeypatch.setattr(packing, "difference", difference_spy)
    assert len(balance_windows([2049] * 500, 4096)) == 500
    assert window_counts == [500]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)))
def test_each_item_is_assigned_to_one_window_within_capacity(lengths):
    windows = balance_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)), st.integers(0, 2))
def test_each_token_is_assigned_once_when_window_count_is_capped(
    lengths, spare_windows
):
    max_windows = -(-sum(lengths) // 50) + spare_windows
    spans = assign_spans(balance_windows(lengths, 50, max_windows), lengths, 50)
    tokens = sorted(
        (span.item, span.start + n) for span in spans for n in range(span.length)
    )
    assert tokens == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    window_lengths = Counter()
    for span in spans:
        assert span.offset == window_lengths[span.window] and span.window < max_windows
        window_lengths[span.window] += span.length
    assert max(window_lengths.values(), default=0) <= 50


def test_rejects_too_few_windows():
    with pytest.raises(ValueError, match="too few"):
        assign_spans([[0, 1]], [6, 6], 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    tokenize = load_tokenizer((tokenizer_dir / name).read_text())

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
    def assert_matches_reference(text):
        ids, _ = tokenize(pa.array([text]))
        assert (
            ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_reference()


def test_packs_entire_corpus_with_minimal_padding(spark, corpus_dir, tokenizer_file):
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), num_tokens)
        for doc_id, start, num_tokens, ids in expected_pieces(
            rows, tokenizer_file, 4096
        )
    )
    sequence_lengths = contiguous_sequence_lengths(pieces)
    assert max(sequence_lengths) <= 4096
    assert sum(sequence_lengths) > 0.995 * 4096 * len(sequence_lengths)


def test_packs_edge_case_rows_across_pools(odd_documents, tokenizer_file, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    monkeypatch.setattr(packing, "POOL_TOKENS", 300)
    pieces = pack_documents(
        odd_documents, tokenizer_file, end_id=2, capacity=256
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    )
    assert actual == Counter(expected_pieces(EDGE_CASE_DOCUMENTS, tokenizer_file, 256))
    assert max(contiguous_sequence_lengths(pieces)) == 256


@pytest.mark.parametrize(("spare_windows", "sequences"), [(0.005, 103), (None, 200)])
def test_packs_duplicates_just_over_half_capacity(
    spark, tokenizer_file, spare_windows, sequences
):
    rows = [(n, " ".join("abcdefgh" * 8)) for n in range(200)]
    documents_df = make_df(spark, rows).coalesce(1)
    pieces = pack_documents(
        documents_df, tokenizer_file, 2, 128, spare_windows
    ).collect()
    sequence_lengths = contiguous_sequence_lengths(pieces)
    assert len(sequence_lengths) == sequences and max(sequence_lengths) <= 128
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (len(reassembled[piece.doc_id]), len(piece.ids)) == (
            4 * piece.start,
            4 * piece.length,
        )
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {
        n: ids for n, _, _, ids in expected_pieces(rows, tokenizer_file, 128)
    }


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_file):
    rows = [(n % 40, generate_text(n, 10)) for n in range(60)]
    forward_df, reversed_df = (
        pack_documents(make_df(spark, ordered_rows).coalesce(1), tokenizer_file, 2, 128)
        for ordered_rows in (rows, rows[::-1])
    )
    assert row_counts(forward_df) == row_counts(reversed_df)


def test_assemble_sequences_concatenates_and_right_pads(spark, tokenizer_file):
    pieces_df = pack_documents(
        make_df(spark, [(1, "a"), (2, None)]).coalesce(1), tokenizer_file, 2, 5
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=7, capacity=5).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert (ids, sequence.lengths) in [
        ([320, 2, 2, 7, 7], [2, 1]),
        ([2, 320, 2, 7, 7], [1, 2]),
    ]


def test_handles_empty_input_without_shuffle(no_documents, tokenizer_file, capsys):
    pieces_df = pack_documents(no_documents, tokenizer_file, 2)
    pieces_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert pieces_df.count() == 0
