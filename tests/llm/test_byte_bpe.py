import hashlib
from base64 import b64decode
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from fleetgauge.llm import queries
from fleetgauge.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, merge_bytes
from fleetgauge.llm.perfect_hash import PerfectHash
from fleetgauge.llm.token_ids import ids_as_array
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, row_counts, make_df, read_stored_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = (tokenizer_dir / "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def bpe(ranks):
    return ByteBpe(ranks)


def reference_encoder(ranks: dict, pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def collect_token_ids(df) -> Counter:
    return Counter(
        (n, tuple(ids)) for n, ids in df.select("doc_id", ids_as_array()).collect()
    )


@settings(deadline=None)
@given(
    st.sets(st.binary(max_size=4), min_size=1, max_size=200),
    st.lists(st.binary(max_size=4)),
)
def test_perfect_hash_lookup_matches_dict(keys, extra_keys):
    entries = {key: 3 * index for index, key in enumerate(keys)}
    lookup_keys = [*keys, *extra_keys]
    assert PerfectHash(entries).lookup(lookup_keys).tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


def test_merges_lowest_rank_first_then_leftmost():
    ranks = {**BYTE_RANKS, b"aa": 300, b"bc": 301, b"ab": 302, b"aaaa": 303}
    assert merge_bytes(b"abc", ranks) == [97, 301]
    assert merge_bytes(b"aaaaaaa", ranks) == [303, 300, 97]


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, ranks):
    encode = reference_encoder(ranks)
    expected = Counter()
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array(encode(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert row_counts(queries.bpe_round_trip(spark, corpus_dir)) == expected


def test_encodes_whitespace_contractions_and_unicode(spark, bpe, ranks):
    rng = np.random.default_rng(1)
    encode = reference_encoder(ranks)
    fragments = [*"   \n\t\r\xa0\x85\x1c　​.!é世🙂٣́", "'s", "'LL", "'", "the", "12"]
    rows = [(n, "".join(rng.choice(fragments, n % 40))) for n in range(2000)]
    assert collect_token_ids(bpe.encode(make_df(spark, rows))) == Counter(
        (n, tuple(encode(t))) for n, t in rows
    )


def test_custom_pattern_with_token_unreachable_by_merges(spark):
    ranks = {**BYTE_RANKS, b"a b": 256, b"cc": 257}
    pattern = r"(a|c)[^,]*|,"
    encoded_df = ByteBpe(ranks, pattern).encode(make_df(spark, [(1, "a b,ccc a b")]))
    assert collect_token_ids(encoded_df) == {
        (1, tuple(reference_encoder(ranks, pattern)("a b,ccc a b"))): 1
    }


def test_handles_edge_case_rows_and_empty_input(
    bpe, ranks, odd_documents, no_documents
):
    encoded_df = bpe.encode(odd_documents)
    encode = reference_encoder(ranks)
    assert collect_token_ids(encoded_df) == Counter(
        (n, tuple(encode(text or ""))) for n, text in EDGE_CASE_DOCUMENTS
    )
    expected = Counter((n, (text or "").encode()) for n, text in EDGE_CASE_DOCUMENTS)
    assert row_counts(bpe.decode(encoded_df), "doc_id", "decoded") == expected
    assert row_counts(bpe.round_trip(odd_documents), "doc_id", "decoded") == expected
    assert bpe.round_trip(no_documents).count() == 0


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, bpe):
    unknown_ids_df = spark.range(1).select(
        lit(np.array([70_000], "<u4").tobytes()).alias("ids")
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(unknown_ids_df).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
