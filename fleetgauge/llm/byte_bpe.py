"""Byte-level BPE tokenization from a ranks file, producing the same token ids as tiktoken.

A regex splits each text into pre-tokens, which are encoded in two tiers. Pre-tokens that are in
the vocabulary are looked up with a minimal perfect hash. The rest are merged from their bytes,
lowest rank first, using a heap over a linked list: O(n log n) even for a megabyte without a space.
Each task encodes its own rows, so there is no shuffle.
"""

from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fleetgauge.llm.batches import (
    Kernel,
    lengths_to_offsets,
    packed,
    apply_kernel,
    unpack_arrays,
    sanitize_text,
)
from fleetgauge.llm.perfect_hash import PerfectHash
from fleetgauge.llm.token_ids import ID_TYPE, WordEncoder
from fleetgauge.llm.words import Words

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Encodes and decodes columns. Token ids are packed as described in `fleetgauge.llm.token_ids`.

    Special tokens are treated as ordinary text. Null or empty text produces no ids, and duplicate
    rows are preserved.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._whole_tokens = PerfectHash(ranks)
        self._pattern = pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of ``text``."""
        return documents.withColumn(
            "ids", apply_kernel(sanitize_text(), "binary", self._encoder)
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column. Nulls yield empty bytes; unknown ids raise."""
        ids = coalesce("ids", lit(b""))
        return encoded.withColumn("decoded", apply_kernel(ids, "binary", self._decoder))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Run `encode` followed by `decode` in a single Python process per task."""

        def make_kernel() -> Kernel:
            encode, decode = self._encoder(), self._decoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        result = apply_kernel(
            sanitize_text(), "struct<ids: binary, decoded: binary>", make_kernel
        )
        return documents.withColumn("ids", result).withColumns(
            {"decoded": col("ids")["decoded"], "ids": col("ids")["ids"]}
        )

    def _encoder(self) -> Kernel:
        encode_words = WordEncoder(self._encode_pre_tokens)
        return lambda texts: packed(*encode_words(_pre_tokenize(texts, self._pattern)))

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> Iterator[Sequence[int]]:
        pieces = [pre_token.encode() for pre_token in pre_tokens]
        for piece, rank in zip(pieces, self._whole_tokens.lookup(pieces).tolist()):
            yield (rank,) if rank >= 0 else merge_bytes(piece, self._ranks)

    def _decoder(self) -> Kernel:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.large_binary())

        def decode(packed_ids: pa.Array) -> pa.Array:
            ids, offsets = unpack_arrays(packed_ids, ID_TYPE)
            pieces = tokens.take(np.minimum(ids, len(tokens) - 1))
            if pieces.null_count:
                raise ValueError("Some ids are not in the vocabulary.")
            content, piece_offsets = unpack_arrays(pieces, np.uint8)
            return packed(content, piece_offsets[offsets])

        return decode


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token and return its ids. Rank ties go to the leftmost pair.

    Segments form a doubly linked list indexed by start offset. A heap entry is stale once the end
    offset of either of its segments has changed.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(piece[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], prev_starts[end] = end, 0, left
        if left and (rank := get_rank(piece[prev_starts[left] : end])) is not None:
            heappush(heap, (rank, prev_starts[left], left, end))
        if end < size and (rank := get_rank(piece[left : ends[end]])) is not None:
            heappush(heap, (rank, left, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _pre_tokenize(texts: pa.Array, pattern: str) -> Words:
    """Split texts into pre-tokens, running the regex only once per distinct chunk of text."""
    content, text_offsets = unpack_arrays(texts, np.uint8)
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    if pattern == SPLIT_PATTERN:
        # Safe to split here: this pattern never matches across a visible character and then a space.
        is_visible = (content > ord(" ")) & (content <= ord("~"))
        is_boundary[1:-1] = is_visible[:-1] & (content[1:] == ord(" "))
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = Words.of(
        packed(content, bounds).view(pa.string()), bounds.searchsorted(text_offsets)
    )

    distinct_chunks = chunks.vocabulary.to_numpy(zero_copy_only=False)
    find_matches = regex.compile(pattern).finditer
    matches = [[match[0] for match in find_matches(chunk)] for chunk in distinct_chunks]
    pre_tokens = pa.array(list(chain.from_iterable(matches)), pa.string())
    return chunks.split_further(
        Words.of(pre_tokens, lengths_to_offsets(list(map(len, matches))))
    )[0]
