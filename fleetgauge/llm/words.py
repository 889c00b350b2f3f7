"""Vectorized tokenization, dictionary-encoded so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetgauge.llm.batches import lengths_to_offsets, packed, unpack_arrays

# Matches a standalone token: a run of punctuation, or one character of a script without spaces.
_STANDALONE_TOKEN_PATTERN = r"[^\pL\pM\pN]+|[\p{Han}\p{Hiragana}\p{Katakana}]"

# 2^64 divided by the golden ratio, the standard multiplier for 64-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Encoded texts: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode ``words``, with text boundaries given by ``offsets``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's slice of ``values``, given by ``offsets``.

        Returns the concatenated slices and each word's offset into them.
        """
        return unpack_arrays(packed(values, offsets).take(self.codes), values.dtype)

    def split_further(self, subwords: "Words") -> tuple["Words", np.ndarray]:
        """Return the texts split into their vocabulary's ``subwords``, and each word's offset."""
        codes, word_offsets = self.expand(subwords.codes, subwords.offsets)
        return (
            Words(subwords.vocabulary, codes, word_offsets[self.offsets]),
            word_offsets,
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Words.of(
        word_lists.flatten(), lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    empty_indices = np.flatnonzero(
        words.codes == pc.index(words.vocabulary, "").as_py()
    )
    offsets = words.offsets - np.searchsorted(empty_indices, words.offsets)
    return Words(words.vocabulary, np.delete(words.codes, empty_indices), offsets)


def split_tokens(words: Words) -> tuple[Words, np.ndarray]:
    """Return lowercase tokens, with punctuation split off, and each word's token offset."""
    spaced = pc.replace_substring_regex(
        words.vocabulary, _STANDALONE_TOKEN_PATTERN, r" \0 "
    )
    return words.split_further(split_words(pc.utf8_lower(spaced)))


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + next_hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, and their offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none
    if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, text_ids = words.hashes(), words.owners()
    remaining = words.offsets[text_ids + 1] - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, width):
        extended = extend_hashes(shingles[:-step], hashes[step:])
        np.copyto(shingles[:-step], extended, where=remaining[:-step] > step)

    is_complete = remaining >= np.minimum(words.counts, width)[text_ids]
    shingles = shingles[is_complete]
    text_ids = text_ids[is_complete]
    for text_shingles in np.split(
        shingles, lengths_to_offsets(words.totals(is_complete))[1:-1]
    ):
        text_shingles.sort()
    is_first = np.ones(len(shingles), dtype=bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_first], lengths_to_offsets(
        np.bincount(text_ids[is_first], minlength=len(texts))
    )
