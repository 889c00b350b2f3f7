"""Compute the text metrics used by the quality rules from a single tokenization pass."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fleetgauge.llm.batches import lengths_to_offsets, apply_kernel, sanitize_text
from fleetgauge.llm.words import Words, split_words

# Words are delimited by ASCII whitespace, and lines by line feeds.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words in a window of three words that occurs more than once",
    "n_lines": "lines that hold a word",
    "n_alpha_words": "words that hold a letter",
    "n_upper_words": "words of several characters with capitals and no small letters",
    "n_distinct_words": "different words",
}

_SYMBOL = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def measure_text(column: str = "text") -> Column:
    """Return a struct of the `MEASURES` for a text column. All fields are 0 for null or empty text."""
    fields = ", ".join(f"{name}: bigint" for name in MEASURES)
    return apply_kernel(
        sanitize_text(column), f"struct<{fields}>", lambda: _measure_batch
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    is_uppercase = pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(word_lengths, 1))
    doc_word_codes = _factorize_pairs(words.owners(), words.codes)

    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(
        line_lists.flatten(), lengths_to_offsets(line_lists.value_lengths().to_numpy())
    )
    has_word = _expand_to_words(
        lines, pc.match_substring_regex(lines.vocabulary, _WORD_CHARACTER)
    )
    is_first_occurrence = _is_first_occurrence(
        _factorize_pairs(lines.owners(), lines.codes)
    )

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(_expand_to_words(words, vocab_values))

    measures = {
        "n_words": words.counts,
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, _SYMBOL)),
        "n_dup_lines": lines.totals(has_word & ~is_first_occurrence),
        "n_repeat_words": words.totals(_in_repeated_window(words, doc_word_codes)),
        "n_lines": lines.totals(has_word),
        "n_alpha_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(is_uppercase),
        "n_distinct_words": words.totals(_is_first_occurrence(doc_word_codes)),
    }
    return pa.StructArray.from_arrays(
        [measures[name] for name in MEASURES], list(MEASURES)
    )


def _expand_to_words(words: Words, vocab_values: pa.Array) -> np.ndarray:
    return vocab_values.to_numpy(zero_copy_only=False)[words.codes]


def _in_repeated_window(words: Words, doc_word_codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. A trigram can repeat in a text only if all its words do."""
    doc_indices = words.owners()
    is_repeated = np.bincount(doc_word_codes)[doc_word_codes] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (doc_indices[:-2] == doc_indices[2:])
    )
    ngram_codes = doc_word_codes[starts]
    for offset in (1, 2):
        ngram_codes = _factorize_pairs(ngram_codes, words.codes[starts + offset])
    starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    mask = np.zeros(len(doc_indices), dtype=bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as an integer, numbered from 0 in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
