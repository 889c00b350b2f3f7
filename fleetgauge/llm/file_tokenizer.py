"""Batch tokenization with a Hugging Face ``tokenizer.json`` file."""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetgauge.llm.batches import lengths_to_offsets
from fleetgauge.llm.token_ids import ID_TYPE, WordEncoder
from fleetgauge.llm.words import split_words

Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The pipeline that CLIP-style tokenizers use to lowercase text and split it into words.
_WORDWISE_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# That pipeline maps each Latin-1 letter independently and splits off trailing ASCII punctuation.
_PLAIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = "[[:punct:]]"
_PUNCTUATED_WORD = f"^{_PLAIN_WORD}{_PUNCTUATION}*$"


def load_tokenizer(tokenizer_json: str) -> Tokenize:
    """Return a function that maps texts to a flat array of token ids and per-text offsets.

    ``tokenizer_json`` is the file's content. The ids match those of the tokenizers library, without
    added special tokens, padding or truncation. If the tokenizer is known to encode words
    independently, each distinct word is encoded only once, which is many times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return (
        _make_word_tokenizer
        if _is_wordwise(json.loads(tokenizer_json))
        else _make_text_tokenizer
    )(tokenizer)


def _is_wordwise(config: dict) -> bool:
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    never_split = all(
        token.startswith("<") and token.split() == [token] for token in added_tokens
    )
    return (
        never_split
        and {step: config.get(step) for step in _WORDWISE_PIPELINE}
        == _WORDWISE_PIPELINE
    )


def _make_text_tokenizer(tokenizer: Tokenizer) -> Tokenize:
    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    return tokenize


def _make_word_tokenizer(tokenizer: Tokenizer) -> Tokenize:
    tokenize_word = tokenizer.model.tokenize
    is_plain = re.compile(_PLAIN_WORD).fullmatch
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        code: pre_tokenize(normalize(chr(code)))[0][0]
        for code in range(256)
        if is_plain(chr(code))
    }

    def encode_uncached(words: list[str]) -> Iterator[Sequence[int]]:
        for word in words:
            if is_plain(word):
                yield [token.id for token in tokenize_word(word.translate(char_map))]
            else:
                yield _encode_text(tokenizer, word)

    encode_words = WordEncoder(encode_uncached)

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocab = words.vocabulary
        separated = pc.replace_substring_regex(
            pc.ascii_lower(vocab), f"{_PUNCTUATION}+$", r" \0"
        )
        is_splittable = pc.match_substring_regex(vocab, _PUNCTUATED_WORD)
        parts = split_words(pc.if_else(is_splittable, separated, vocab))
        return encode_words(words.split_further(parts)[0])

    return tokenize


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode a single text. The batch API would start one thread per core in every task."""
    return tokenizer.encode(text, add_special_tokens=False).ids
