"""Token IDs packed as byte strings of little-endian unsigned 32-bit integers.

Training jobs memory-map this format, and Spark can hash, slice and concatenate it natively.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from fleetgauge.llm.batches import packed, apply_kernel, unpack_arrays
from fleetgauge.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Size limit for each task's cache of encoded words and their token IDs.
MAX_CACHE_BYTES = 48 * 2**20


def ids_as_array(column: str = "ids") -> Column:
    """Unpack token IDs into an ``array<int>``. Null becomes an empty array."""

    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_arrays(packed_ids, "<i4")
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return apply_kernel(coalesce(column, lit(b"")), "array<int>", lambda: unpack_ids)


class WordEncoder:
    """Encode texts word by word, passing only uncached words to ``encode_new``."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_new = encode_new
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids, new_offsets = [], [0]
        for ids in self._encode_new(new_words.to_numpy(zero_copy_only=False).tolist()):
            new_ids += ids
            new_offsets.append(len(new_ids))
        all_ids = pa.concat_arrays(
            [self._ids, packed(np.array(new_ids, ID_TYPE), np.array(new_offsets))]
        )
        if self._words.nbytes + all_ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids
        ids, word_offsets = words.expand(
            *unpack_arrays(all_ids.take(cache_indices), ID_TYPE)
        )
        return ids, word_offsets[words.offsets]
