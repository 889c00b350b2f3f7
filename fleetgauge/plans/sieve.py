"""Bloom filters that exclude rows with no possible match before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from fleetgauge.plans.workspace import store, store_and_count

# Keys per 64-bit word of a Bloom filter. At this load the false positive rate is 1 in 17.
KEYS_PER_WORD = 8

# Maximum size of a broadcast Bloom filter.
MAX_WORDS = 2**21


def apply_bloom_filter(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    max_keys: int,
    max_load_factor: int = 1,
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``build_df``, plus false positives, without shuffling them.

    Uses a blocked Bloom filter sized for ``max_keys`` distinct keys, whose types must match on both
    sides. At `MAX_WORDS`, the filter accepts up to ``max_load_factor`` times its capacity, with a
    rising false positive rate. Beyond that, ``df`` is returned unfiltered.
    """
    num_words = max_keys // KEYS_PER_WORD + 1
    if num_words > max_load_factor * MAX_WORDS:
        return df
    key_hash = xxhash64(*keys).alias("_hash")
    bloom, may_match = _build_bloom_filter(build_df.select(key_hash), num_words)
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom), may_match, "left_semi")
        .drop("_hash")
    )


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str], partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with possibly duplicated ``keys`` and rows known to be unique.

    Only key hashes are shuffled, into ``partitions`` partitions, and the duplicated ones populate a
    Bloom filter. Hash collisions and false positives add unique rows to the first result, so its
    keys must still be compared.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    counts = (
        hashed.select("_hash").repartition(partitions, "_hash").groupBy("_hash").count()
    )
    duplicate_hashes, size = store_and_count(
        counts.filter("count > 1").select("_hash"), "repeated"
    )
    bloom, may_match = _build_bloom_filter(duplicate_hashes, size // KEYS_PER_WORD + 1)
    bloom = broadcast(store(bloom, "sieve"))
    return (
        hashed.join(bloom, may_match, "left_semi").drop("_hash"),
        hashed.join(bloom, may_match, "left_anti").drop("_hash"),
    )


def _build_bloom_filter(hashes: DataFrame, num_words: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter over ``_hash`` and the join condition that tests membership."""
    num_words = min(num_words, MAX_WORDS)
    word_index = expr(f"pmod(shiftright(_hash, 12), {num_words})")
    mask = expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom = hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return bloom, (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
