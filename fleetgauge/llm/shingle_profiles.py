"""Reducing documents to the shingles that they share with others, rarest first.

Documents are dealt to chunks of bounded size. Each chunk counts its own shingles and sends the
counts, packed into byte strings, to the buckets that own them. A bucket adds them up and answers
only for shingles that several documents have. So a shingle in a third of all documents costs one
entry per chunk, and the unique shingles, which are most, travel once as four bytes each.

Counting under these shortened keys can overstate a frequency, which costs work but no result.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64
from xxhash import xxh3_128_digest

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    packed,
    slice_batches,
    unpack_arrays,
    sanitize_text,
)
from fleetgauge.llm.floods import HeavyHitters
from fleetgauge.llm.words import shingle_sets

CHUNK_BYTES = 6 * 2**20

# What a row counts for on top of its text, so that chunks of short texts stay bounded too.
_ROW_BYTES = 64

# A node's low bits number its row. The bits above say how common its shingles are.
_ROW_BITS = 48
_STEPS_PER_DOUBLING = 512

_COUNTS = "chunk bigint, bucket bigint, keys binary, counts binary"
_DETAILS = {
    "fingerprint": ("binary", pa.binary()),
    "node": ("bigint", pa.int64()),
    "shingles": ("binary", pa.binary()),
    "prefix": ("array<bigint>", pa.list_(pa.int64())),
    "prefix_frequency": ("bigint", pa.int64()),
}


def row_key() -> Column:
    """A number that tells apart rows with the same ``doc_id`` and different texts."""
    return xxhash64("doc_id", sanitize_text())


def prepare_texts(documents: DataFrame) -> HeavyHitters:
    """``doc_id``, ``text`` and `row_key` of the documents, thinned where repeats fill a chunk."""
    texts = documents.select(
        "doc_id", sanitize_text().alias("text"), row_key().alias("row_key")
    )
    weight = octet_length("text").cast("bigint") + _ROW_BYTES
    return HeavyHitters(texts, struct("doc_id", "row_key"), weight, CHUNK_BYTES)


def shingle_profiles(texts: HeavyHitters, width: int, threshold: Fraction) -> DataFrame:
    """``doc_id``, `row_key` and the ``size`` of the shingle set, for each of the `measured_texts`.

    A document that shares enough of its shingles to be similar to another also has the
    ``fingerprint`` of its set. At least one document with each fingerprint has these as well:

    ``node``: a number for the set, which is the higher the more common its shingles are.
    ``shingles``: the shared ones, packed.
    ``prefix``: the rarest of them, in order. Two similar sets have one of these in common.
    ``prefix_frequency``: the number of documents with the last shingle of the prefix.
    """
    rows = texts.thinned
    parts = max(
        texts.volume // CHUNK_BYTES + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Both uses of the chunks read this one shuffle.
    chunks = rows.withColumn("chunk", pmod("row_key", lit(parts))).repartition(
        parts, "chunk"
    )

    def count(chunk: pa.Table) -> pa.Table:
        return _count_chunk_shingles(chunk, width, parts)

    def describe(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _profile_chunk(chunk, answers, width, threshold, parts)

    counted = chunks.groupBy("chunk").applyInArrow(count, _COUNTS)
    answered = counted.groupBy("bucket").applyInArrow(_aggregate_bucket_counts, _COUNTS)
    schema = ", ".join(
        [
            f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, row_key bigint, size bigint",
            *(f"{name} {kind}" for name, (kind, _) in _DETAILS.items()),
        ]
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(answered.groupBy("chunk"))
        .applyInArrow(describe, schema)
    )


def _chunk_shingle_sets(chunk: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    slices = [
        shingle_sets(batch["text"], width)
        for batch in slice_batches(chunk.to_batches())
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in slices])
    return np.concatenate([shingles for shingles, _ in slices]), lengths_to_offsets(
        sizes
    )


def _bucketed_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """A shingle's bucket, followed by the 32 bits under which it is counted there."""
    half = np.uint64(32)
    return (
        ((shingles >> half) * np.uint64(buckets) >> half) << half
    ) | shingles.astype(np.uint32)


def _count_chunk_shingles(chunk: pa.Table, width: int, buckets: int) -> pa.Table:
    keys, counts = np.unique(
        _bucketed_keys(_chunk_shingle_sets(chunk, width)[0], buckets),
        return_counts=True,
    )
    owners, lengths = np.unique(keys >> np.uint64(32), return_counts=True)
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(owners)),
            "bucket": owners.astype(np.int64),
            "keys": packed(keys.astype(np.uint32), lengths_to_offsets(lengths)),
            "counts": packed(counts.astype(np.uint32), lengths_to_offsets(lengths)),
        }
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, offsets = unpack_arrays(bucket["keys"], np.uint32)
    entries = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts, _ = unpack_arrays(bucket["counts"], np.uint32)
    totals = np.bincount(entries, counts).astype(np.int64)[entries]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    table = pa.table(
        {
            "chunk": bucket["chunk"],
            "bucket": bucket["bucket"],
            "keys": packed(keys[is_shared], offsets),
            "counts": packed(totals[is_shared], offsets),
        }
    )
    return table.filter(np.diff(offsets) > 0)


def _lookup_frequencies(
    shingles: np.ndarray, answers: pa.Table, buckets: int
) -> np.ndarray:
    keys, offsets = unpack_arrays(answers["keys"], np.uint32)
    owners = np.repeat(answers["bucket"].to_numpy().astype(np.uint64), np.diff(offsets))
    known = pa.array(owners << np.uint64(32) | keys)
    entries = (
        pc.index_in(pa.array(_bucketed_keys(shingles, buckets)), known)
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(unpack_arrays(answers["counts"], np.int64)[0], 1)[entries]


def _profile_chunk(
    chunk: pa.Table, answers: pa.Table, width: int, threshold: Fraction, parts: int
) -> pa.Table:
    shingles, offsets = _chunk_shingle_sets(chunk, width)
    frequencies = _lookup_frequencies(shingles, answers, parts)
    sizes = np.diff(offsets)
    shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    may_link = (sizes > 0) & (
        shared * threshold.denominator >= sizes * threshold.numerator
    )

    details = [{}] * len(chunk)
    seen = set()
    number = chunk["chunk"][0].as_py()
    for row in np.flatnonzero(may_link).tolist():
        own = slice(offsets[row], offsets[row + 1])
        fingerprint = xxh3_128_digest(shingles[own])
        details[row] = {"fingerprint": fingerprint}
        if fingerprint not in seen:
            seen.add(fingerprint)
            row_number = row * parts + number
            details[row] |= _profile_shingle_set(
                shingles[own], frequencies[own], threshold, row_number
            )
    columns = {"doc_id": chunk["doc_id"], "row_key": chunk["row_key"], "size": sizes}
    for name, (_, kind) in _DETAILS.items():
        columns[name] = pa.array([detail.get(name) for detail in details], kind)
    return pa.table(columns)


def _profile_shingle_set(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction, row_number: int
) -> dict:
    is_shared = frequencies > 1
    dispensable = len(shingles) - math.ceil(len(shingles) * threshold)
    rarest = np.argsort(frequencies, kind="stable")[: dispensable + 1]
    commonness = int(np.log2(frequencies).mean() * _STEPS_PER_DOUBLING)
    return {
        "node": commonness << _ROW_BITS | row_number,
        "shingles": shingles[is_shared].tobytes(),
        "prefix": shingles[rarest[is_shared[rarest]]].view(np.int64),
        "prefix_frequency": int(frequencies[rarest[-1]]),
    }
