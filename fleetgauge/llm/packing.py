"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Each task buffers its documents into pools with a bounded token count and splits each pool into
windows of near-equal length. Packing requires no shuffle and tokenises each text once.
"""

import math
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    packed,
    slice_batches,
    unpack_arrays,
    sanitize_text,
)
from fleetgauge.llm.file_tokenizer import Tokenize, load_tokenizer
from fleetgauge.llm.token_ids import ID_TYPE

# A pool is flushed once it reaches this many tokens.
POOL_TOKENS = 4 * 2**20

# Maximum attempts to rebalance overflowing windows before increasing the window count.
REMERGES = 200

# Sequence ids in Spark partition p start at p times this value.
_SEQUENCES_PER_PARTITION = 2**32

_PIECE_COLUMNS = "start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"

# The non-empty windows of a partial Karmarkar-Karp partition: (load, items) by ascending load.
_Partition = list[tuple[int, list[int]]]


class Span(NamedTuple):
    """A slice of ``length`` tokens at ``start`` in ``item``, placed at ``offset`` in ``window``."""

    item: int
    start: int
    length: int
    window: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    spare_window_ratio: float | None = 0.005,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenised and terminated with ``end_id``, so a null or empty text yields only
    that id. Documents longer than ``capacity`` are split into full windows and a remainder.

    To avoid further splits, a pool may exceed its minimum window count by the fraction
    ``spare_window_ratio``, rounded up, or without limit if it is None. Overflow is split off and
    moved only when that is not enough, e.g. with many duplicates of a length that packs poorly.

    The output columns are ``doc_id``; the piece's ``start`` in its document and its ``length``; the
    document's ``doc_tokens``; the piece's packed ``ids``; ``sequence_id``, which is unique but not
    consecutive; and the piece's ``offset`` in that sequence. Rows with a null or duplicate id are
    packed normally, and length ties are broken by ``doc_id`` and text. The result depends on the
    partitioning but not on row order within a partition, so task retries are deterministic.
    """
    if capacity < 1 or (spare_window_ratio or 0) < 0:
        raise ValueError("capacity must be positive, and spare_windows not negative.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_seq_id = 0
        for pool in _pool_pieces(
            _tokenize_into_pieces(batches, tokenizer_json, end_id, capacity)
        ):
            lengths = pool["length"].to_pylist()
            min_windows = -(-sum(lengths) // capacity)
            n_spare = (
                math.inf
                if spare_window_ratio is None
                else math.ceil(min_windows * spare_window_ratio)
            )
            windows = balance_windows(lengths, capacity, min_windows + n_spare)
            yield from _apply_spans(
                pool, assign_spans(windows, lengths, capacity), next_seq_id
            ).to_batches()
            next_seq_id += len(windows)

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}"
    )
    base_sequence_id = spark_partition_id().cast("bigint") * _SEQUENCES_PER_PARTITION
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
        .withColumn("sequence_id", base_sequence_id + col("sequence_id"))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` padded to ``capacity``.

    ``lengths`` lists the piece lengths so that a trainer can mask attention across pieces.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(col("pieces")["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, lit(capacity * ID_TYPE.itemsize), padding).alias("ids"),
            col("pieces")["length"].alias("lengths"),
        )
    )


def balance_windows(
    lengths: Sequence[int], capacity: int, max_windows: float = math.inf
) -> list[list[int]]:
    """Group the indices of ``lengths`` into windows of near-equal load.

    The window count starts at its lower bound. If windows still overflow after
    `_rebalance_windows`, the count grows by enough to hold the overflow. A window can exceed
    ``capacity`` in the result only if the count has reached ``max_windows``.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("An item is longer than a window.")
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    remainders = {
        item: length for item, length in enumerate(lengths) if length < capacity
    }
    # Items longer than half the capacity each need a separate window.
    n_large = sum(2 * length > capacity for length in remainders.values())
    n_windows, overflow, windows = (
        0,
        max(sum(remainders.values()), n_large * capacity),
        [],
    )
    while overflow and len(full_windows) + n_windows < max_windows:
        n_windows = min(
            n_windows + math.ceil(overflow / capacity), max_windows - len(full_windows)
        )
        windows = _rebalance_windows(
            difference(remainders, n_windows), remainders, capacity
        )
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return full_windows + [items for _, items in windows]


def assign_spans(
    windows: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[Span]:
    """Place each window's items contiguously, moving overflow to the least loaded windows.

    The total capacity of the windows must be enough for all items.
    """

    def overflow_first_key(window: list[int]) -> tuple[bool, int]:
        load = sum(lengths[item] for item in window)
        return load <= capacity, load

    spans, pending = [], []
    for window_idx, window in enumerate(sorted(windows, key=overflow_first_key)):
        pending += [(item, 0) for item in window]
        offset = 0
        while pending and offset < capacity:
            item, start = pending.pop()
            length = min(lengths[item] - start, capacity - offset)
            spans.append(Span(item, start, length, window_idx, offset))
            offset += length
            if start + length < lengths[item]:
                pending.append((item, start + length))
    if pending:
        raise ValueError("The windows are too few for their items.")
    return spans


def difference(lengths: dict[int, int], n_windows: int) -> _Partition:
    """Split items into ``n_windows`` windows using the largest differencing method.

    Each item starts as its own partition. The two partitions with the largest spread between
    their maximum and minimum window load are merged repeatedly until one remains.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in lengths.items()]
    heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heappop(heap), heappop(heap)
        merged = _merge_partitions(*sorted((first, second), key=len), n_windows)
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2]


def _merge_partitions(
    smaller: _Partition, larger: _Partition, n_windows: int
) -> _Partition:
    """Merge into ``larger`` in place, pairing high loads with low ones, empty windows first."""
    overlap = max(len(smaller) + len(larger) - n_windows, 0)
    pairs = zip(larger[:overlap], reversed(smaller[:overlap]))
    merged = [
        (load_a + load_b, items_a + items_b)
        for (load_a, items_a), (load_b, items_b) in pairs
    ]
    del larger[:overlap]
    for window in merged + smaller[overlap:]:
        insort(larger, window, key=itemgetter(0))
    return larger


def _rebalance_windows(
    windows: _Partition, lengths: dict[int, int], capacity: int
) -> _Partition:
    """Repeat the final differencing merge until all windows fit, at most `REMERGES` times.

    Each attempt randomly splits the items into two partial partitions and pairs their windows in
    opposite load order. This pairing is optimal, so the load spread never increases.
    """
    items = np.array([item for _, members in windows for item in members])
    sizes = np.array([lengths[item] for item in items.tolist()])
    n_windows = len(windows)
    rng = np.random.RandomState(0)
    window_ids = np.repeat(
        np.arange(n_windows), [len(members) for _, members in windows]
    )
    loads = np.bincount(window_ids, sizes)
    for _ in range(REMERGES):
        if loads.max() <= capacity:
            break
        is_moved = rng.randint(2, size=len(items), dtype=bool)
        moved_loads = np.bincount(
            window_ids[is_moved], sizes[is_moved], minlength=n_windows
        )
        targets = np.empty(n_windows, np.int64)
        targets[np.argsort(-moved_loads, kind="stable")] = np.argsort(
            loads - moved_loads, kind="stable"
        )
        window_ids[is_moved] = targets[window_ids[is_moved]]
        loads = np.bincount(window_ids, sizes)
    groups = np.split(
        items[np.argsort(window_ids, kind="stable")],
        np.bincount(window_ids).cumsum()[:-1],
    )
    return sorted((int(load), members.tolist()) for load, members in zip(loads, groups))


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    tokenize: Tokenize | None = None
    for batch in slice_batches(batches):
        tokenize = tokenize or load_tokenizer(tokenizer_json)
        ids, offsets = tokenize(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        starts = (
            np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": packed(ids, lengths_to_offsets(lengths)),
            }
        )


def _pool_pieces(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pool, n_tokens = [], 0
    for batch in pieces:
        pool.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= POOL_TOKENS:
            yield pa.Table.from_batches(pool)
            pool, n_tokens = [], 0
    if n_tokens:
        yield pa.Table.from_batches(pool)


def _apply_spans(pool: pa.Table, spans: list[Span], base_sequence_id: int) -> pa.Table:
    """Build one row per span. Sorted spans cover the pool's ids, so only the boundaries change."""
    items, starts, lengths, windows, offsets = np.array(sorted(spans), np.int64).T
    pieces = {
        "doc_id": pool["doc_id"].take(items),
        "start": pool["start"].to_numpy()[items] + starts,
        "length": lengths,
        "doc_tokens": pool["doc_tokens"].take(items),
        "ids": packed(
            unpack_arrays(pool["ids"], ID_TYPE)[0], lengths_to_offsets(lengths)
        ),
        "sequence_id": base_sequence_id + windows,
        "offset": offsets,
    }
    return pa.table(pieces).take(np.lexsort((offsets, windows)))
