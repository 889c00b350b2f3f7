"""Process Arrow text batches in size-limited slices to bound each task's memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from fleetgauge.plans.evaluation import evaluate_once

# Target slice size. Texts are never split, so a slice may exceed it by at most one document.
SLICE_BYTES = 4 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_kernel(
    values: Column, return_type: str, kernel_factory: Callable[[], Kernel]
) -> Column:
    """Map a string or binary column through a kernel that is initialized once per task.

    The result is evaluated only once, however often it is referenced. A ``select`` can contain at
    most one such column.
    """

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in _then_release_memory(batches):
            kernel = kernel or kernel_factory()
            for row_slice in _slices_by_bytes(batch):
                yield kernel(batch[row_slice])

    return evaluate_once(apply(values))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of ``column`` data each."""
    for batch in _then_release_memory(batches):
        for row_slice in _slices_by_bytes(batch[column]):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values``, split at ``offsets``, into a binary array that Spark transfers cheaply."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_arrays(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array produced by `packed` into its values and offsets."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[blobs.offset :][
        : len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _then_release_memory(batches: Iterable) -> Iterator:
    """Yield all batches, then release unused Arrow memory.

    Spark keeps idle Python workers for reuse, and Arrow's pool would otherwise retain their memory.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def _slices_by_bytes(values: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )
