"""Helpers for running NumPy code on Arrow batches in memory-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_SLICE_LENGTH = 1 << 20
MAX_SLICE_ROWS = 4_096
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int = MAX_SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Wrap `func` in an Arrow UDF that calls it on each slice produced by `iter_slices`.

    Also lowers the session's Arrow batch size, unless it is already configured. Batches are held both off-heap
    in the executor and in the Python worker, and these UDFs do not benefit from large ones.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF,
        conf.get(_ARROW_BATCH_BYTES_CONF, None) or 8 * MAX_SLICE_LENGTH,
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_rows))
        # The worker is reused across tasks, and its memory pools would otherwise retain their peak allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def iter_slices(
    values: pa.Array, max_rows: int = MAX_SLICE_ROWS, max_length: int = MAX_SLICE_LENGTH
) -> Iterator[pa.Array]:
    """Yield slices of at most `max_rows` strings or lists, totalling at most `max_length` bytes or elements.

    An oversized value gets its own slice. Structs are measured by their first field.
    """
    measured_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_func = (
        pc.list_value_length
        if pa.types.is_list(measured_values.type)
        else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(measured_values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_length, "right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), max_rows)
        yield values.slice(start, num_rows)
        start += num_rows


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yields each batch with its group offsets."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = run_offsets(*(combined[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield combined.slice(0, offsets[-1]), offsets
        remainder = combined.slice(offsets[-1])
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements of `lists` and their offsets. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of `values`, split at `offsets`."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run `lengths` to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the run that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
