"""Helpers for converting between Arrow and NumPy and processing batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.common.arrays import lengths_to_offsets, slice_by_size, find_runs

# Each text byte expands to several 8-byte values. This keeps the working set near CPU cache size.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 16


def slice_text_rows(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices holding about ``limit`` bytes of text. A longer row gets its own slice."""
    return slice_by_size(sum(map(byte_lengths, columns)) + _ROW_OVERHEAD_BYTES, limit)


def apply_in_slices(
    func: Callable[..., pa.Array], *columns: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply a function to text columns one slice at a time and concatenate the results."""
    slices = list(slice_text_rows(*columns, limit=limit)) or [slice(0, 0)]
    results = []
    for row_slice in slices:
        results.append(func(*(column[row_slice] for column in columns)))
        # Arrow's memory pool would otherwise retain freed buffers while NumPy allocates more.
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(results)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array into Arrow binary values, with ``lengths`` giving the rows per value."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * row_bytes),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated list elements and the list lengths, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return np.asarray(pc.list_flatten(lists)), lengths


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [np.asarray(table[name]) for name in names]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Regroup batches into tables without splitting consecutive rows that share a ``key`` value."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows > min_rows:
            table = pa.Table.from_batches(buffered)
            last_run_start = int(find_runs(np.asarray(table[key]))[0][-1])
            if last_run_start:
                yield table[:last_run_start]
                buffered = table[last_run_start:].to_batches()
                num_rows = num_rows - last_run_start
    if num_rows:
        yield pa.Table.from_batches(buffered)
