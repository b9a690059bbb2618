"""Ragged array helpers. Variable-length rows are stored as one flat array plus row start ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_ids_to_offsets(row_ids: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the row offsets for elements sorted by row id."""
    return sizes_to_offsets(np.bincount(row_ids, minlength=n_rows))


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``. Empty rows yield 0, and booleans are treated as integers."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(np.add, values, offsets)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all ``columns`` are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_offsets = find_run_offsets(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)


def distinct_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts and the new row offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    return (
        values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark transfers much faster than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    rows: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string ``rows`` into flat values and offsets. Inverse of :func:`pack`."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets_buffer, data = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
