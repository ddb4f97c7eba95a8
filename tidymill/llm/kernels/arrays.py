"""Utilities for ragged arrays, stored as a flat array of values and row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ...`` of each range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(mark_run_starts(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per row and return them sorted by row and start."""
    lows = (row_indices.astype(np.int64) << 32) + starts
    order = np.argsort(lows)
    lows, highs = lows[order], np.maximum.accumulate((lows + lengths)[order])
    is_gap = np.ones(len(lows) + 1, bool)
    is_gap[1:-1] = lows[1:] > highs[:-1]
    lows, highs = lows[is_gap[:-1]], highs[is_gap[1:]]
    return lows >> 32, lows & 0xFFFFFFFF, highs - lows


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest where each node points to its component's minimum node."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as flat bytes and offsets, treating nulls as empty."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into row indices and field arrays, treating null lists as empty."""
    elements = lists.flatten()
    fields = {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(elements.type, elements.flatten())
    }
    return lengths_to_row_indices(lists.value_lengths().fill_null(0).to_numpy()), fields


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a flat array as an Arrow binary array. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into an Arrow binary array."""
    source = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([source[start:end] for start, end in bounds], pa.binary())


def remove_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint ranges, each within one row, and return the rows as binary values."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return binary_array(data[keep_mask], offsets - removed_before)


def build_struct_lists(
    row_indices: np.ndarray, row_count: int, **fields
) -> pa.ListArray:
    """Group elements into one list of structs per row. Elements must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def as_text(values: pa.Array, null_like: pa.Array) -> pa.Array:
    """View a binary array as strings, applying the null mask of ``null_like``."""
    return pc.if_else(null_like.is_valid(), values.view(pa.string()), None)
