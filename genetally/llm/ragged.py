"""Utilities for ragged arrays stored as one flat array. Segment `i` is `values[bounds[i]:bounds[i + 1]]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Tasks process rows in slices of about this size to limit memory usage.
SLICE_BYTES = 2 * 2**20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment, or 0 for an empty segment."""
    return _segment_reduce(np.add, values, bounds)


def segment_max(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or 0 for an empty segment."""
    return _segment_reduce(np.maximum, values, bounds)


def _segment_reduce(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    result = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    is_nonempty = np.diff(bounds) > 0
    result[is_nonempty] = operation.reduceat(
        values, bounds[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_chunk_ranges(bounds: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive segment ranges of at most `chunk_size` values. An oversized segment gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + chunk_size, "right")) - 1,
        )
        yield start, end
        start = end


def from_arrow(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's values, and their bounds. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concat_segments(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the `parts` within each segment, returning an Arrow binary array."""
    data, part_bounds = from_arrow(parts)
    return to_binary_array(data, part_bounds[bounds])
