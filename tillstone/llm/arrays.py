"""Conversions between Arrow columns and NumPy arrays within a task.

Strings are stored as a flat ``values`` array plus ``offsets``: string ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary column. The column must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets. This is the inverse of ``flatten``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def in_slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of a binary column, plus at most one row."""
    for batch in batches:
        _, offsets = flatten(batch[column])
        slice_offsets = find_run_offsets(offsets[:-1] // size)
        for start, stop in zip(slice_offsets[:-1], slice_offsets[1:]):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert string sizes to cumulative offsets, starting at zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the string that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate the results."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any of the given ranges."""
    order = np.argsort(starts, kind="stable")
    boundaries = np.concatenate(
        [[0], np.column_stack([starts[order], stops[order]]).ravel(), [size]]
    )
    return np.repeat(
        np.arange(len(boundaries) - 1) % 2 == 1,
        np.diff(np.maximum.accumulate(boundaries)),
    )


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop positions of each run of true values."""
    offsets = find_run_offsets(mask)
    is_true_run = mask[offsets[:-1]]
    return offsets[:-1][is_true_run], offsets[1:][is_true_run]
