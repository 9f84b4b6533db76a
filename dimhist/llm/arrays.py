"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Sized so that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def iter_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split non-null ``texts`` into consecutive slices of at most ``max_bytes`` plus one text."""
    offset_type = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(texts.buffers()[1], offset_type, texts.offset + len(texts))
    starts = find_run_starts(offsets[texts.offset :] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_chunks(texts: pa.Array) -> Iterator[list]:
    """Iterate over non-null ``texts`` in small lists of Python values."""
    return (texts[row_slice].to_pylist() for row_slice in iter_slices(texts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to the rows of a float64 matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into one binary value per row, which Spark copies in bulk."""
    buffers = [
        *pa.array(offsets * values.itemsize, pa.int32()).buffers(),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the rows produced by ``pack`` into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
