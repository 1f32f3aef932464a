"""NumPy helpers for ragged arrays: many short lists stored in one flat array, with ``offsets`` marking their starts."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and its position within that list, given the list sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one list."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
