"""A size-bounded cache from byte strings to byte strings, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpulse.llm.arrays import to_binary_array, flatten_bytes
from fleetpulse.llm.tasks import numbers
from fleetpulse.llm.words import hash_byte_spans

MAX_CACHE_BYTES = 80 << 20
_NUM_SLOTS = 1 << 22


class MemoCache:
    """Memoizes ``compute`` for non-empty keys. The whole cache is cleared once it exceeds ``limit`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._forget()

    def lookup(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing any misses. Full keys are compared, so hash collisions are safe."""
        if self._keys.size + self._values.size > self._limit:
            self._forget()
        data, offsets = flatten_bytes(keys)
        slots = (
            hash_byte_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64)
            & _NUM_SLOTS - 1
        )
        entries = self._entries[slots]
        misses = np.flatnonzero(numbers(pc.not_equal(self._keys.take(entries), keys)))
        if len(misses):
            new_keys = keys.take(misses)
            self._values.extend(self._compute(new_keys))
            entries[misses] = self._entries[slots[misses]] = self._keys.extend(new_keys)
        return self._values.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(_NUM_SLOTS, np.int32)
        self._keys, self._values = _ByteStringPool(), _ByteStringPool()


class _ByteStringPool:
    """An append-only list of byte strings. Index 0 holds the empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = bytearray(16)

    @property
    def size(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, strings: pa.Array) -> np.ndarray:
        """Append strings and return their indices."""
        start_index = len(self._bounds) // 8 - 1
        data, offsets = flatten_bytes(strings)
        self._bounds += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()
        return start_index + np.arange(len(strings))

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._bounds, np.int64)
        ).take(indices)
