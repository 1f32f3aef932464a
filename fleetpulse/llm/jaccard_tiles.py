"""Executor-side helpers for the Jaccard join: tile keys, bitmap signatures, the bitmap filter and exact overlaps."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    splitmix64,
    run_start_mask,
)

# The lowest bits of a tile key hold its size band.
BAND_MASK = 63
_PARTS_PER_DIFFERENCE, _MIN_PARTS = 1.5, 64
_MAX_BITMAP_BAND = 13


class SimilarityThreshold(NamedTuple):
    """Two sets of ``width``-word shingles match when 100 * intersection >= ``percent`` * union."""

    width: int = 5
    percent: int = 80

    def allowed_difference(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers [2^(b-1), 2^b)."""
    return np.frexp(sizes)[1].astype(np.int64)


def generate_tile_keys(
    shingles: np.ndarray, offsets: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield tile keys as arrays of key, set index and the number of keys a match must share within the band.

    A set gets keys in its own band and in the bands of any larger sets it could match. Each band splits the shingle
    hash range into more partitions than matching sets can have differences, so they agree exactly on at least one.
    A key identifies a band and the contents of one partition. A set with too few non-empty partitions for this
    guarantee also gets its band's fallback key.
    """
    sizes = np.diff(offsets)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    max_differences = sizes * (100 - percent) // percent
    bands = size_band(sizes)
    max_bands = size_band(sizes + max_differences)
    while len(shingles):
        num_partitions = np.maximum(
            _PARTS_PER_DIFFERENCE * 2.0**bands * (100 - percent) / percent, _MIN_PARTS
        )
        partition_ids = (shingles >> 32) * num_partitions.astype(np.uint64)[
            set_indices
        ] >> 32
        starts = np.flatnonzero(
            run_start_mask(partition_ids) | run_start_mask(set_indices)
        )
        num_nonempty = np.bincount(set_indices[starts], minlength=len(sizes))
        sparse_sets = np.flatnonzero(
            (num_nonempty > 0) & (num_nonempty <= max_differences)
        )
        hashes = np.append(
            splitmix64(np.add.reduceat(shingles, starts)).view(np.int64),
            np.zeros_like(sparse_sets),
        )
        key_set_indices = np.append(set_indices[starts], sparse_sets)
        yield hashes & ~BAND_MASK | bands[key_set_indices], key_set_indices, np.maximum(
            num_nonempty - max_differences, 1
        )[key_set_indices]
        bands = bands + 1
        is_active = (bands <= max_bands)[set_indices]
        shingles = shingles[is_active]
        set_indices = set_indices[is_active]


def build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per set with four to eight bits per shingle (64 to 32,768 in total). Each shingle toggles one bit."""
    sizes = np.diff(offsets)
    widths = 4 << size_band(sizes).clip(4, _MAX_BITMAP_BAND)
    starts = sizes_to_offsets(widths)
    bit_indices = np.repeat(starts[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    return to_binary_array(
        np.packbits(
            np.bincount(bit_indices, minlength=starts[-1]).astype(np.uint8) & 1
        ),
        starts // 8,
    )


def filter_candidates(
    members: list[np.ndarray], similarity: SimilarityThreshold, limit: int | None
) -> Iterator[np.ndarray]:
    """Yield the top ``limit`` candidate matches from other groups for each probing member of a tile.

    Every bit in which two bitmaps differ implies a shingle that only one of the sets has, so the Hamming distance
    gives an upper bound on the overlap. The rows of each array are the probing id, the other id and the slack
    remaining in the allowed difference.
    """
    ids, groups, probing, probed, sizes, signatures = members
    num_words = min(map(len, signatures)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
            for bits in signatures
        ]
    )
    other_ids = ids[probed]
    other_groups = groups[probed]
    other_sizes = sizes[probed]
    other_bits = folded[probed]
    for member in np.flatnonzero(probing):
        min_difference = np.bitwise_count(other_bits ^ folded[member]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(min_difference, np.abs(other_sizes - sizes[member]))
        slack = (
            similarity.allowed_difference(sizes[member], other_sizes) - min_difference
        )
        candidates = np.flatnonzero((slack >= 0) & (other_groups != groups[member]))
        if len(candidates):
            candidates = candidates[
                np.lexsort((other_ids[candidates], -slack[candidates]))[:limit]
            ]
            yield np.stack(
                [
                    np.full(len(candidates), ids[member]),
                    other_ids[candidates],
                    slack[candidates],
                ]
            )


def overlap(one: np.ndarray, other: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(other.take(np.searchsorted(other, one), mode="clip") == one)
    )
