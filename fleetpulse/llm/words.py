"""Vectorised tokenisation of texts into 64-bit word and n-gram hashes.

A word is a run of bytes without ASCII whitespace, with A-Z converted to lowercase.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetpulse.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    flatten_bytes,
    splitmix64,
    run_start_mask,
)

_HASH_BASE = 0xD1342543DE82EF95
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedWords(NamedTuple):
    """The words of a batch of texts. ``starts`` and ``ends`` are byte offsets into the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | (data - 9 < 5)


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenise each text into hashed words, preserving their order."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowercased = data | (data - ord("A") < 26).view(np.uint8) * 32
    return TokenizedWords(
        hash_byte_spans(lowercased, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each n-gram ``hashes[start:end]``, using prefix sums so the cost is independent of its length."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def rolling_hash_sums(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each window of ``width`` words. Intended for short n-grams.

    Applying ``splitmix64`` to the result gives the same values as ``hash_ngrams``.
    """
    hashes, num_windows = hashes.astype(np.uint64, copy=False), max(
        len(hashes) - width + 1, 0
    )
    sums = hashes[width - 1 :].copy()
    for shift in reversed(range(width - 1)):
        sums *= np.uint64(_HASH_BASE)
        sums += hashes[shift : shift + num_windows]
    return sums


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles of ``width`` words, and the per-text offsets.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_indices, positions = enumerate_lists(shingle_counts)
    starts = words.bounds[text_indices] + positions
    shingles = hash_ngrams(
        words.hashes, starts, starts + np.minimum(word_counts, width)[text_indices]
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles) | (positions == 0)
    return shingles[is_distinct], sizes_to_offsets(is_distinct)[offsets]


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = splitmix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    parent_indices, chunk_indices = enumerate_lists(extra_chunk_counts)
    span_indices = long_spans[parent_indices]
    byte_offsets = 8 * (chunk_indices + 1)
    chunks = (
        uint64_view[starts[span_indices] + byte_offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(chunks ^ splitmix64(byte_offsets)),
        sizes_to_offsets(extra_chunk_counts)[:-1],
    )
    return splitmix64(hashes + lengths.view(np.uint64))
