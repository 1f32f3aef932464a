"""A small byte-level convolutional network for text classification.

    bytes -> embedding -> convolution -> max pooling per chunk -> hidden layer -> mean pooling over chunks -> probability

Adjacent chunks overlap by the filter width minus one, so every byte window is processed exactly once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetpulse.llm.arrays import sizes_to_offsets, enumerate_lists, flatten_bytes

STRIDE, WIDTH = 128, 5
EMBEDDING, FILTERS, HIDDEN = 6, 32, 16
CHUNK_SIZE = STRIDE + WIDTH - 1
PADDING_ID = 256

# Number of chunks convolved at once, chosen so that their activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 32


class Chunks(NamedTuple):
    """A batch of chunked texts: token IDs per chunk, each chunk's weight within its text, and chunk offsets per text."""

    symbols: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    def of(
        self,
        text_indices: np.ndarray,
        max_chunks: int,
        phases: np.ndarray | float = 0.5,
    ) -> "Chunks":
        """Sample up to ``max_chunks`` evenly spaced chunks from each selected text."""
        chunk_counts = np.diff(self.bounds)[text_indices]
        sample_sizes = np.minimum(chunk_counts, max_chunks)
        list_indices, positions = enumerate_lists(sample_sizes)
        sampled_positions = (
            positions + np.broadcast_to(phases, len(text_indices))[list_indices]
        ) * (chunk_counts / sample_sizes)[list_indices]
        chunk_indices = self.bounds[text_indices][
            list_indices
        ] + sampled_positions.astype(np.int64)
        offsets = sizes_to_offsets(sample_sizes)
        weights = self.shares[chunk_indices]
        return Chunks(
            self.symbols[chunk_indices],
            weights / np.add.reduceat(weights, offsets[:-1])[list_indices],
            offsets,
        )


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split each text into overlapping chunks. An empty text yields one chunk of padding."""
    data, offsets = flatten_bytes(texts)
    lengths = np.maximum(np.diff(offsets), 1)
    chunk_counts = -(-lengths // STRIDE)
    padded_offsets = sizes_to_offsets(chunk_counts * STRIDE + WIDTH - 1)
    padded = np.full(padded_offsets[-1], PADDING_ID, np.uint16)
    for dest_start, src_start, src_end in zip(
        padded_offsets.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()
    ):
        padded[dest_start : dest_start + src_end - src_start] = data[src_start:src_end]
    text_indices, positions = enumerate_lists(chunk_counts)
    weights = (
        np.minimum(lengths[text_indices] - positions * STRIDE, STRIDE)
        / lengths[text_indices]
    )
    token_ids = sliding_window_view(padded, CHUNK_SIZE)[
        padded_offsets[text_indices] + positions * STRIDE
    ]
    return Chunks(token_ids, weights.astype(np.float32), sizes_to_offsets(chunk_counts))


class ByteNetwork(NamedTuple):
    """The network's weights, with its forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts the probability ``prior`` for every text."""
        weights = (
            rng.normal(0, 0.3, (PADDING_ID + 1, EMBEDDING)),
            rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)),
            np.full(FILTERS, -0.4),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        batches = np.split(
            chunks.symbols,
            range(_CHUNKS_PER_BATCH, len(chunks.symbols), _CHUNKS_PER_BATCH),
        )
        return self._head(
            np.concatenate([self._convolve(batch).max(axis=0) for batch in batches]),
            chunks,
        )[-1]

    def gradient(self, chunks: Chunks, targets: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss. Max pooling routes it only to each filter's argmax window."""
        feature_maps = self._convolve(chunks.symbols)
        pooled, hidden, mean_hidden, probabilities = self._head(
            feature_maps.max(axis=0), chunks
        )
        grad_logits = ((probabilities - targets) / len(targets)).astype(
            self.output.dtype
        )
        grad_chunks = np.repeat(grad_logits, np.diff(chunks.bounds)) * chunks.shares
        grad_hidden = np.outer(grad_chunks, self.output) * (1 - hidden**2)
        grad_max = grad_hidden @ self.hidden.T * (pooled > 0)
        argmax_windows = sliding_window_view(chunks.symbols, WIDTH, axis=1)[
            np.arange(len(pooled)), feature_maps.argmax(axis=0).T
        ]
        flat_indices = argmax_windows + (PADDING_ID + 1) * np.arange(
            FILTERS * WIDTH
        ).reshape(FILTERS, 1, WIDTH)
        grad_tokens = np.bincount(
            flat_indices.ravel(),
            np.repeat(grad_max.T, WIDTH),
            FILTERS * WIDTH * (PADDING_ID + 1),
        )
        grad_tokens = grad_tokens.reshape(FILTERS * WIDTH, -1).astype(grad_max.dtype)
        return ByteNetwork(
            embedding=grad_tokens.T @ self.filters.T.reshape(-1, EMBEDDING),
            filters=(grad_tokens @ self.embedding).reshape(FILTERS, -1).T,
            filter_bias=grad_max.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ mean_hidden,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, token_ids: np.ndarray) -> np.ndarray:
        """Return feature maps with shape (position, chunk, filter)."""
        embedded = self.embedding.take(token_ids, axis=0).reshape(len(token_ids), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        return windows.transpose(1, 0, 2) @ self.filters

    def _head(self, max_features: np.ndarray, chunks: Chunks) -> tuple[np.ndarray, ...]:
        pooled = np.maximum(max_features + self.filter_bias, 0)
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean_hidden = np.add.reduceat(
            hidden * chunks.shares[:, None], chunks.bounds[:-1]
        )
        logits = mean_hidden.astype(np.float64) @ self.output + self.output_bias
        return pooled, hidden, mean_hidden, (1 + np.tanh(logits / 2)) / 2
