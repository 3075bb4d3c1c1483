"""A byte-level convolutional neural network implemented in NumPy.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved and
max-pooled, and the pooled features are passed through a hidden layer. The hidden activations are then
mean- and max-pooled across all chunks to predict a probability for the text.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayline.llm.arrays import Ragged, sizes_to_offsets, concat_ranges

CHUNK_BYTES = 128
_STRIDE = 120
_FILTER_BYTES = 4
_EMBEDDING = 8
_FILTERS = 32
_HIDDEN = 24

# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF

# Sized so that the activations of one batch fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32


def split_into_chunks(texts: Ragged) -> Ragged:
    """Split each text into overlapping rows of bytes, aligning the last chunk to its end. Short texts are padded."""
    max_offsets = np.maximum(texts.sizes - CHUNK_BYTES, 0)
    counts = -(-max_offsets // _STRIDE) + 1
    offsets = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * _STRIDE,
        np.repeat(max_offsets, counts),
    )
    windows = sliding_window_view(
        np.concatenate([texts.values, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )
    chunks = windows[np.repeat(texts.bounds[:-1], counts) + offsets]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(texts.sizes, counts)[:, None]] = (
        _PAD_BYTE
    )
    return Ragged(chunks, sizes_to_offsets(counts))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class ConvNet:
    """A binary text classifier with weights keyed by name. Save it with `np.savez(path, **net.weights)`."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialize a network that predicts a probability of 0.5 for every text."""
        fan_in = _FILTER_BYTES * _EMBEDDING
        weights = {
            "embedding": rng.normal(0, 1, (256, _EMBEDDING)),
            "filters": rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            # At initialization, the max-pooled activation for a chunk of typical text is about 2.
            "filter_bias": np.full(_FILTERS, -2.0),
            "hidden": rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(2 * _HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, chunks: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each chunked text."""
        batches = np.split(
            chunks.values,
            range(_CHUNK_BATCH_SIZE, len(chunks.values), _CHUNK_BATCH_SIZE),
        )
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        return _sigmoid(self._combine(pooled.astype(np.float64), chunks)[-1])

    def gradients(self, chunks: Ragged, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss on these texts, keyed by weight name."""
        weights = self.weights
        patches, activations = self._convolve(chunks.values)
        max_positions = activations.argmax(axis=0)
        features, hidden, text_features, logits = self._combine(
            activations.max(axis=0), chunks
        )

        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_mean, d_max = np.split(np.outer(d_logits, weights["output"]), 2, axis=1)
        is_max = hidden == text_features[chunks.owners, _HIDDEN:]
        d_max /= np.add.reduceat(is_max, chunks.bounds[:-1], dtype=np.int32)
        d_mean /= chunks.sizes[:, None]
        d_hidden = (d_mean[chunks.owners] + d_max[chunks.owners] * is_max) * (
            hidden > 0
        )
        d_features = d_hidden @ weights["hidden"].T

        # Max pooling propagates each filter's gradient only to the patch with the highest activation.
        chunk_idx = np.arange(len(max_positions))[:, None]
        patch_bytes = sliding_window_view(chunks.values, _FILTER_BYTES, axis=1)[
            chunk_idx, max_positions
        ].astype(np.int64)
        num_taps = _FILTERS * _FILTER_BYTES
        flat_idx = patch_bytes.reshape(-1, num_taps) * num_taps + np.arange(num_taps)
        d_by_byte = np.bincount(
            flat_idx.ravel(), np.repeat(d_features, _FILTER_BYTES), 256 * num_taps
        ).reshape(256, num_taps)
        return {
            "embedding": d_by_byte @ weights["filters"].T.reshape(num_taps, _EMBEDDING),
            "filters": np.einsum(
                "cfi,cf->if", patches[max_positions, chunk_idx], d_features
            ),
            "filter_bias": d_features.sum(axis=0),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": text_features.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the filter activations, both indexed by (position, chunk)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        patches = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ].swapaxes(0, 1)
        return patches, patches @ self.weights["filters"]

    def _combine(self, pooled: np.ndarray, chunks: Ragged) -> tuple[np.ndarray, ...]:
        """Run the forward pass from pooled chunk features to per-text logits, returning each layer's output."""
        weights, starts = self.weights, chunks.bounds[:-1]
        features = pooled + weights["filter_bias"]
        hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
        mean = np.add.reduceat(hidden, starts) / chunks.sizes[:, None].astype(
            hidden.dtype
        )
        text_features = np.hstack([mean, np.maximum.reduceat(hidden, starts)])
        return (
            features,
            hidden,
            text_features,
            text_features @ weights["output"] + weights["output_bias"],
        )


def train(
    chunks: Ragged,
    labels: np.ndarray,
    steps: int = 600,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    weight_decay: float = 0.1,
    seed: int = 0,
) -> ConvNet:
    """Train a network with AdamW and linear learning rate decay. Empty input yields an untrained network."""
    rng = np.random.default_rng(seed)
    net = ConvNet.untrained(rng)
    first_moments = dict.fromkeys(net.weights, 0.0)
    second_moments = dict.fromkeys(net.weights, 0.0)
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=batch_size)
        for name, gradient in net.gradients(
            _apply_chunk_dropout(chunks, batch_idx, rng), labels[batch_idx]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            net.weights[name] -= (
                learning_rate
                * (1 - (step - 1) / steps)
                * (update + weight_decay * net.weights[name])
            )
    return net


def _apply_chunk_dropout(
    chunks: Ragged, batch_idx: np.ndarray, rng: np.random.Generator
) -> Ragged:
    """Apply chunk-level dropout so that the network cannot overfit to any single chunk.

    Each step samples about sqrt(3n) of a text's n chunks, uniformly and with replacement.
    """
    starts = chunks.bounds[batch_idx]
    ends = chunks.bounds[batch_idx + 1]
    counts = np.ceil(np.sqrt(3 * (ends - starts))).astype(np.int64)
    sampled_idx = rng.integers(np.repeat(starts, counts), np.repeat(ends, counts))
    return Ragged(chunks.values[sampled_idx], sizes_to_offsets(counts))
