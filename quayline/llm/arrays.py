"""Flat NumPy representations of texts, words and shingles, for vectorized processing of many documents at once."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input text; this slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_slices(
    rows: pa.RecordBatch | pa.Table, *columns: str, size: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of `rows` whose `columns` hold about `size` bytes. Rows are never split."""
    row_bytes = 64 + sum(
        pc.binary_length(rows[name]).fill_null(0).to_numpy().astype(np.int64)
        for name in columns
    )
    starts = np.flatnonzero(
        differs_from_previous(sizes_to_offsets(row_bytes)[:-1] // size)
    )
    for start, end in pairwise([*starts, len(rows)]):
        yield rows.slice(start, end - start)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def from_arrow(column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column without nulls."""
        return Ragged(
            pc.list_flatten(column).to_numpy(),
            sizes_to_offsets(pc.list_value_length(column).to_numpy()),
        )

    @staticmethod
    def from_binary(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> "Ragged":
        """Deserialize a column produced by `to_binary` into values of type `dtype`."""
        raw_bytes = to_utf8_bytes(column)
        return Ragged(
            raw_bytes.values.view(dtype), raw_bytes.bounds // np.dtype(dtype).itemsize
        )

    @staticmethod
    def from_matrix(matrix: np.ndarray) -> "Ragged":
        """Build a ragged array from the rows of a matrix."""
        return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(np.zeros_like(self.sizes), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at `indices`, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        keep_mask = differs_from_previous(values)
        keep_mask[self.bounds[:-1][self.sizes > 0]] = True
        return Ragged(values[keep_mask], sizes_to_offsets(keep_mask)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit hashes to an array<bigint> column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row as binary, which Spark transfers much faster than an array column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers).cast(
            pa.binary()
        )


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Ragged:
    """Return the bytes of each text, treating null as empty. `lower` lowercases ASCII letters only."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    if lower:
        data = data + (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))
    return Ragged(data, bounds - bounds[0])


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining, 8))
    return Ragged(
        mix64(mix64(blocks) + remaining * GOLDEN_GAMMA), sizes_to_offsets(block_counts)
    ).sums()


class Words:
    """The whitespace-delimited words in a batch of texts.

    `starts` and `ends` are offsets into the concatenated bytes, and `bounds` groups the words by text.
    """

    def __init__(self, texts: Ragged):
        self.texts = texts
        is_word_byte = (texts.values != ord(" ")) & (
            texts.values - ord("\t") > ord("\r") - ord("\t")
        )
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
        is_boundary[texts.bounds] = True
        self.starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        self.ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def start(self, text_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the start byte offset of each given word within its text."""
        return (
            self.starts[self.bounds[text_idx] + word_idx] - self.texts.bounds[text_idx]
        ).astype(np.int32)

    def end(self, text_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the exclusive end byte offset of each given word within its text."""
        return (
            self.ends[self.bounds[text_idx] + word_idx] - self.texts.bounds[text_idx]
        ).astype(np.int32)

    def shingles(self, width: int) -> Ragged:
        """Return the hash of every `width`-word shingle in each text, in order.

        A text with fewer than `width` words has one shingle, and a text with no words has none.
        """
        word_hashes = Ragged(
            hash_ranges(self.texts.values, self.starts, self.ends), self.bounds
        )
        if width == 1:
            return word_hashes
        # Pad with zeros between texts so that a short text's shingle does not overlap the next text.
        padded_offsets = self.bounds + np.arange(len(self.bounds)) * width
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_hashes.sizes)] = (
            word_hashes.values
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        sizes = np.maximum(word_hashes.sizes - width + 1, word_hashes.sizes > 0)
        return Ragged(
            mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)]),
            sizes_to_offsets(sizes),
        )
