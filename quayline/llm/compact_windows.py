"""Compact windows (Peng, Wang and Deng, 2023) and verification of the candidate passages they identify.

The tokens of a text are hashed and arranged in a Cartesian tree. A node `centre` whose subtree spans
[left, right] holds the min-hash of every subsequence that lies within the span and contains the centre, so one
record represents all of them. Only nodes that span at least `width` tokens are needed: about
2n / (width + 1) for a text of n tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayline.llm.arrays import Ragged, differs_from_previous, mix64, concat_ranges

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class CartesianNodes(NamedTuple):
    """Cartesian tree nodes for a batch of texts, in text order. Positions are 0-based token indices within a text."""

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_cartesian_nodes(hashes: Ragged, width: int) -> CartesianNodes:
    """Return the nodes that span at least `width` tokens.

    Hashes are compared by their upper 32 bits, with ties broken by leftmost position.
    """
    keys = hashes.values & ~_POSITION_MASK | np.arange(
        len(hashes.values), dtype=np.uint64
    )
    # A node spans at least `width` tokens if and only if it is the minimum of some window of that size.
    minima = sliding_minima(Ragged(keys, hashes.bounds), width)
    minima = minima[differs_from_previous(minima)]
    centres = (minima & _POSITION_MASK).astype(np.int64)

    # A span is bounded by the nearest smaller key, which is an ancestor and therefore among these nodes.
    prev_smaller = np.append(centres[::-1], -1)[_next_smaller_indices(minima[::-1])][
        ::-1
    ]
    next_smaller = np.append(centres, len(keys))[_next_smaller_indices(minima)]
    text_idx = np.searchsorted(hashes.bounds, centres, side="right") - 1
    start = hashes.bounds[text_idx]
    end = hashes.bounds[text_idx + 1]
    return CartesianNodes(
        text_idx,
        np.maximum(prev_smaller + 1, start) - start,
        centres - start,
        np.minimum(next_smaller, end) - 1 - start,
    )


def sliding_minima(rows: Ragged, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values within a row, in order."""
    minima, window_size = rows.values, 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return minima.take(
        concat_ranges(rows.bounds[:-1], np.maximum(rows.sizes - width + 1, 0)), axis=0
    )


def _next_smaller_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller key to the right of each key, or `len(keys)` if there is none."""
    sparse_table = [np.append(keys, np.uint64(0))]
    while (step := 1 << (len(sparse_table) - 1)) <= len(keys):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.append(sparse_table[-1][step:], np.zeros(step, np.uint64)),
            )
        )
    indices = np.arange(1, len(keys) + 1)
    for level in reversed(range(len(sparse_table))):
        indices += (sparse_table[level][indices] > keys).astype(np.int64) << level
    return indices


def find_similar_spans(
    tokens: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (first, last, Jaccard similarity) for spans of at least `width` tokens that match a span of `source`.

    Spans start and end on shared tokens. A span that scores below `threshold`, or that contains `width`
    consecutive unshared tokens, is split where the two texts diverge most, and both halves are checked.
    """
    positions, source_positions = _align_shared_tokens(tokens, source)
    gaps = np.diff(positions) - 1
    divergence = gaps + np.abs(np.diff(source_positions) - 1)
    split_points = [0, *(np.flatnonzero(gaps >= width) + 1), len(positions)]
    pending = [
        (low, end - 1) for low, end in zip(split_points, split_points[1:]) if end > low
    ]
    while pending:
        low, high = pending.pop()
        if positions[high] - positions[low] + 1 < width:
            continue
        matched_positions = source_positions[low : high + 1]
        span = tokens[positions[low] : positions[high] + 1]
        source_span = source[matched_positions.min() : matched_positions.max() + 1]
        if (similarity := _jaccard(span, source_span)) >= threshold:
            yield positions[low], positions[high], similarity
        elif high > low:
            split_candidates = low + np.flatnonzero(
                divergence[low:high] == divergence[low:high].max()
            )
            split_idx = split_candidates[len(split_candidates) // 2]
            pending += [(low, split_idx), (split_idx + 1, high)]


def filter_candidate_rows(
    tokens: Ragged, sources: Ragged, uncovered: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return the indices of rows with a span that contains an `uncovered` token and could match the row's source."""
    keys, source_keys = (
        rows.values ^ mix64(rows.owners.astype(np.uint64)) for rows in (tokens, sources)
    )
    source_keys.sort()
    is_shared = (
        source_keys[np.searchsorted(source_keys, keys) % len(source_keys)] == keys
    )
    # Insert a large negative weight after each row so that no span can cross a row boundary.
    row_ends = tokens.bounds[1:]
    slack = np.insert(
        _compute_slack(keys, is_shared, threshold), row_ends, -3 * tokens.sizes.max()
    )
    is_shared, uncovered, row_idx = (
        np.insert(values, row_ends, 0)
        for values in (is_shared, uncovered, tokens.owners)
    )
    return np.unique(
        row_idx[is_shared & _find_candidate_starts(slack, is_shared, uncovered, width)]
    )


def _compute_slack(
    tokens: np.ndarray, is_shared: np.ndarray, threshold: float
) -> np.ndarray:
    """Return per-token weights whose sum is non-negative over any span that could reach `threshold`."""
    first_indices = np.unique(tokens, return_index=True)[1]
    # The epsilon prevents rounding error from dropping a span that is exactly at the threshold.
    slack = np.full(len(tokens), 1 - threshold + 1e-6)
    slack[first_indices[~is_shared[first_indices]]] -= 1
    return slack


def _find_candidate_starts(
    slack: np.ndarray, is_valid_end: np.ndarray, uncovered: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions where a candidate span starts.

    A candidate has at least `width` tokens, contains an `uncovered` token, ends where `is_valid_end` is set
    and has non-negative total slack.
    """
    count = len(slack)
    prefix_sums = np.append(0, np.cumsum(slack))
    positions = np.arange(count)
    suffix_max = np.append(
        np.maximum.accumulate(np.where(is_valid_end, prefix_sums[1:], -np.inf)[::-1])[
            ::-1
        ],
        -np.inf,
    )
    next_uncovered = np.minimum.accumulate(np.where(uncovered, positions, count)[::-1])[
        ::-1
    ]
    return (
        suffix_max[np.minimum(np.maximum(positions + width - 1, next_uncovered), count)]
        >= prefix_sums[:-1]
    )


def _align_shared_tokens(
    tokens: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of shared tokens in both texts, pairing the n-th occurrences of each token."""
    order = np.argsort(tokens, kind="stable")
    source_order = np.argsort(source, kind="stable")
    sorted_tokens = tokens[order]
    sorted_source = source[source_order]
    match_idx = (
        np.searchsorted(sorted_source, sorted_tokens)
        + np.arange(len(sorted_tokens))
        - np.searchsorted(sorted_tokens, sorted_tokens)
    )
    is_shared = match_idx < np.searchsorted(sorted_source, sorted_tokens, side="right")
    source_positions = np.full(len(tokens), -1)
    source_positions[order[is_shared]] = source_order[match_idx[is_shared]]
    return (
        np.flatnonzero(source_positions >= 0),
        source_positions[source_positions >= 0],
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    n_left, n_right, n_union = (
        differs_from_previous(np.sort(tokens)).sum()
        for tokens in (left, right, np.concatenate([left, right]))
    )
    return (n_left + n_right - n_union) / n_union
