"""Vectorized invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each 64-bit key in a set is added to three cells, one in each third of the table. Subtracting two tables
cancels the keys common to both sets. A key can be recovered from any pure cell (one that holds a single
key), and removing it from its other cells exposes more pure cells. This peeling process decodes a set
difference of up to about two thirds of the cell count, regardless of the size of the sets.

A batch of tables is an array of shape (3, tables, cells) holding the count, key sum and checksum sum,
all modulo 2^64. Summing adjacent cells folds a table into the equivalent table of a smaller size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quayline.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sizes_to_offsets,
    mix64,
    generate_seeds,
)

CELLS_PER_KEY = 3


class SetDifferences(NamedTuple):
    """For each pair of sets: the keys only in the first, the keys only in the second, and whether decoding completed."""

    removed: Ragged
    added: Ragged
    complete: np.ndarray


def build_tables(sets: Ragged, cells: int) -> np.ndarray:
    """Build one table per set."""
    if cells < CELLS_PER_KEY or cells % CELLS_PER_KEY:
        raise ValueError(
            f"the number of cells must be a positive multiple of {CELLS_PER_KEY}"
        )
    tables = np.zeros((3, len(sets.sizes), cells), np.uint64)
    _insert_keys(tables, sets.owners, sets.values, np.ones(len(sets.values), np.uint64))
    return tables


def subtract_tables(left: np.ndarray, right: np.ndarray) -> SetDifferences:
    """Subtract two batches of tables pairwise and decode the differences by peeling."""
    tables = np.ascontiguousarray(left - right)
    counts, key_sums, checksums = tables.reshape(3, -1)
    peeled = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    changed_cells = np.arange(len(counts))
    while len(changed_cells):
        candidates = changed_cells[np.abs(counts[changed_cells].view(np.int64)) == 1]
        keys = key_sums[candidates] * counts[candidates]
        is_pure = checksums[candidates] * counts[candidates] == _checksum(keys)
        candidates, keys = candidates[is_pure], keys[is_pure]
        table = candidates // tables.shape[2]
        unique_idx = np.unique(
            keys + table.astype(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1]
        table, keys, signs = (
            table[unique_idx],
            keys[unique_idx],
            counts[candidates[unique_idx]],
        )
        peeled.append((table, keys, signs))
        changed_cells = _insert_keys(tables, table, keys, -signs)

    table, keys, signs = map(np.concatenate, zip(*peeled))
    removed, added = (
        _group_by_table(table[mask], keys[mask], tables.shape[1])
        for mask in (signs == 1, signs != 1)
    )
    return SetDifferences(removed, added, ~tables.any(axis=(0, 2)))


def fold_tables(tables: np.ndarray, cells: int) -> np.ndarray:
    """Shrink tables to `cells` cells by summing adjacent cells. `cells` must divide the current size."""
    return tables.reshape(*tables.shape[:-1], cells, -1).sum(axis=-1)


def reconcile_sets(
    left: Ragged, right: Ragged, cells: int
) -> tuple[SetDifferences, np.ndarray]:
    """Return each pair's full set difference and the cell count needed, doubling `cells` after each failed decode."""
    pending = np.ones(len(left.sizes), bool)
    required_cells = np.zeros(len(left.sizes), np.int32)
    # A table cannot decode more keys than it has cells.
    min_cells = np.abs(left.sizes - right.sizes)
    trials = []
    while not trials or pending.any():
        pair_idx = np.flatnonzero(pending & (min_cells <= cells))
        trial = subtract_tables(
            build_tables(left.take(pair_idx), cells),
            build_tables(right.take(pair_idx), cells),
        )
        trials.append((pair_idx, trial))
        required_cells[pair_idx], pending[pair_idx], cells = (
            cells,
            ~trial.complete,
            2 * cells,
        )
    return merge_trials(trials, len(required_cells)), required_cells


def merge_trials(
    trials: Sequence[tuple[np.ndarray, SetDifferences]], num_pairs: int
) -> SetDifferences:
    """Merge the fully decoded differences from `trials`, each a tuple of (pair indices, differences)."""
    complete = np.zeros(num_pairs, bool)
    parts_by_side = ([], [])
    for pair_idx, trial in trials:
        complete[pair_idx[trial.complete]] = True
        for parts, side in zip(parts_by_side, trial):
            is_complete = trial.complete[side.owners]
            parts.append((pair_idx[side.owners[is_complete]], side.values[is_complete]))
    return SetDifferences(
        *(
            _group_by_table(*map(np.concatenate, zip(*parts)), num_pairs)
            for parts in parts_by_side
        ),
        complete,
    )


def _checksum(keys: np.ndarray) -> np.ndarray:
    return mix64(keys + GOLDEN_GAMMA)


def _insert_keys(
    tables: np.ndarray, table: np.ndarray, keys: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Add each key, multiplied by its sign, to its table in place. Return the flat indices of the changed cells."""
    cells = tables.shape[2]
    subtable_size = tables.shape[2] // CELLS_PER_KEY
    hashes = mix64(keys ^ generate_seeds(CELLS_PER_KEY)[:, None])
    cell_idx = (
        ((hashes >> 32) * subtable_size >> 32).view(np.int64)
        + table * cells
        + subtable_size * np.arange(CELLS_PER_KEY)[:, None]
    )
    for field, deltas in zip(
        tables.reshape(3, -1), (signs, signs * keys, signs * _checksum(keys))
    ):
        for indices in cell_idx:
            np.add.at(field, indices, deltas)
    return cell_idx.ravel()


def _group_by_table(table: np.ndarray, keys: np.ndarray, num_tables: int) -> Ragged:
    return Ragged(
        keys[np.argsort(table)],
        sizes_to_offsets(np.bincount(table, minlength=num_tables)),
    ).distinct()
