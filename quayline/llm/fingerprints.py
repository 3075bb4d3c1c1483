"""Document fingerprints that can be subtracted to find which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's distinct paragraph digests. A paragraph
is a line with surrounding whitespace trimmed. Each paragraph is hashed both as a whole and per sentence, so
most digests still match after a small edit to a text without line breaks.

A table's size is doubled until it can be decoded (peeled) on its own, so the size depends only on the text.
Any two fingerprints can be compared by folding the larger to the size of the smaller. If their difference
cannot be decoded at that size, each is decoded separately and its digests are compared using larger tables.

No operation here requires a shuffle. Null text is treated as empty, equal texts have equal fingerprints, and
paragraph order and duplicate paragraphs are ignored.
"""

import base64
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import StructType

from quayline.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    Words,
    hash_ranges,
    iter_slices,
    to_utf8_bytes,
)
from quayline.llm.iblt import (
    CELLS_PER_KEY,
    SetDifferences,
    fold_tables,
    merge_trials,
    reconcile_sets,
    build_tables,
    subtract_tables,
)

# Minimum table size.
INITIAL_CELLS = 12

_DIFFERENCE_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>"


def paragraph_digests(text: Column) -> Column:
    """Return a text's distinct digests, as reported in the `removed` and `added` fields of a difference."""
    return _apply_in_slices(
        lambda texts: _compute_digests(texts).to_arrow(), "array<bigint>", text
    )


def compute_fingerprint(text: Column) -> Column:
    """Compute the base64-encoded IBLT of the full text, at 32 characters per cell and about two cells per digest."""
    return _apply_in_slices(
        lambda texts: _encode_fingerprints(_compute_digests(texts)), "string", text
    )


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Compute the same difference as `compare_versions` from two stored fingerprints, or null if either is null."""
    return when(
        old.isNotNull() & new.isNotNull(),
        _apply_in_slices(_subtract_stored_fingerprints, _DIFFERENCE_SCHEMA, old, new),
    )


def compare_versions(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Compare `text` with each text column in `versions` by subtracting their IBLTs.

    A difference that cannot be decoded is retried with larger tables until it succeeds. `text` is replaced by
    its `fingerprint`, and each version column by a struct of its own `fingerprint`, the number of `cells` needed,
    the `removed` and `added` digests, and `likeness`, the Jaccard similarity of the two digest sets (1 if both
    are empty). Rows are processed independently, and other columns pass through.
    """
    passthrough_cols = [
        column
        for column in docs.columns
        if column not in ("text", "fingerprint", *versions)
    ]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows
            for batch in batches
            for rows in iter_slices(batch, "text", *versions, size=3 * SLICE_BYTES)
        ):
            old_digests = _compute_digests(rows["text"])
            result = rows.select(passthrough_cols).append_column(
                "fingerprint", _encode_fingerprints(old_digests)
            )
            for version in versions:
                new_digests = _compute_digests(rows[version])
                differences, required_cells = reconcile_sets(
                    old_digests, new_digests, INITIAL_CELLS
                )
                fields = {
                    "fingerprint": _encode_fingerprints(new_digests),
                    "cells": required_cells,
                    **_summarize_differences(differences, old_digests.sizes),
                }
                result = result.append_column(
                    version, pa.record_batch(fields).to_struct_array()
                )
            yield result

    version_fields = (
        f"`{version}` struct<fingerprint string, cells int, {_DIFFERENCE_SCHEMA}>"
        for version in versions
    )
    comparison_schema = StructType.fromDDL(
        ", ".join(["fingerprint string", *version_fields])
    )
    return docs.mapInArrow(
        compare_batches,
        StructType(
            [*(docs.schema[name] for name in passthrough_cols), *comparison_schema]
        ),
    )


def _encode_fingerprints(digests: Ragged) -> pa.Array:
    _, sizes = reconcile_sets(
        digests,
        Ragged(digests.values[:0], np.zeros_like(digests.bounds)),
        INITIAL_CELLS,
    )
    encoded = np.empty(len(sizes), object)
    for cells in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == cells)
        tables = build_tables(digests.take(rows), cells).swapaxes(0, 1).astype("<u8")
        encoded[rows] = [base64.b64encode(table.tobytes()) for table in tables]
    return pa.array(encoded.tolist(), pa.string())


def _subtract_stored_fingerprints(*versions: pa.Array) -> pa.Array:
    def deserialize(encoded: str | None) -> np.ndarray:
        return np.frombuffer(
            base64.b64decode(encoded) if encoded else bytes(3 * 8 * INITIAL_CELLS),
            "<u8",
        ).reshape(3, -1)

    old_tables, new_tables = (
        [deserialize(encoded) for encoded in version.to_pylist()]
        for version in versions
    )
    size_pairs = np.array(
        [[table.shape[1] for table in pair] for pair in zip(old_tables, new_tables)]
    )
    trials = []
    for size_pair in np.unique(size_pairs, axis=0):
        rows = np.flatnonzero((size_pairs == size_pair).all(axis=1))
        pair = [
            np.stack([tables[row] for row in rows], axis=1)
            for tables in (old_tables, new_tables)
        ]
        trial = subtract_tables(
            *(fold_tables(tables, size_pair.min()) for tables in pair)
        )
        digests = (
            subtract_tables(tables[:, ~trial.complete], np.uint64(0)).removed
            for tables in pair
        )
        trials += [
            (rows, trial),
            (
                rows[~trial.complete],
                reconcile_sets(*digests, 2 * int(size_pair.min()))[0],
            ),
        ]
    old_digest_counts = (
        np.array([table[0].sum() for table in old_tables], np.int64) // CELLS_PER_KEY
    )
    return pa.record_batch(
        _summarize_differences(merge_trials(trials, len(old_tables)), old_digest_counts)
    ).to_struct_array()


def _apply_in_slices(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF over columns cast to string, in slices of bounded byte size."""

    @arrow_udf(result_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch({f"text_{i}": array for i, array in enumerate(arrays)})
        return pa.concat_arrays(
            [func(*rows.columns) for rows in iter_slices(batch, *batch.column_names)]
        )

    return apply(*(column.cast("string") for column in columns))


def _compute_digests(column: pa.Array) -> Ragged:
    texts = to_utf8_bytes(column)
    words = Words(texts)
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[words.bounds] = True
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(texts.values == ord("\n")))
    ] = True
    paragraph_offsets = np.flatnonzero(is_boundary)
    is_boundary[1:] |= np.isin(texts.values[words.ends - 1], list(b".!?"))
    sentence_offsets = np.flatnonzero(is_boundary)

    span_starts = np.append(paragraph_offsets[:-1], sentence_offsets[:-1])
    span_ends = np.append(paragraph_offsets[1:], sentence_offsets[1:])
    order = np.argsort(span_starts, kind="stable")
    digests = hash_ranges(
        texts.values, words.starts[span_starts], words.ends[span_ends - 1]
    )
    return Ragged(
        digests[order], np.searchsorted(span_starts[order], words.bounds)
    ).distinct()


def _summarize_differences(
    differences: SetDifferences, old_digest_counts: np.ndarray
) -> dict:
    removed, added, _ = differences
    similarity = 1 - (removed.sizes + added.sizes) / np.maximum(
        old_digest_counts + added.sizes, 1
    )
    return {
        "likeness": similarity,
        "removed": removed.to_arrow(),
        "added": added.to_arrow(),
    }
