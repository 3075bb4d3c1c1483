"""Property-based tests for the per-task fold, run without Spark."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.operators.folding import FoldRule, fold_groups, fold_slice

HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True)

INTEGERS = st.none() | st.integers(-(2**63), 2**63 - 1)
ROWS = st.fixed_dictionaries(
    {
        "number": INTEGERS,
        "flag": st.none() | st.booleans(),
        "text": st.none() | st.text("aя🚢 ", max_size=3),
        "numbers": st.none() | st.lists(INTEGERS, max_size=3),
        "cells": st.none()
        | st.dictionaries(
            st.text("ab", max_size=2), st.lists(INTEGERS, max_size=2), max_size=3
        ),
    }
)
COLUMN_TYPES = {
    "number": pa.int64(),
    "flag": pa.bool_(),
    "text": pa.string(),
    "numbers": pa.list_(pa.int64()),
    "cells": pa.map_(pa.string(), pa.list_(pa.int64())),
}


def take_if_it_fits(state, event):
    used = state.get(("used",), 0)
    fits = used + event.size <= 10
    if fits:
        state["used",] = used + event.size
    return (fits,)


@HYPOTHESIS_SETTINGS
@given(st.lists(ROWS, min_size=2, max_size=8))
def test_rule_receives_exact_values_from_sliced_batch(rows):
    batch = pa.RecordBatch.from_pylist(
        rows, pa.schema(COLUMN_TYPES | {"_group": pa.int64()})
    ).slice(1)
    received = []
    rule = FoldRule(
        lambda state, event: received.append(event._asdict()), list(COLUMN_TYPES), ""
    )
    assert list(fold_groups(rule, pa.schema([]), iter([batch]))) == []
    assert received == rows[1:]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 6), min_size=2, max_size=12), st.data())
def test_two_slices_with_propagated_state_match_single_fold(sizes, data):
    split_index = data.draw(st.integers(1, len(sizes) - 1))
    events = pa.table(
        {"size": sizes, "_group": [0] * len(sizes), "_slice": [0] * len(sizes)}
    )
    rule = FoldRule(take_if_it_fits, ["size"], "fits boolean", counters=True)
    result_schema = pa.schema({"fits": pa.bool_()})
    expected = pa.Table.from_batches(
        fold_groups(
            rule, result_schema, iter(events.to_batches(max_chunksize=split_index))
        )
    )

    first = fold_slice(
        rule,
        result_schema,
        events[:split_index],
        pa.table({"_cell": [], "_actual": []}),
    )
    second = fold_slice(
        rule,
        result_schema,
        events[split_index:],
        first[split_index:].rename_columns({"_written": "_actual"}),
    )
    fits = expected["fits"].to_pylist()
    assert (
        first["fits"].drop_null().to_pylist() + second["fits"].drop_null().to_pylist()
        == fits
    )
    deltas = [
        json.loads(text)
        for part in (first, second)
        for text in part["_written"].drop_null().to_pylist()
    ]
    assert sum(deltas) == sum(size for size, accepted in zip(sizes, fits) if accepted)
