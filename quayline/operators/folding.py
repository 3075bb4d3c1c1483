"""Executor-side code for `ordered`: fold a stateful rule over Arrow batches of sorted events."""

import json
from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa

from quayline.operators.sql_fold import SqlFoldRule
from quayline.operators.tasks import runs_on_executors


@dataclass(frozen=True)
class FoldRule:
    """A stateful rule applied to each event in order.

    `decide(state, event)` receives the `reads` columns as attributes of `event`. It returns a tuple
    of the `returns` columns, or None for an event that only updates state and emits no output row.

    `state` holds the updates made by earlier events. It is read with `state.get(cell, default)` and
    written with `state[cell] = value`, where a cell is a state key (a tuple of strings and integers)
    and a value is anything JSON-serializable. State may be speculative, so `decide` must not fail on
    any combination of values.

    `counters` indicates that all values are integers that events only add to, which lets large groups
    converge in fewer passes. `alone` holds SQL expressions over `reads` for the result of `decide` on
    an empty state. `sql` is an equivalent SQL rule for groups small enough to process in the JVM.
    """

    decide: Callable[[dict, tuple], tuple | None]
    reads: Sequence[str]
    returns: str
    counters: bool = False
    alone: Sequence[str] = ()
    sql: SqlFoldRule | None = None


@runs_on_executors
def fold_groups(
    rule: FoldRule, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `rule` to events sorted by `_group` and event order, resetting the state for each group."""
    current_group, state = None, {}
    for batch in batches:
        results = []
        for group, event in zip(
            _values(batch["_group"]), _iter_events(batch, rule.reads)
        ):
            if group != current_group:
                current_group, state = group, {}
            results.append(rule.decide(state, event))
        yield from _with_results(batch, results, schema).to_batches()


@runs_on_executors
def fold_slice(
    rule: FoldRule, schema: pa.Schema, events: pa.Table, guesses: pa.Table
) -> pa.Table:
    """Apply `rule` to one sorted slice, starting from the speculative state in `guesses`.

    Returns one row per result, followed by one row per accessed state cell.
    """
    (batch,) = events.combine_chunks().to_batches()
    state = _TracedState(
        dict(zip(guesses["_cell"].to_pylist(), guesses["_actual"].to_pylist()))
    )
    results = [rule.decide(state, event) for event in _iter_events(batch, rule.reads)]
    tables = [_with_results(batch, results, schema), state.trace(rule.counters)]
    output = pa.concat_tables(tables, promote_options="default")
    for column in ("_group", "_slice"):
        output = output.append_column(column, pa.repeat(batch[column][0], len(output)))
    return output


class _TracedState:
    """State store that is initialized from speculative JSON-encoded cells and tracks reads and writes."""

    def __init__(self, guesses: dict[str, str]):
        self._guesses = {
            tuple(json.loads(cell)): value for cell, value in guesses.items()
        }
        self._values = {
            cell: json.loads(value) for cell, value in self._guesses.items()
        }
        self._was_written = {}

    def get(self, cell: tuple, default=None):
        self._was_written.setdefault(cell, False)
        return self._values.get(cell, default)

    def __setitem__(self, cell: tuple, value) -> None:
        self._was_written[cell] = True
        self._values[cell] = value

    def trace(self, as_deltas: bool) -> pa.Table:
        """Return each accessed cell with its assumed initial value and, if written, its final value or delta."""

        def serialize_write(cell: tuple) -> str:
            value = self._values[cell]
            return json.dumps(
                value - int(self._guesses.get(cell, 0)) if as_deltas else value
            )

        columns = {
            "_cell": [json.dumps(cell) for cell in self._was_written],
            "_assumed": [self._guesses.get(cell) for cell in self._was_written],
            "_written": [
                serialize_write(cell) if was_written else None
                for cell, was_written in self._was_written.items()
            ],
        }
        return pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )


def _iter_events(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return map(
        namedtuple("Event", columns)._make,
        zip(*(_values(batch[column]) for column in columns)),
    )


def _values(column: pa.Array) -> list:
    """Convert a column to a list, with maps as dicts. Much faster than `to_pylist()` for the types rules read."""
    if pa.types.is_map(column.type):
        entries = list(zip(_values(column.keys), _values(column.items)))
        values = [
            dict(entries[start:end])
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_list(column.type):
        items = _values(column.values)
        values = [
            items[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().tolist()
    else:
        return column.to_numpy(zero_copy_only=False).tolist()
    for index in column.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist():
        values[index] = None
    return values


def _with_results(
    batch: pa.RecordBatch, results: list[tuple | None], schema: pa.Schema
) -> pa.Table:
    """Combine passthrough and result columns, dropping events that produced no result.

    Passthrough columns stay in Arrow and are never converted to Python objects.
    """
    result_columns = list(zip(*filter(None, results)))
    if not result_columns:
        return schema.empty_table()
    passthrough = batch.select(schema.names[: -len(result_columns)]).filter(
        [result is not None for result in results]
    )
    return pa.table([*passthrough.columns, *result_columns], schema=schema)
