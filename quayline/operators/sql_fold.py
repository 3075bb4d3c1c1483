"""Folding a rule over each group of events inside the JVM, with SQL's `aggregate`.

Every step copies the state, so the cost grows with the square of a group's size. It suits small groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayline.operators.relational import aggregate_by
from quayline.operators.tasks import runs_on_executors


@runs_on_executors
@dataclass(frozen=True)
class SqlFoldRule:
    """How one event is decided, in SQL.

    `state` declares the fields of the state, maps and arrays that start empty. `step` sees `state` and `event`,
    and gives a struct of the next state and the event's result, which is null if it needs no answer.
    """

    state: str
    step: str


def sql_let(body: str, **values: str) -> str:
    """SQL for `body` with named values, each computed once and visible to those after it."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def merge_maps(cells: str, changes: str) -> str:
    """SQL for the map `cells` with the entries of the map `changes`, whose values are not null, put in."""
    return f"map_zip_with({cells}, {changes}, (cell, was, becomes) -> coalesce(becomes, was))"


def fold_in_sql(
    events: DataFrame,
    group: str,
    order: str,
    rule: SqlFoldRule,
    keep: Sequence[str],
    returns: str,
) -> DataFrame:
    """The `keep` columns and the `returns` of each answered event. Each group must fit one row."""
    empty = ", ".join(
        f"{field.dataType.typeName()}()" for field in StructType.fromDDL(rule.state)
    )
    state = f"struct<{rule.state}>"
    result = f"struct<{returns}>"
    step = sql_let(
        "struct(decided.state, array_append(so_far.results, decided.result) AS results)",
        state="so_far.state",
        decided=f"CAST({rule.step} AS struct<state {state}, result {result}>)",
    )
    start = f"CAST(struct(struct({empty}), array()) AS struct<state {state}, results array<{result}>>)"
    results = f"aggregate(_events, {start}, (so_far, event) -> {step}, folded -> folded.results)"

    fields = ", ".join(
        [order, *(column for column in events.columns if column != order)]
    )
    groups = aggregate_by(
        events, [group], _events=f"sort_array(collect_list(struct({fields})))"
    )
    answers = groups.selectExpr(
        f"inline(arrays_zip(_events, {results})) AS (_event, _result)"
    )
    return answers.where("_result IS NOT NULL").select(
        *(f"_event.{column}" for column in keep), "_result.*"
    )
