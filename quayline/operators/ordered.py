"""Distributed ordered fold for events whose outcome depends on earlier outcomes.

An accepted booking consumes capacity that a later one may need, while a rejected one consumes none,
so the result cannot be expressed as a running sum or window function. All order-independent work is
done up front in Spark, and a small rule is then folded over the events:

1. Events that can never access the same state are independent. They are partitioned into groups,
   the connected components of "may access the same state", and the groups are folded in parallel.
   Singleton and small groups are processed entirely in the JVM if the rule has SQL for them.
2. A group too large for one task is split into consecutive slices, which are folded speculatively
   in parallel, each from an assumed initial state. A slice is recomputed if a state cell it read
   differs from the value left by the preceding slices. The first slice is correct immediately and
   every pass finalizes at least one more, so the result is identical to a sequential fold.
   Contended resources fill up early, so this usually converges in a few passes.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.operators.components import connected_components
from quayline.operators.folding import FoldRule, fold_groups, fold_slice
from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.running import with_prefix_sum
from quayline.operators.scratch import (
    COMPACT_CODEC,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from quayline.operators.sql_fold import fold_in_sql

EVENTS_PER_TASK = 100_000

# Maximum group size for the SQL fold, which copies the state at every step.
EVENTS_PER_ROW = 256

# Below this many events, a separate task is not worth the overhead.
_MIN_EVENTS_PER_TASK = 2_000

GROUP_COLUMN = "_group"

_SLICE_KEY = [GROUP_COLUMN, "_slice"]
_RESULT_KEY = [*_SLICE_KEY, "_pass"]
_TRACE_SCHEMA = (
    "_cell string, _assumed string, _written string, _group bigint, _slice bigint"
)


def fold_in_order(
    events: DataFrame, order: str, rule: FoldRule, keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and the rule's result for each event, as if processed sequentially by `order`.

    `order` is a unique integer column. The `touches` column lists the hashes of all keys an event may
    read or write, with its main key (the subject) first; hash collisions only make groups larger. `keep`
    may include GROUP_COLUMN, an id shared by events that can affect each other.

    The result is lazy, so materialize it before using it more than once.
    """
    required_columns = [
        column
        for column in events.columns
        if column in {order, "touches", *rule.reads, *keep}
    ]
    events = events.selectExpr(*required_columns, "touches[0] AS _subject")
    events, total = materialize_with_metrics(events, "count(*)", codec=COMPACT_CODEC)
    passthrough_df = events.withColumnRenamed("_subject", GROUP_COLUMN).select(*keep)
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(rule.returns)])
    if not total:
        return events.sparkSession.createDataFrame([], schema).limit(0)
    components_df = _find_subject_components(events)
    if not rule.alone:
        components_df = (
            materialize(components_df)
            if total > (EVENTS_PER_ROW if rule.sql else EVENTS_PER_TASK)
            else components_df
        )
        return _fold_events(
            _with_groups(events, components_df, "left"), total, order, rule, schema
        )

    repeated_subjects_df = (
        aggregate_by(events, ["_subject"], events="count(*)")
        .where("events > 1")
        .select("_subject")
    )
    contended_subjects_df = materialize(
        components_df.join(repeated_subjects_df, "_subject", "full")
    )
    singletons_df = events.join(
        contended_subjects_df, "_subject", "left_anti"
    ).withColumnRenamed("_subject", GROUP_COLUMN)
    folded_df = _fold_events(
        _with_groups(events, contended_subjects_df, "inner"), total, order, rule, schema
    )
    return folded_df.unionByName(singletons_df.selectExpr(*keep, *rule.alone))


def _fold_events(
    grouped_df: DataFrame, total: int, order: str, rule: FoldRule, schema: StructType
) -> DataFrame:
    """Fold at most `total` events, starting Python workers only for groups that cannot be folded in SQL."""
    if not rule.sql:
        return _fold_in_python(grouped_df, total, order, rule, schema)
    keep = schema.names[: -len(StructType.fromDDL(rule.returns))]
    large_groups_df, large_event_count = _find_large_groups(
        EVENTS_PER_ROW, grouped_df, total
    )
    small_df = (
        grouped_df.join(large_groups_df, GROUP_COLUMN, "left_anti")
        if large_event_count
        else grouped_df
    )
    folded_df = fold_in_sql(
        small_df.repartition(_estimate_num_tasks(grouped_df, total), GROUP_COLUMN),
        GROUP_COLUMN,
        order,
        rule.sql,
        keep,
        rule.returns,
    )
    if not large_event_count:
        return folded_df
    remaining_df = grouped_df.join(large_groups_df, GROUP_COLUMN, "left_semi")
    return folded_df.unionByName(
        _fold_in_python(remaining_df, large_event_count, order, rule, schema)
    )


def _estimate_num_tasks(events: DataFrame, total: int) -> int:
    """Choose the task count from the event count, since AQE sizes by bytes and would underestimate the cost."""
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(total / EVENTS_PER_TASK), min(num_cores, 1 + total // _MIN_EVENTS_PER_TASK)
    )


def _find_large_groups(
    size: int, grouped_df: DataFrame, total: int
) -> tuple[DataFrame | None, int | None]:
    """Return the groups with more than `size` events and their total event count (None if there are none)."""
    if total <= size:
        return None, None
    return materialize_with_metrics(
        aggregate_by(grouped_df, [GROUP_COLUMN], events="count(*)").where(
            f"events > {size}"
        ),
        "sum(events)",
    )


def _fold_in_python(
    grouped_df: DataFrame, total: int, order: str, rule: FoldRule, schema: StructType
) -> DataFrame:
    """Fold at most `total` events, slicing any group that is too large for one task."""
    num_cores = grouped_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = _estimate_num_tasks(grouped_df, total)
    large_groups_df, large_event_count = _find_large_groups(
        EVENTS_PER_TASK, grouped_df, total
    )
    if not large_event_count:
        return _fold_whole_groups(grouped_df, order, rule, schema, num_tasks)
    sliced_df = materialize(
        _with_slices(grouped_df.join(large_groups_df, "_group", "left_semi"), order)
    )
    converged_df = _fold_until_converged(
        sliced_df,
        order,
        rule,
        schema,
        max(num_cores, ceil(large_event_count / EVENTS_PER_TASK)),
    )
    return converged_df.unionByName(
        _fold_whole_groups(
            grouped_df.join(large_groups_df, "_group", "left_anti"),
            order,
            rule,
            schema,
            num_tasks,
        )
    )


def _find_subject_components(events: DataFrame) -> DataFrame:
    """Map linked subjects to their connected component. Only keys shared by several subjects produce edges."""
    accessed_keys_df = events.selectExpr(
        "_subject AS a", "explode(touches) AS thing"
    ).where("thing IS NOT NULL")
    shared_keys_df = aggregate_by(
        accessed_keys_df, ["thing"], b="min(a)", highest="max(a)"
    ).where("b != highest")
    edges_df = accessed_keys_df.join(
        materialize(shared_keys_df.drop("highest")), "thing"
    )
    return connected_components(edges_df).toDF("_subject", "_component")


def _with_groups(events: DataFrame, components_df: DataFrame, how: str) -> DataFrame:
    joined_df = events.join(components_df, "_subject", how)
    return joined_df.selectExpr(
        "* EXCEPT (touches, _subject, _component)",
        "coalesce(_component, _subject) AS _group",
    )


def _with_slices(events: DataFrame, order: str) -> DataFrame:
    """Add a `_slice` index that increases with `order` within each group."""
    numbered_df = with_prefix_sum(events, "1", order, "_place", keys=["_group"])
    return numbered_df.selectExpr(
        "* EXCEPT (_place)", f"_place div {EVENTS_PER_TASK} AS _slice"
    )


def _fold_whole_groups(
    events: DataFrame, order: str, rule: FoldRule, schema: StructType, num_tasks: int
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    sorted_df = events.repartition(num_tasks, "_group").sortWithinPartitions(
        "_group", order
    )
    return sorted_df.mapInArrow(
        lambda batches: fold_groups(rule, arrow_schema, batches), schema
    )


def _fold_until_converged(
    sliced_df: DataFrame, order: str, rule: FoldRule, schema: StructType, num_tasks: int
) -> DataFrame:
    # Exclude the group column, which the trace schema already adds to every row of a folded slice.
    result_schema = StructType(
        [field for field in schema if field.name != GROUP_COLUMN]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def fold_slices(events: DataFrame, assumed_state_df: DataFrame) -> DataFrame:
        left, right = (
            df.repartition(num_tasks, *_SLICE_KEY).groupBy(*_SLICE_KEY)
            for df in (events, assumed_state_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda slice_events, assumed_state: fold_slice(
                rule, arrow_schema, slice_events.sort_by(order), assumed_state
            ),
            StructType([*result_schema, *StructType.fromDDL(_TRACE_SCHEMA)]),
        )

    # This window has one row per slice for each cell, regardless of how many events accessed it.
    preceding_window = "OVER (PARTITION BY _group, _cell ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    counter_sum_expr = f"string(nullif(sum(bigint(_written)) {preceding_window}, 0))"
    actual_expr = (
        counter_sum_expr
        if rule.counters
        else f"last(_written, true) {preceding_window}"
    )
    mismatch_condition = "_assumed IS DISTINCT FROM _actual"

    empty_state_df = sliced_df.sparkSession.range(0).selectExpr(
        "id AS _group", "id AS _slice", "'' AS _cell", "'' AS _actual"
    )
    # Each pass writes only the slices it folds; `superseded_df` tracks the results replaced by a later pass.
    pass_dfs = [
        materialize(fold_slices(sliced_df, empty_state_df)).selectExpr(
            "*", "0 AS _pass"
        )
    ]
    superseded_df = pass_dfs[0].select(*_RESULT_KEY).limit(0)
    folded_df = unconverged_df = pass_dfs[0]
    while True:
        cells_df = unconverged_df.where("_cell IS NOT NULL").selectExpr(
            *_RESULT_KEY, "_cell", "_assumed", f"{actual_expr} AS _actual"
        )
        cells_df, mismatch_count = materialize_with_count(
            cells_df.where("coalesce(_assumed, _actual) IS NOT NULL"),
            mismatch_condition,
        )
        if not mismatch_count:
            return folded_df.where("_cell IS NULL").select(*schema.names)
        stale_slices_df = (
            cells_df.where(mismatch_condition).select(*_RESULT_KEY).distinct()
        )
        assumed_state_df = cells_df.where("_actual IS NOT NULL").join(
            stale_slices_df, _SLICE_KEY, "left_semi"
        )
        recomputed_df = materialize(
            fold_slices(
                sliced_df.join(stale_slices_df, _SLICE_KEY, "left_semi"),
                assumed_state_df,
            )
        )
        pass_dfs.append(recomputed_df.selectExpr("*", f"{len(pass_dfs)} AS _pass"))
        superseded_df = materialize(superseded_df.union(stale_slices_df))
        folded_df = union_all(pass_dfs).join(superseded_df, _RESULT_KEY, "left_anti")
        unconverged_df = folded_df.join(stale_slices_df, "_group", "left_semi")
