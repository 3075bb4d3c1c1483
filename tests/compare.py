"""Helpers for comparing results as multisets of rows and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.catalog import get_reference_sql
from quayline.sources.schemas import SCHEMAS
from tests.clerk import COLUMN_TYPES, KEY_COLUMNS, ReferenceModel


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_to_hashable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr)[:5]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        unexpected or missing
    ), f"unexpected rows {unexpected}; missing rows {missing}"


def assert_table_matches(actual_df, model: ReferenceModel, table: str) -> None:
    """Assert that a table matches the reference model, comparing supplied keys but ignoring generated ones."""
    rows = actual_df.select(KEY_COLUMNS[table], *COLUMN_TYPES[table]).collect()
    assert len({row[0] for row in rows} - {None}) == len(rows)
    expected = model.rows[table]
    assert_same_rows(
        [(key if key in expected else None, *values) for key, *values in rows],
        [
            (key if isinstance(key, int) else None, *map(row.get, COLUMN_TYPES[table]))
            for key, row in expected.items()
        ],
    )


def run_reference_sql(job: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_reference_sql()[job]).to_arrow_table()


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def count_shuffles(column: str, *dfs: DataFrame) -> int:
    """Count the exchanges in the DataFrames' physical plans whose input includes `column`."""
    inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", "".join(map(physical_plan, dfs))
    )
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in inputs)


def count_scans(column_pattern: str, *dfs: DataFrame) -> int:
    """Count the Parquet scans in the DataFrames' physical plans that read a column matching the regex."""
    outputs = re.findall(
        r"\(\d+\) Scan parquet.*\nOutput \[\d+\]: (.*)",
        "".join(map(physical_plan, dfs)),
    )
    return sum(
        bool(re.search(rf"\b({column_pattern})#", columns)) for columns in outputs
    )


def max_operator_output_rows(rows: DataFrame) -> int:
    """Execute `rows` and return the largest output row count of any operator in its plan."""

    def max_output_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return max_output_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        row_count = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                row_count,
                *(max_output_rows(children.apply(i)) for i in range(children.size())),
            ]
        )

    rows.collect()
    return max_output_rows(rows._jdf.queryExecution().executedPlan())


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian, nested-loop or existence joins and no row-at-a-time Python UDFs.

    These joins either compare all pairs of rows or cannot be split across tasks.
    """
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|ExistenceJoin|BatchEvalPython", plan
    ), plan


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
