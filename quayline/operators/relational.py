"""Joins and relational helpers that stay parallel under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Optional boolean column in upsert input; true marks the row as a delete.
TOMBSTONE_COLUMN = "_removed"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by `keys` and compute the named aggregations; both are SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to an `aggregated_df` that was just aggregated by the join key.

    Spark would reuse the aggregation's partitioning for the join, which prevents AQE from splitting skewed
    partitions. Recomputing the key forces a separate shuffle of `aggregated_df`, so skew handling applies.
    """
    return df.join(
        aggregated_df.withColumns({key: expr(f"greatest({key}, {key})") for key in on}),
        list(on),
        how,
    )


def upsert(
    table: DataFrame, updates_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return `table` with `updates_df` upserted by key. Tombstone rows only delete the matching row."""
    unchanged_df = table.join(
        updates_df.select(*key_columns), list(key_columns), "left_anti"
    )
    return unchanged_df.unionByName(drop_tombstones(updates_df)).select(*table.columns)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out rows marked as deletes and drop the tombstone column, if present."""
    return (
        df.where(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in df.columns
        else df
    )


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the highest `order_by` for each key, partially aggregating before the shuffle."""
    value_columns = ", ".join(
        column for column in df.columns if column not in key_columns
    )
    latest_df = aggregate_by(
        df, key_columns, newest=f"max_by(struct({value_columns}), {order_by})"
    )
    return latest_df.select(*key_columns, "newest.*").select(*df.columns)


def top_with_ties(df: DataFrame, column: str) -> DataFrame:
    """Return all rows where `column` equals its overall maximum, without a global sort."""
    return df.where(col(column) == df.agg(F.max(column)).scalar())
