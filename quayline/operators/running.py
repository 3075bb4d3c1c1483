"""Running totals and maxima over a whole table, or over a skewed key that holds a large share of it.

A plain window function would sort all rows of a key in one task. Instead, the 64-bit order is split
into blocks by its bits: each block is scanned independently and then combined with the aggregate of
all preceding blocks, which is computed recursively. `order` must be an integer that is unique within
`keys`, and keys must not be null; a window then holds at most 2^16 rows or 2^24 block aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayline.operators.relational import aggregate_by
from quayline.operators.scratch import materialize_with_count

_BLOCK_BITS = (16, 24, 24)

BLOCK_SIZE = 2 ** _BLOCK_BITS[0]

_COMBINE_EXPRS = {
    "sum": "coalesce(_carried, 0) + coalesce(_within, 0)",
    "max": "greatest(_carried, _within)",
}


def with_prefix_sum(
    df: DataFrame,
    value_expr: str,
    order: str,
    name: str,
    keys: Sequence[str] = (),
    one_block: bool = False,
) -> DataFrame:
    """Add column `name` with the sum of `value_expr` over rows with the same keys and a lower `order`, or 0 if none.

    Callers that guarantee 0 <= order < BLOCK_SIZE can set `one_block` to skip the upper levels.
    """
    level_bits = _BLOCK_BITS[:1] if one_block else _BLOCK_BITS
    return _aggregate_preceding(
        df, "sum", value_expr, order, keys, level_bits
    ).withColumnRenamed("_before", name)


def with_prefix_max(
    df: DataFrame, value_expr: str, order: str, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the maximum of `value_expr` over rows with the same keys and a lower `order`."""
    return _aggregate_preceding(df, "max", value_expr, order, keys).withColumnRenamed(
        "_before", name
    )


def with_lag(
    df: DataFrame, value_expr: str, order: str, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the previous row's `value_expr`, like the `lag` window function."""
    scanned_df = _aggregate_preceding(
        df, "max", f"struct({order} AS position, {value_expr} AS value)", order, keys
    )
    return scanned_df.selectExpr("* EXCEPT (_before)", f"_before.value AS {name}")


def apply_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform_small` to keys whose rows fit a plain window and `transform_large` to the rest.

    A block scan costs several shuffles and gains nothing when each block holds only a row or two per key.
    Note that `df` is read more than once.
    """
    hot_keys_df, hot_key_count = materialize_with_count(
        aggregate_by(df, keys, size="count(*)").where(f"size > {BLOCK_SIZE}")
    )
    if not hot_key_count:
        return transform_small(df)
    return transform_small(df.join(hot_keys_df, list(keys), "left_anti")).unionByName(
        transform_large(df.join(hot_keys_df, list(keys), "left_semi"))
    )


def _aggregate_preceding(
    df: DataFrame,
    agg_func: str,
    value_expr: str,
    order: str,
    keys: Sequence[str],
    level_bits: Sequence[int] = _BLOCK_BITS,
) -> DataFrame:
    # Flip the sign bit so that negative values sort first when interpreted as unsigned.
    positioned_df = df.selectExpr(
        "*",
        f"bigint({order}) ^ shiftleft(1L, 63) AS _position",
        f"{value_expr} AS _value",
    )
    return _prefix_scan(positioned_df, agg_func, keys, level_bits).select(
        *df.columns, "_before"
    )


def _prefix_scan(
    df: DataFrame, agg_func: str, keys: Sequence[str], level_bits: Sequence[int]
) -> DataFrame:
    block_keys = [*keys, "_block"]
    within_block_expr = f"""{agg_func}(_value) OVER (
        PARTITION BY {", ".join(block_keys)} ORDER BY _position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    df = df.selectExpr("*", f"shiftrightunsigned(_position, {level_bits[0]}) AS _block")
    if level_bits[1:]:
        block_totals_df = aggregate_by(
            df, [*keys, "_block AS _position"], _value=f"{agg_func}(_value)"
        )
        block_prefixes_df = _prefix_scan(
            block_totals_df, agg_func, keys, level_bits[1:]
        )
        scanned_df = df.selectExpr("*", f"{within_block_expr} AS _within").join(
            block_prefixes_df.selectExpr(
                *keys, "_position AS _block", "_before AS _carried"
            ),
            block_keys,
            "left",
        )
    else:
        # The top level has one block per key, so without keys coalesce to one partition to avoid a shuffle.
        scanned_df = (df if keys else df.coalesce(1)).selectExpr(
            "*", f"{within_block_expr} AS _within", "NULL AS _carried"
        )
    return scanned_df.selectExpr(
        "* EXCEPT (_block, _carried, _within)", f"{_COMBINE_EXPRS[agg_func]} AS _before"
    )
