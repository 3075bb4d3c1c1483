"""Aggregate route amounts into a step function over stops.

A route adds its amounts at its first stop and subtracts them after its last leg, so a sweep line over the
endpoints gives the totals regardless of route length. Stops are partitioned into blocks of 2^20 that are
swept independently, which bounds task size under skew, such as one ship having a third of all routes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayline.operators.relational import aggregate_by

BLOCK_BITS = 20


def explode_blocks(located_df: DataFrame) -> DataFrame:
    """Explode located routes into one row per `_block` of stops in which the route has a leg."""
    blocks_expr = f"sequence(shiftright(first_stop, {BLOCK_BITS}), shiftright(first_stop + legs - 1, {BLOCK_BITS}))"
    return located_df.selectExpr(
        "*", f"explode(if(legs > 0, {blocks_expr}, NULL)) AS _block"
    )


def build_step_function(
    located_df: DataFrame, keys: Sequence[str], **amounts: str
) -> DataFrame:
    """Return the segments between consecutive route endpoints for each key, omitting those that no route covers.

    Each segment has `first_stop` and `legs` like a route, the total of each of the integer `amounts` (null counts
    as 0), and an `opens` flag that is true if a route starts at the segment.
    """
    end_stop_expr = "first_stop + legs"
    endpoints_df = explode_blocks(located_df).selectExpr(
        "*",
        f"""stack(2, greatest(first_stop, shiftleft(_block, {BLOCK_BITS})), 1,
                     least({end_stop_expr}, shiftleft(_block + 1, {BLOCK_BITS})), -1) AS (_stop, _sign)""",
    )
    delta_exprs = {
        name: f"sum(_sign * coalesce({amount}, 0))"
        for name, amount in (amounts | {"_routes": "1"}).items()
    }
    deltas_df = aggregate_by(
        endpoints_df,
        [*keys, "_block", "_stop"],
        opens="bool_or(_stop = first_stop)",
        **delta_exprs,
    )
    window_spec = f"PARTITION BY {', '.join(keys)}, _block ORDER BY _stop"
    segments_df = deltas_df.selectExpr(
        *keys,
        "_stop AS first_stop",
        f"lead(_stop) OVER ({window_spec}) - _stop AS legs",
        "opens",
        *(
            f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in delta_exprs
        ),
    )
    return segments_df.where("_routes > 0").drop("_routes")
