"""Shortest distances and PageRank by message passing, where each hop is an edge join followed by an aggregation.

Every node has a self-loop, flagged `own`, that carries its current value forward. Each hop therefore reads the values
once, and the query plan grows linearly with the number of hops. Every few hops the values are written to the
checkpoint directory, which truncates the lineage and collects the convergence metrics. For high-degree nodes,
incoming messages are partially aggregated before the shuffle, and AQE can split the skewed outgoing edges.
"""

from pyspark.sql import DataFrame

from quayline.operators.relational import join_aggregate, aggregate_by, union_all
from quayline.operators.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

HOPS_PER_CHECKPOINT = 5


def shortest_distances(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the shortest `distance` to every `node` reachable from `sources_df`, with no depth limit.

    Edges have columns (src, dst, length). Edges containing a null are ignored, and a negative length raises ValueError.
    """
    edges_df, min_length = materialize_with_metrics(
        edges_df.select("src", "dst", "length").dropna(), "min(length)"
    )
    if min_length is not None and min_length < 0:
        raise ValueError("no edge may have a negative length")
    nodes_df = sources_df.select("node").union(edges_df.select("dst")).distinct()
    edges_df = _with_self_loops(edges_df, nodes_df, "length")
    distances_df = sources_df.selectExpr("node", "0D AS distance", "true AS improved")
    improved = True
    while improved:
        for _ in range(HOPS_PER_CHECKPOINT):
            distances_df = _aggregate_messages(
                _send_messages(distances_df, edges_df).where("improved OR own"),
                distance="min(distance + length)",
                improved="min(distance + length) IS DISTINCT FROM min(if(own, distance, NULL))",
            )
        distances_df, improved = materialize_with_count(distances_df, "improved")
    return distances_df.drop("improved")


def pagerank(
    nodes_df: DataFrame,
    links_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the PageRank `score` of every `node` given links (src, dst, weight), normalized to sum to 1.

    The L1 error is below `tolerance`. Redistributing the score of dangling nodes uniformly only scales the result,
    so this solves x = 1 + damping * inflow(x) and then normalizes. Links without a positive weight are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    links_df = materialize(links_df.where("weight > 0"))
    out_weights_df = aggregate_by(links_df, ["src"], total="sum(weight)")
    transitions_df = join_aggregate(links_df, out_weights_df, ["src"]).selectExpr(
        "src", "dst", f"{damping}D * weight / total AS share"
    )
    edges_df = _with_self_loops(transitions_df, nodes_df, "share")
    scores_df = nodes_df.selectExpr("node", "1D AS score")
    while True:
        for _ in range(HOPS_PER_CHECKPOINT):
            scores_df = _aggregate_messages(
                _send_messages(scores_df, edges_df),
                score="1 + sum(share * score)",
                before="max(if(own, score, NULL))",
            )
        scores_df, mean_delta, mean_score, prev_mean_score = materialize_with_metrics(
            scores_df, "avg(abs(score - before))", "avg(score)", "avg(before)"
        )
        # Each further hop shrinks the delta by a factor of `damping`, and normalizing at most doubles the error.
        if (
            mean_score is None
            or 2 * damping * mean_delta <= (1 - damping) * tolerance * mean_score
        ):
            total_score = aggregate_by(scores_df, [], total="sum(score)").scalar()
            return scores_df.select(
                "node", (scores_df.score / total_score).alias("score")
            )
        # Rescale to the total that a hop would preserve, which removes the slowest-converging error component.
        scores_df = scores_df.selectExpr(
            "node", f"1 + (score - 1) / {1 + prev_mean_score - mean_score}D AS score"
        )


def _with_self_loops(
    edges_df: DataFrame, nodes_df: DataFrame, weight_column: str
) -> DataFrame:
    self_loops_df = nodes_df.selectExpr(
        "node AS src", "node AS dst", f"0D AS {weight_column}", "true AS own"
    )
    return materialize(
        union_all([edges_df.selectExpr("*", "false AS own"), self_loops_df]).hint(
            "rebalance"
        )
    )


def _send_messages(values_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    return join_aggregate(
        edges_df, values_df.withColumnRenamed("node", "src"), ["src"], "inner"
    )


def _aggregate_messages(messages_df: DataFrame, **aggregations: str) -> DataFrame:
    return aggregate_by(messages_df, ["dst AS node"], **aggregations)
