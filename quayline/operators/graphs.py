"""Minimum-cost paths on a graph split into partitions of bounded size.

Running one Spark job per hop would be slow on a deep graph, however small. Instead, each task iterates
on its partition until convergence, and jobs only propagate results across partition boundaries. The
number of partitions is derived from the edge count.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.scratch import materialize_with_count
from quayline.operators.tasks import runs_on_executors

EDGES_PER_PART = 500_000


def find_best_paths(
    edges: DataFrame,
    start_nodes: DataFrame,
    extend: Callable[[np.ndarray, dict], np.ndarray],
    num_salts: int = 1,
) -> DataFrame:
    """Return the minimum `label` (path cost) for each `node` reachable from each `origin`, with no depth limit.

    `start_nodes` holds the initial (origin, node, label) rows. `edges` has `src`, `dst`, numeric
    attributes and a `region` key shared by edges that should be colocated. `extend(labels, attributes)`
    returns the labels after traversing the given edges, or infinity where an edge cannot be traversed;
    it must be monotonically non-decreasing in the label. Origins are hashed into `num_salts` salt
    buckets (the `lane` column) so that each partition can be processed by several tasks.
    """
    edges, num_partitions = _partition_edges(edges, "region")
    node_partitions = edges.selectExpr("src AS node", "part AS entered").distinct()
    salted_edges = edges.selectExpr(
        "* EXCEPT (region)", f"explode(sequence(0, {num_salts - 1})) AS lane"
    )
    best = frontier = start_nodes.selectExpr("origin", "node", "double(label) AS label")

    def relax_partition(
        partition_edges: pd.DataFrame, arrivals: pd.DataFrame
    ) -> pd.DataFrame:
        return _relax_edges(partition_edges, arrivals, extend)

    while True:
        salted_frontier = frontier.join(node_partitions, "node").selectExpr(
            "*", f"pmod(hash(origin), {num_salts}) AS lane"
        )
        cogrouped = salted_edges.groupBy("part", "lane").cogroup(
            salted_frontier.groupBy("entered", "lane")
        )
        merged = aggregate_by(
            union_all(
                [
                    best.selectExpr("*", "label AS known"),
                    cogrouped.applyInPandas(relax_partition, best.schema),
                ]
            ),
            ["origin", "node"],
            label="min(label)",
            improved="min(label) IS DISTINCT FROM min(known)",
        )
        if num_partitions == 1:
            return merged.drop("improved")
        merged, num_improved = materialize_with_count(merged, "improved")
        best = merged.drop("improved")
        frontier = merged.where("improved").drop("improved")
        if not num_improved:
            return best


def _partition_edges(edges: DataFrame, partition_key: str) -> tuple[DataFrame, int]:
    """Add a `part` column by hashing `partition_key`, and return the edges and the partition count.

    All edges with the same key must fit in one partition.
    """
    edges, num_edges = materialize_with_count(edges)
    num_partitions = max(1, ceil(num_edges / EDGES_PER_PART))
    return (
        edges.selectExpr("*", f"pmod(hash({partition_key}), {num_partitions}) AS part"),
        num_partitions,
    )


@runs_on_executors
def _relax_edges(
    edges: pd.DataFrame, arrivals: pd.DataFrame, extend: Callable
) -> pd.DataFrame:
    """Run Bellman-Ford within one partition, relaxing only edges whose source label just improved."""
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
    src, dst = codes.reshape(2, -1)
    attributes = {
        name: edges[name].to_numpy()
        for name in edges.columns.drop(["src", "dst", "part", "lane"])
    }
    results = [arrivals[["origin", "node", "label"]]]
    for origin, seeds in arrivals.groupby("origin"):
        labels = np.full(len(nodes), np.inf)
        labels[nodes.get_indexer(seeds["node"])] = seeds["label"]
        improved = np.isfinite(labels)
        while improved.any():
            active_edges, previous_labels = np.flatnonzero(improved[src]), labels.copy()
            candidate_labels = extend(
                previous_labels[src[active_edges]],
                {name: values[active_edges] for name, values in attributes.items()},
            )
            np.minimum.at(labels, dst[active_edges], candidate_labels)
            improved = labels < previous_labels
        reachable = np.isfinite(labels)
        results.append(
            pd.DataFrame(
                {"origin": origin, "node": nodes[reachable], "label": labels[reachable]}
            )
        )
    return pd.concat(results)
