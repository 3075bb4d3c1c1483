"""Connected components by repeated local contraction.

Each node is assigned to the node with the lowest hash among itself and its neighbours, and the graph
is contracted to these clusters. Even a long chain shrinks by a constant factor per round. Once the
remaining edges fit in one task, they are labelled with NumPy. See Łącki, Mirrokni and
Włodarczyk, "Connected components at scale via local contractions" (2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.operators.relational import aggregate_by
from quayline.operators.scratch import materialize, materialize_with_count
from quayline.operators.tasks import runs_on_executors

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` for an undirected graph of bigint edges (a, b).

    A component is identified by one of its nodes. Nodes that only have self-loops are omitted.
    """
    edges, num_edges = materialize_with_count(_normalize_edges(edges))
    contractions = []
    while num_edges > EDGES_PER_TASK:
        clusters = materialize(_assign_clusters(edges, seed=len(contractions)))
        contractions.append(clusters)
        for endpoint in ("a", "b"):
            joined = edges.withColumnRenamed(endpoint, "node").join(clusters, "node")
            edges = joined.drop("node").withColumnRenamed("cluster", endpoint)
        edges, num_edges = materialize_with_count(_normalize_edges(edges))

    labels = edges.coalesce(1).mapInArrow(_label_nodes, "node bigint, component bigint")
    labels = labels if num_edges else labels.limit(0)
    for clusters in reversed(contractions):
        labelled = clusters.join(
            labels.withColumnRenamed("node", "cluster"), "cluster", "left"
        )
        labels = labelled.selectExpr(
            "node", "coalesce(component, cluster) AS component"
        )
    return labels


def filter_connected_rows(
    df: DataFrame, node: str, edges: DataFrame, seed_keys: DataFrame
) -> DataFrame:
    """Return the rows of `df` in the same connected component as any row matching `seed_keys`.

    `node` is a SQL expression for a row's node ID.
    """
    labelled = df.selectExpr("*", f"{node} AS node").join(
        connected_components(edges), "node", "left"
    )
    labelled = materialize(
        labelled.selectExpr(*df.columns, "coalesce(component, node) AS _component")
    )
    seed_components = labelled.join(seed_keys, seed_keys.columns, "left_semi").select(
        "_component"
    )
    return labelled.join(seed_components, "_component", "left_semi").drop("_component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_clusters(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_sql = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node_sql} AS winner"
    )
    return aggregate_by(
        candidates, ["node"], cluster=f"min_by(winner, xxhash64(winner, {seed}))"
    )


@runs_on_executors
def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components by vectorized union-find: link each edge's higher root to the lower, compress paths, repeat."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
