"""Test shortest distances and PageRank on edge-case graphs, with a dense linear solve as the PageRank reference."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from quayline import network
from quayline.operators.propagation import pagerank, shortest_distances
from tests.compare import physical_plan

GRAPHS = {
    "chain into a dead end": [(n, n + 1, 1) for n in range(11)],
    "hub": [(n, 0, n) for n in range(1, 9)] + [(0, n, 1) for n in range(12)],
    "two islands": [
        (a, b, 1 + a)
        for a in range(12)
        for b in range(12)
        if a // 4 == b // 4 and a < 7
    ],
}


def make_edges_df(spark, edges, value_col):
    rows = ", ".join(str(edge).replace("None", "NULL") for edge in edges)
    return spark.sql(
        f"SELECT bigint(a) src, bigint(b) dst, double(c) {value_col} FROM VALUES {rows} AS t(a, b, c)"
    )


@pytest.mark.parametrize("shape", GRAPHS)
def test_pagerank_is_within_tolerance(spark, shape):
    adj = np.zeros((12, 12))
    for src, dst, weight in GRAPHS[shape]:
        adj[src, dst] += weight
    adj[adj.sum(axis=1) == 0] = 1
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * (adj / adj.sum(axis=1, keepdims=True)).T,
        np.full(12, 0.15 / 12),
    )
    scores_df = pagerank(
        spark.range(12).toDF("node"),
        make_edges_df(spark, GRAPHS[shape], "weight"),
        tolerance=1e-4,
    )
    assert (
        np.abs(
            np.array([score for _, score in sorted(scores_df.collect())]) - expected
        ).sum()
        < 1e-4
    )


def test_shortest_distances_prefers_lower_cost_over_fewer_hops(spark):
    chain = [(n, n + 1, 1) for n in range(12)]
    others = [
        (0, 12, 50),
        (12, 13, 0),
        (13, 12, 0),
        (3, 4, 9),
        (5, 5, 2),
        (20, 0, 1),
        (0, None, 1),
        (0, 21, None),
    ]
    result_df = shortest_distances(
        make_edges_df(spark, chain + others, "length"),
        spark.range(0, 31, 30).toDF("node"),
    )
    assert dict(result_df.collect()) == {n: n for n in range(13)} | {13: 12, 30: 0}


def test_rejects_non_convergent_input(spark):
    nodes_df = spark.range(2).toDF("node")
    with pytest.raises(ValueError):
        shortest_distances(
            make_edges_df(spark, [(0, 1, -1), (1, 0, 0)], "length"), nodes_df
        )
    with pytest.raises(ValueError):
        pagerank(
            nodes_df, make_edges_df(spark, [(0, 1, 1), (1, 0, 1)], "weight"), damping=1
        )


@pytest.mark.parametrize("job", [network.port_importance, network.port_sea_distances])
def test_physical_plans_contain_no_python_udfs(spark, sample, monkeypatch, job):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(job(spark, sample)))
    assert len(plans) > 1 and not re.search("Python|InPandas|InArrow", "".join(plans))
