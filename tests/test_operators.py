"""Test the shared operators on edge cases that would break a naive implementation."""

import random
import re
from itertools import pairwise, product

import pytest
from pyspark.errors import PySparkException

from quayline import Tables, quality, reports
from quayline.operators import ordered
from quayline.operators.components import connected_components
from quayline.operators.folding import FoldRule
from quayline.operators.ordered import fold_in_order
from quayline.operators.relational import join_aggregate, aggregate_by
from quayline.operators.routes import (
    RouteIndex,
    StaticRouteIndex,
    explode_legs,
    explode_spans,
    explode_enclosing_spans,
)
from quayline.operators.running import with_prefix_max, with_lag, with_prefix_sum
from quayline.operators.scratch import materialize
from quayline.operators.tasks import runs_on_executors
from quayline.quality import references
from tests.compare import assert_same_rows, physical_plan

# IDs on both sides of every block boundary, plus the int64 minimum and maximum.
EDGE_IDS = sorted(
    {
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (0, 6, 16, 40, 62)
        for offset in (-1, 0, 1)
    }
)
EDGE_IDS = [-(2**63), *EDGE_IDS, 2**63 - 1]


@pytest.fixture
def eager_skew_handling(spark):
    """Return a session with broadcast joins disabled and the AQE skew threshold lowered to a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def test_running_aggregates_are_correct_across_block_boundaries(spark):
    values = random.Random(1).choices(range(-9, 10), k=len(EDGE_IDS))
    rows = [(key, n, value) for key in "ab" for n, value in zip(EDGE_IDS, values)]
    df = spark.createDataFrame(rows, "key string, n long, v long")
    assert_same_rows(
        with_prefix_sum(df.where("key = 'a'"), "v", "n", "total").select("n", "total"),
        [(n, sum(values[:i])) for i, n in enumerate(EDGE_IDS)],
    )
    assert_same_rows(
        with_prefix_max(df, "v", "n", "top", keys=["key"]).drop("v"),
        [
            (key, n, max(values[:i], default=None))
            for key in "ab"
            for i, n in enumerate(EDGE_IDS)
        ],
    )
    assert_same_rows(
        with_lag(df, "v", "n", "last", keys=["key"]).drop("v"),
        [
            (key, n, previous)
            for key in "ab"
            for n, previous in zip(EDGE_IDS, [None, *values])
        ],
    )


@pytest.mark.parametrize(
    "ids",
    [EDGE_IDS, [n for n in EDGE_IDS if abs(n) < 2**17]],
    ids=["far apart", "close"],
)
def test_routes_cover_exactly_the_calls_between_their_endpoints(spark, ids):
    calls = ids[1::2]
    endpoints = list(product([None, *ids], repeat=2))
    routes_df = spark.createDataFrame(endpoints, "fromport long, toport long")
    calls_df = spark.createDataFrame([(call,) for call in calls], "numberincruise long")
    index = RouteIndex(calls_df, routes_df)
    assert_same_rows(
        StaticRouteIndex(calls_df).covering(routes_df).locate(routes_df),
        index.locate(routes_df),
    )
    expected_legs = {
        (a, b): [call for call in calls if None not in (a, b) and a <= call < b]
        for a, b in endpoints
    }
    assert_same_rows(
        index.locate(routes_df).select("fromport", "toport", "legs", "ends_known"),
        [
            (a, b, len(legs), a in calls and b in calls)
            for (a, b), legs in expected_legs.items()
        ],
    )
    assert_same_rows(
        explode_legs(index.locate(routes_df))
        .join(index.stops(), "stop")
        .select("fromport", "toport", "leg"),
        [(*route, leg) for route, legs in expected_legs.items() for leg in legs],
    )


def test_spans_cover_each_leg_once_with_bounded_row_count(spark):
    rows = list(
        product(
            [0, 1, 15, 16, 17, 255, 256, 300], [0, 1, 15, 16, 17, 31, 256, 500, 4100]
        )
    )
    routes_df = spark.createDataFrame(rows, "first_stop long, legs long")
    covered_df = explode_spans(routes_df).join(
        explode_enclosing_spans(spark.range(4500), "id", 4100), "span"
    )
    assert_same_rows(covered_df.drop("span"), explode_legs(routes_df))
    long_route_df = spark.sql("SELECT 12345L AS first_stop, 987654321012L AS legs")
    assert explode_spans(long_route_df).count() < 300


def test_explode_legs_handles_route_longer_than_one_array(spark):
    legs_df = explode_legs(spark.sql("SELECT 5L AS first_stop, 200000L AS legs"))
    assert tuple(
        legs_df.selectExpr("count(*)", "count(DISTINCT stop)", "max(stop)").first()
    ) == (200000, 200000, 200004)


def test_locate_raises_for_unindexed_route(spark):
    index = RouteIndex(spark.range(3).toDF("numberincruise"))
    with pytest.raises(
        PySparkException, match="not among those the index was built for"
    ):
        index.locate(spark.sql("SELECT 1L AS fromport, 5000L AS toport")).collect()


def test_connected_components_on_path_and_star_graphs(spark, small_tasks):
    edges = [
        *pairwise(range(500)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    members = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-2, -1],
        list(range(500)),
        list(range(1000, 1300)),
    ]


@runs_on_executors
def take_both_if_free(state, event):
    is_free = not any([state.get((event.n,), 0), state.get((event.n + 1,), 0)])
    if is_free:
        state[event.n,] = state[event.n + 1,] = 1
    return (is_free,)


@pytest.mark.parametrize("counters", [False, True])
def test_fold_in_order_resolves_sequential_dependency_chain(
    spark, monkeypatch, counters
):
    monkeypatch.setattr(ordered, "EVENTS_PER_TASK", 25)
    events_df = spark.range(100).selectExpr("id AS n", "array(id, id + 1) AS touches")
    result_df = fold_in_order(
        events_df,
        "n",
        FoldRule(take_both_if_free, ["n"], "taken boolean", counters),
        keep=["n"],
    )
    assert_same_rows(result_df, [(n, n % 2 == 0) for n in range(100)])


def test_join_aggregate_enables_skew_join_optimization(eager_skew_handling):
    ids_df = eager_skew_handling.range(0, 90_000, 1, 8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS ballast"
    )
    counts_df = aggregate_by(skewed_df, ["key"], size="count(*)")
    plain_join_df = skewed_df.join(counts_df, "key").selectExpr("max(ballast ^ size)")
    skew_join_df = join_aggregate(skewed_df, counts_df, ["key"]).selectExpr(
        "max(ballast ^ size)"
    )
    assert plain_join_df.collect() == skew_join_df.collect()
    assert "skew=true" not in physical_plan(plain_join_df)
    assert "skew=true" in physical_plan(skew_join_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    plan = physical_plan(reports.cruise_revenue(spark, sample))
    assert (
        "GreaterThan(depdate,2023-06-30)" in plan and "IsNotNull(paymentdate)" in plan
    )
    assert "cargolines" not in plan and "clientid" not in plan
    assert "cargolines:array<struct<weight:decimal(9,3)>>" in physical_plan(
        reports.country_flows(spark, sample)
    )


def test_revenue_filters_to_recent_cruises_before_aggregation(spark, sample):
    plan = (
        reports.cruise_revenue(spark, sample)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    aggregate_subplan = plan.partition("sum(passenger_revenue")[2]
    assert (
        "Join LeftSemi" in aggregate_subplan
        and ">= scalar-subquery" in aggregate_subplan
    )


def test_foreign_key_check_scans_each_booking_table_twice(spark, sample, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        references, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(quality.check_foreign_keys(spark, sample))
    scans = re.findall(
        r"Location: .*/(\w+)\.parquet", "".join(map(physical_plan, captured_dfs))
    )
    assert (scans.count("ticket"), scans.count("shipmanifest")) == (2, 2)


def test_tables_raises_for_unknown_or_missing_table(spark):
    with pytest.raises(ValueError, match="unknown tables: boats"):
        Tables(spark, boats=spark.range(1))
    with pytest.raises(ValueError, match="table ship was not given"):
        Tables(spark)["ship"]
