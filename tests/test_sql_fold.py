"""Test the JVM-side SQL fold for small groups and the aggregation of usage over ranges of consecutive legs."""

import random
from collections import Counter

import pytest

from quayline import plans
from quayline.operators import ordered, steps
from quayline.operators.routes import explode_legs
from quayline.operators.sql_fold import SqlFoldRule, fold_in_sql, sql_let, merge_maps
from tests.clerk import ReferenceModel
from tests.compare import assert_same_rows
from tests.snapshots import read_snapshot


@pytest.fixture
def only_sql(monkeypatch):
    monkeypatch.setattr(ordered, "EVENTS_PER_ROW", 10_000)
    monkeypatch.delattr(ordered, "_fold_in_python")


def test_rejected_event_does_not_consume_capacity(spark):
    step_sql = sql_let(
        f"""struct(struct(if(fits, {merge_maps("state.used", "map(event.bin, after)")}, state.used)),
            if(event.size < 0, NULL, struct(fits)))""",
        after="coalesce(state.used[event.bin], 0) + event.size",
        fits="after <= 10",
    )
    rows = [
        (1, 4, 0, 4),
        (1, 1, 0, 6),
        (1, 2, 0, 5),
        (1, 3, 1, 5),
        (2, 5, 0, 10),
        (2, 6, 0, -3),
        (2, 7, 0, 3),
    ]
    df = spark.createDataFrame(rows, "team int, turn int, bin int, size int")
    result_df = fold_in_sql(
        df,
        "team",
        "turn",
        SqlFoldRule("used map<int, int>", step_sql),
        ["turn"],
        "fits boolean",
    )
    assert_same_rows(
        result_df, [(1, True), (2, False), (3, True), (4, True), (5, True), (7, True)]
    )


def test_sql_ticket_booking_matches_reference_model(spark, storm, only_sql):
    assert_same_rows(
        plans.book_tickets(spark, storm),
        ReferenceModel(read_snapshot(storm)).sell_tickets(),
    )


def test_sql_manifest_booking_matches_reference_model(spark, storm, only_sql):
    expected = [
        (seq, *outcome[:3])
        for seq, outcome in ReferenceModel(read_snapshot(storm)).ship_cargo().items()
    ]
    assert_same_rows(plans.book_manifests(spark, storm).drop("manifestid"), expected)


@pytest.mark.parametrize("block_bits", [2, 20])
def test_step_function_matches_per_leg_totals(spark, monkeypatch, block_bits):
    monkeypatch.setattr(steps, "BLOCK_BITS", block_bits)
    rng, totals = random.Random(block_bits), Counter()
    loads = rng.choices([-2, 1, 5, None], k=50)
    routes = [
        (rng.randrange(3), rng.randrange(60), rng.randrange(9), load) for load in loads
    ]
    for ship, first_stop, legs, load in routes:
        totals.update(
            {(ship, stop): load or 0 for stop in range(first_stop, first_stop + legs)}
        )
    routes_df = spark.createDataFrame(
        routes, "ship int, first_stop long, legs long, load long"
    )
    steps_df = steps.build_step_function(routes_df, ["ship"], total="load")
    assert_same_rows(
        explode_legs(steps_df).select("ship", "stop", "total"),
        [(*key, total) for key, total in totals.items()],
    )
    assert_same_rows(
        steps_df.where("opens").select("ship", "first_stop"),
        {route[:2] for route in routes if route[2]},
    )


def test_step_function_row_count_does_not_grow_with_route_length(spark):
    routes_df = spark.sql(
        "SELECT 1 AS ship, * FROM VALUES (0L, 900000L), (5L, 1000000L) AS routes(first_stop, legs)"
    )
    steps_df = steps.build_step_function(routes_df, ["ship"], routes="1").select(
        "first_stop", "legs", "routes"
    )
    assert_same_rows(steps_df, [(0, 5, 1), (5, 899_995, 2), (900_000, 100_005, 1)])
