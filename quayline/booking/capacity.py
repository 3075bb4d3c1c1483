"""Cabin and cargo capacity used by stored bookings on each leg.

Paid and held usage are tracked separately: a hold (an unpaid booking) is never cancelled, but it only
counts against requests that are paid early, so their sum can legitimately exceed capacity.
"""

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.amounts import to_kilograms, to_tonnes
from quayline.operators.relational import join_aggregate, aggregate_by
from quayline.operators.routes import RouteIndex, explode_legs
from quayline.operators.steps import build_step_function
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import bookings, cabins

# A space is a cabin (kind 'ticket') or a ship's cargo hold (kind 'manifest', cabinid 0).
SPACE_KEY = ["shipid", "cabinid", "kind"]

# The cabinid of the requested space.
REQUESTED_CABIN_ID = "if(kind = 'ticket', cabinid, 0)"

_AMOUNT_BY_STATUS = {
    "paid": "if(paymentdate IS NULL, 0, amount)",
    "held": "if(paymentdate IS NULL, amount, 0)",
}


def route_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each stored booking into the legs that it occupies and is billed for."""
    db = open_tables(spark, source)
    bookings_df = bookings(db)
    route_index = RouteIndex(db.portincruise, bookings_df)
    return (
        explode_legs(route_index.locate(bookings_df))
        .join(route_index.stops(), "stop")
        .selectExpr(
            "kind",
            "booking_id",
            "leg",
            "int(stop - first_stop + 1) AS leg_no",
            "cruiseid",
            "portid",
        )
    )


def cabin_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid seats, held seats and capacity for every cabin and leg with a ticket."""
    db = open_tables(spark, source)
    route_index = RouteIndex(db.portincruise, db.ticket)
    return (
        compute_usage_per_leg(route_index.locate(bookings(db, ["ticket"])))
        .join(route_index.stops(), "stop")
        .join(cabins(db), ["shipid", "cabinid"], "left")
        .select("shipid", "cabinid", "leg", "paid", "held", "seats")
    )


def ship_leg_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid tonnes, held tonnes and tonnage for every ship and leg with a cargo line."""
    db = open_tables(spark, source)
    route_index = RouteIndex(db.portincruise, db.shipmanifest)
    return (
        compute_usage_per_leg(route_index.locate(bookings(db, ["manifest"])))
        .join(route_index.stops(), "stop")
        .join(db.ship, "shipid", "left")
        .selectExpr(
            "shipid",
            "leg",
            f"{to_tonnes('paid')} AS paid",
            f"{to_tonnes('held')} AS held",
            "tonnage",
        )
    )


def overbooked_sailings(spark: SparkSession, source: Source) -> DataFrame:
    """Count the legs that exceed seat or tonnage capacity per cruise and ship, with and without holds."""
    db = open_tables(spark, source)
    bookings_df = bookings(db)
    route_index = RouteIndex(db.portincruise, bookings_df)
    overbooked_df = (
        compute_usage_steps(route_index.locate(bookings_df))
        .join(get_capacities(db), SPACE_KEY)
        .where("greatest(paid, paid + held) > capacity")
    )
    return aggregate_by(
        explode_legs(overbooked_df).join(route_index.stops(), "stop"),
        ["cruiseid", "shipid"],
        cabin_legs_over="count_if(kind = 'ticket' AND paid + held > capacity)",
        paid_cabin_legs_over="count_if(kind = 'ticket' AND paid > capacity)",
        cargo_legs_over="count_if(kind = 'manifest' AND paid + held > capacity)",
        paid_cargo_legs_over="count_if(kind = 'manifest' AND paid > capacity)",
    )


def displaced_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the holds that no longer fit on at least one leg because paid bookings have used the capacity."""
    db = open_tables(spark, source)
    bookings_df = bookings(db)
    route_index = RouteIndex(db.portincruise, bookings_df)
    holds_df = route_index.locate(bookings_df.where("paymentdate IS NULL")).join(
        get_capacities(db), SPACE_KEY
    )
    paid_usage_df = compute_usage_per_leg(
        route_index.locate(bookings_df.where("paymentdate IS NOT NULL"))
    )
    displaced_legs_df = join_aggregate(
        explode_legs(holds_df), paid_usage_df, [*SPACE_KEY, "stop"]
    ).where("coalesce(paid, 0) + amount > capacity")
    displaced_holds_df = aggregate_by(
        displaced_legs_df,
        ["kind", "booking_id", "clientid"],
        lost_legs="count(*)",
        stop="min(stop)",
    )
    return displaced_holds_df.join(route_index.stops(), "stop").selectExpr(
        "kind", "booking_id", "clientid", "lost_legs", "leg AS first_lost_leg"
    )


def get_capacities(db: Tables) -> DataFrame:
    """Return the `capacity` of every space in the same unit as a booking's amount: seats or kilograms."""
    cabin_capacity_df = cabins(db).selectExpr(
        "'ticket' AS kind", "shipid", "cabinid", "bigint(seats) AS capacity"
    )
    cargo_capacity_df = db.ship.where("tonnage IS NOT NULL").selectExpr(
        "'manifest' AS kind",
        "shipid",
        "0 AS cabinid",
        f"{to_kilograms('tonnage')} AS capacity",
    )
    return cabin_capacity_df.unionByName(cargo_capacity_df)


def get_occupying_bookings(db: Tables, kind: str) -> DataFrame:
    """Return shipid, cabinid, fromport, toport, `paid` and `held` for bookings of `kind` with a non-zero amount."""
    amount_exprs = (f"{expr} AS {status}" for status, expr in _AMOUNT_BY_STATUS.items())
    return (
        bookings(db, [kind])
        .where("amount != 0")
        .selectExpr("shipid", "cabinid", "fromport", "toport", *amount_exprs)
    )


def compute_usage_steps(located_df: DataFrame) -> DataFrame:
    """Sum the `paid` and `held` amounts of located bookings per space and range of legs between booking endpoints."""
    return build_step_function(
        located_df.where("amount IS NOT NULL"), SPACE_KEY, **_AMOUNT_BY_STATUS
    )


def compute_usage_per_leg(located_df: DataFrame) -> DataFrame:
    """Explode the result of `compute_usage_steps` into one row per leg, identified by its `stop`."""
    return explode_legs(compute_usage_steps(located_df)).select(
        *SPACE_KEY, "stop", *_AMOUNT_BY_STATUS
    )
