"""Audits for stored rows that satisfy all declared constraints but violate business rules."""

from pyspark.sql import DataFrame, SparkSession

from quayline.booking.requests import with_cabin, with_cargo_ship, with_port_fees
from quayline.functions.amounts import to_tonnes
from quayline.functions.tariff import TICKET_PRICE, manifest_price
from quayline.operators.relational import join_aggregate, aggregate_by
from quayline.operators.routes import RouteIndex
from quayline.operators.running import with_lag, with_prefix_sum
from quayline.operators.scratch import materialize
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import bookings, dated_assignments


def audit_ticket_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored tickets whose price differs from the tariff, or that have no tariff price."""
    db = open_tables(spark, source)
    tickets = with_cabin(db, RouteIndex(db.portincruise, db.ticket).locate(db.ticket))
    return _find_price_mismatches(
        tickets.selectExpr(
            "ticketid", "legs", "ticketcost", f"{TICKET_PRICE} AS expected"
        ),
        "ticketcost",
    )


def audit_manifest_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored manifests whose price differs from the tariff for their lines, route and ports, or that have no tariff price."""
    db = open_tables(spark, source)
    manifests = RouteIndex(db.portincruise, db.shipmanifest).locate(
        bookings(db, ["manifest"])
    )
    repriced = with_cargo_ship(db, with_port_fees(db, manifests)).selectExpr(
        "booking_id AS manifestid",
        "legs",
        f"{to_tonnes('amount')} AS weight",
        "price AS totalcost",
        f"{manifest_price('weight')} AS expected",
    )
    return _find_price_mismatches(repriced, "totalcost")


def audit_repeated_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings that duplicate an earlier one in every column but the id, double-counting capacity and charges.

    These are refund candidates, not confirmed errors: a client may have wanted two identical tickets.
    """
    db = open_tables(spark, source)

    def find_duplicates(kind: str, df: DataFrame) -> DataFrame:
        id_col, *value_cols = df.columns
        content_sql = f"struct({', '.join(value_cols)})"
        hashed = df.selectExpr(
            f"{id_col} AS booking_id",
            f"{content_sql} AS content",
            f"xxhash64({content_sql}) AS fingerprint",
        )
        # Only the few bookings that share a hash are shuffled and compared in full.
        duplicate_hashes = aggregate_by(
            hashed, ["fingerprint"], copies="count(*)"
        ).where("copies > 1")
        candidates = materialize(
            hashed.join(materialize(duplicate_hashes), "fingerprint", "left_semi")
        )
        originals = aggregate_by(candidates, ["content"], original_id="min(booking_id)")
        duplicates = join_aggregate(candidates, originals, ["content"]).where(
            "booking_id != original_id"
        )
        return duplicates.selectExpr(
            f"'{kind}' AS kind", "booking_id", "original_id", "content.clientid"
        )

    return find_duplicates("ticket", db.ticket).unionByName(
        find_duplicates("manifest", db.shipmanifest)
    )


def audit_booking_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored bookings with an invalid route or ship, one row per problem.

    NO_LEGS: the route is empty or reversed. OTHER_CRUISE: the route includes a port call of another cruise.
    SHIP_NOT_ASSIGNED: the ship is not assigned to the cruise. SHIP_RETIRED: it was decommissioned before departure.
    """
    db = open_tables(spark, source)
    # Gaps and islands: a `stretch` is a contiguous sequence of one cruise's calls. A route stays on its cruise
    # if and only if both endpoints are in the same stretch, which avoids exploding routes into legs.
    calls = with_lag(
        db.portincruise.drop("portid"), "cruiseid", "numberincruise", "cruise_before"
    )
    calls = materialize(
        calls.selectExpr(
            "* EXCEPT (cruise_before)", "int(NOT cruiseid <=> cruise_before) AS opens"
        )
    )
    calls = with_prefix_sum(calls, "opens", "numberincruise", "opened")
    calls = materialize(
        calls.selectExpr("numberincruise", "cruiseid", "opened + opens AS stretch")
    )

    origin_calls = calls.toDF("fromport", "cruiseid", "stretch").join(
        db.cruise, "cruiseid", "left"
    )
    problem_conditions = {
        "NO_LEGS": "toport <= fromport",
        "OTHER_CRUISE": "fromport < toport AND stretch != last_stretch",
        "SHIP_NOT_ASSIGNED": "captainid IS NULL",
        "SHIP_RETIRED": "decommissiondate < depdate",
    }
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in problem_conditions.items()
    )
    return (
        bookings(db)
        .join(origin_calls, "fromport")
        .join(
            calls.selectExpr("numberincruise AS toport", "stretch AS last_stretch"),
            "toport",
        )
        .join(db.shipincruise, ["cruiseid", "shipid"], "left")
        .join(db.ship.where("decommissiondate IS NOT NULL"), "shipid", "left")
        .selectExpr(
            "kind",
            "booking_id",
            f"explode(array({problems_sql})) AS problem",
            "cruiseid",
        )
        .where("problem IS NOT NULL")
    )


def audit_retired_ships(spark: SparkSession, source: Source) -> DataFrame:
    """Return ships whose status is inconsistent with their decommission act, or that depart after decommissioning."""
    db = open_tables(spark, source)
    departures = aggregate_by(
        dated_assignments(db), ["shipid", "depdate"], cruises="count(*)"
    )
    post_decommission = aggregate_by(
        departures.join(db.ship, "shipid").where("depdate > decommissiondate"),
        ["shipid"],
        later_cruises="sum(cruises)",
        last_departure="max(depdate)",
    )
    ships = db.ship.join(post_decommission, "shipid", "left").selectExpr(
        "shipid",
        "status",
        "decommissiondate",
        "(status = 'dec') != (decommissiondate IS NOT NULL) AS status_mismatch",
        "coalesce(later_cruises, 0) AS later_cruises",
        "last_departure",
    )
    return ships.where("status_mismatch OR later_cruises > 0")


def _find_price_mismatches(repriced: DataFrame, price_col: str) -> DataFrame:
    mismatches = repriced.where(f"{price_col} IS DISTINCT FROM expected")
    return mismatches.selectExpr(
        "*", f"CAST({price_col} - expected AS decimal(18,2)) AS difference"
    )
