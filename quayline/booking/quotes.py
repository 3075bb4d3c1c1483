"""Price quotes for requests and holds. Nothing is booked, and the price limit is not enforced."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.booking.availability import build_loading_plans
from quayline.booking.requests import with_cabin, with_cargo_ship, with_port_fees
from quayline.functions.amounts import to_tonnes
from quayline.functions.tariff import (
    HOLD_DAYS,
    LIST_HANDLING_FEE,
    TICKET_PRICE,
    manifest_price,
)
from quayline.operators.routes import RouteIndex
from quayline.sources.schemas import REPORT_DATE
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import bookings, dated_calls, deduplicated_requests


def quote_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Price each ticket request at the cabin's fare per leg, or at one cent per leg if unpaid."""
    db = open_tables(spark, source)
    requests_df = RouteIndex(db.portincruise, db.booking_request).locate(
        deduplicated_requests(db, "ticket")
    )
    return with_cabin(db, requests_df).selectExpr(
        "request_seq", "legs", f"{TICKET_PRICE} AS ticketcost"
    )


def handling_fees(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cargo request's list handling fee: origin and destination port fees plus the ship's surcharge."""
    db = open_tables(spark, source)
    requests_df = with_cargo_ship(
        db, with_port_fees(db, deduplicated_requests(db, "manifest"))
    )
    return requests_df.selectExpr(
        "request_seq", "fee_from", "fee_to", f"{LIST_HANDLING_FEE} AS handling"
    )


def quote_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Price each cargo request for the weight that would fit; handling is charged even if nothing fits."""
    db = open_tables(spark, source)
    return with_port_fees(db, build_loading_plans(db)).selectExpr(
        "request_seq",
        "legs",
        "loaded_weight",
        f"{manifest_price('loaded_weight')} AS totalcost",
    )


def outstanding_holds(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the holds on upcoming cruises with their list price and the last day on which they reserve capacity.

    A request paid after `protected_until` may displace the hold. `list_price` is null if the tariff has no price.
    """
    db = open_tables(spark, source)
    upcoming_calls_df = (
        dated_calls(db)
        .where(f"depdate > DATE '{report_date}'")
        .withColumnRenamed("numberincruise", "fromport")
    )
    holds_df = bookings(db).where("paymentdate IS NULL")
    located_df = RouteIndex(db.portincruise, holds_df).locate(
        holds_df.join(upcoming_calls_df, "fromport")
    )
    assumed_paid_df = located_df.selectExpr(
        "* EXCEPT (paymentdate)", f"DATE '{report_date}' AS paymentdate"
    )
    return with_cargo_ship(
        db, with_port_fees(db, with_cabin(db, assumed_paid_df))
    ).selectExpr(
        "kind",
        "booking_id",
        "clientid",
        f"date_sub(depdate, {HOLD_DAYS}) AS protected_until",
        f"if(kind = 'ticket', {TICKET_PRICE}, {manifest_price(to_tonnes('amount'))}) AS list_price",
    )
