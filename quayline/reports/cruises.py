"""Cruise reports: routes, revenue, costs and load factors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.amounts import to_money, to_tonnes, subtract_years
from quayline.operators.relational import join_aggregate, aggregate_by, union_all
from quayline.operators.routes import RouteIndex, explode_legs
from quayline.sources.schemas import REPORT_DATE
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import paid_bookings


def cruise_revenue(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE, years: int = 1
) -> DataFrame:
    """Return port calls, convoy size and paid revenue per cruise departing in the last `years` years or later.

    A booking's revenue is attributed to the cruise on which it starts. Convoy size includes escorting warships.
    """
    db = open_tables(spark, source)
    recent = recent_cruises(db, report_date, years)
    calls, assignments = (
        df.join(recent, "cruiseid", "left_semi")
        for df in (db.portincruise, db.shipincruise)
    )
    revenue_by_cruise = aggregate_by(
        call_revenue(db, calls),
        ["cruiseid"],
        port_calls="count(*)",
        passengers="sum(passenger_revenue)",
        cargo="sum(cargo_revenue)",
    )
    return (
        recent.join(revenue_by_cruise, "cruiseid", "left")
        .join(
            aggregate_by(assignments, ["cruiseid"], ships="count(*)"),
            "cruiseid",
            "left",
        )
        .selectExpr(
            "cruiseid",
            "depdate",
            "ardate",
            "distance",
            "warships",
            "coalesce(port_calls, 0) AS port_calls",
            "coalesce(ships, 0) + warships AS ships",
            f"{to_money('passengers')} AS passenger_revenue",
            f"{to_money('cargo')} AS cargo_revenue",
            f"{to_money('passengers + cargo')} AS total_revenue",
        )
    )


def cruise_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cruise's margin: paid revenue minus a stay fee per port call and a service cost per ship."""
    db = open_tables(spark, source)
    calls = call_revenue(db).join(db.seaport, "portid", "left")
    line_items = union_all(
        [
            calls.selectExpr(
                "cruiseid", "passenger_revenue + cargo_revenue AS earned", "staycost"
            ),
            db.shipincruise.join(db.ship, "shipid").select("cruiseid", "servcost"),
        ]
    )
    totals = aggregate_by(
        line_items,
        ["cruiseid"],
        earned="sum(earned)",
        stays="sum(staycost)",
        service="sum(servcost)",
    )
    return db.cruise.join(totals, "cruiseid", "left").selectExpr(
        "cruiseid",
        f"{to_money('earned')} AS revenue",
        f"{to_money('stays')} AS stay_cost",
        f"{to_money('service')} AS service_cost",
        f"{to_money('revenue - stay_cost - service_cost')} AS margin",
    )


def cruise_itineraries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cruise's route as a string, such as 'Riga > Kiel > Riga'. Unknown ports appear as '?'."""
    db = open_tables(spark, source)
    # collect_list is bounded by the output row, which holds the cruise's whole route in one value anyway.
    routes = aggregate_by(
        db.portincruise.join(db.seaport, "portid", "left"),
        ["cruiseid"],
        calls="sort_array(collect_list(struct(numberincruise, portid, coalesce(portname, '?') AS portname)))",
        countries="size(collect_set(countrycode))",
    )
    return db.cruise.join(routes, "cruiseid", "left").selectExpr(
        "cruiseid",
        "coalesce(array_size(calls), 0L) AS port_calls",
        "coalesce(array_join(calls.portname, ' > '), '') AS route",
        "coalesce(countries, 0L) AS countries",
        "coalesce(size(calls) > 1 AND calls[0].portid = element_at(calls, -1).portid, false) AS round_trip",
    )


def sailing_load_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of seats and tonnage sold per ship and cruise, over that cruise's legs.

    Every port call of a cruise except the last starts a leg. A load factor above 1 indicates overbooking.
    """
    db = open_tables(spark, source)
    paid = paid_bookings(db)
    route_index = RouteIndex(db.portincruise, paid)
    leg_usage = aggregate_by(
        explode_legs(route_index.locate(paid)),
        ["shipid", "stop"],
        seats="count_if(kind = 'ticket')",
        load="sum(if(kind = 'manifest', amount, NULL))",
    )
    # A cruise's final call starts no leg. It can only be a ship's last used call, so subtract it after aggregating.
    sailing_usage = aggregate_by(
        leg_usage.join(route_index.stops(), "stop"),
        ["cruiseid", "shipid"],
        seats="sum(seats)",
        load="sum(load)",
        last_used="max(leg)",
        last_seats="max_by(seats, leg)",
        last_load="max_by(coalesce(load, 0), leg)",
    )
    cruise_legs = aggregate_by(
        db.portincruise,
        ["cruiseid"],
        legs="count(*) - 1",
        last_call="max(numberincruise)",
    )
    capacities = db.ship.selectExpr(
        "shipid", "tonnage", "aggregate(cabins.seats, 0L, (a, b) -> a + b) AS berths"
    )
    return (
        join_aggregate(
            db.shipincruise, cruise_legs.where("legs > 0"), ["cruiseid"], "inner"
        )
        .join(capacities, "shipid")
        .join(sailing_usage, ["cruiseid", "shipid"], "left")
        .selectExpr(
            "cruiseid",
            "shipid",
            "legs",
            "coalesce(seats - if(last_used = last_call, last_seats, 0), 0) AS seat_legs",
            f"{to_tonnes('load - if(last_used = last_call, last_load, 0)')} AS tonne_legs",
            "if(berths > 0, seat_legs / (double(legs) * berths), NULL) AS seat_factor",
            "if(tonnage > 0, double(tonne_legs) / (double(legs) * tonnage), NULL) AS cargo_factor",
        )
    )


def recent_cruises(
    db: Tables, report_date: date = REPORT_DATE, years: int = 1
) -> DataFrame:
    """Return the cruises departing after `report_date` minus `years` years."""
    return db.cruise.where(f"depdate > {subtract_years(report_date, years)}")


def call_revenue(db: Tables, calls: DataFrame | None = None) -> DataFrame:
    """Join `calls` (default: all port calls) to the pre-aggregated revenue of paid bookings that start there."""
    db, calls = (
        (db, db.portincruise) if calls is None else (db.starting_at(calls), calls)
    )
    revenue_by_call = aggregate_by(
        paid_bookings(db),
        ["fromport AS numberincruise"],
        passenger_revenue="sum(if(kind = 'ticket', price, NULL))",
        cargo_revenue="sum(if(kind = 'manifest', price, NULL))",
    )
    return calls.join(revenue_by_call, "numberincruise", "left").fillna(
        0, ["passenger_revenue", "cargo_revenue"]
    )
