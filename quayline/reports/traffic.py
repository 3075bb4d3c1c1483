"""Passenger and cargo traffic reports. Only paid bookings are included."""

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.amounts import to_kilograms, to_money, to_tonnes
from quayline.operators.relational import aggregate_by
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import dated_calls, paid_bookings, port_calls


def top_routes_by_year(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the `top` port pairs by revenue per departure year and booking kind, including ties at the cutoff."""
    db = open_tables(spark, source)
    origins = dated_calls(db).join(db.seaport, "portid", "left_semi")
    routes = (
        _route_totals(db)
        .join(
            origins.selectExpr(
                "numberincruise AS fromport", "portid AS origin_portid", "depdate"
            ),
            "fromport",
        )
        .join(
            port_calls(db).selectExpr(
                "numberincruise AS toport", "portid AS destination_portid"
            ),
            "toport",
        )
    )
    port_pairs = aggregate_by(
        routes,
        ["kind", "year(depdate) AS year", "origin_portid", "destination_portid"],
        bookings="sum(bookings)",
        revenue=to_money("sum(revenue)"),
    )
    ranked = port_pairs.selectExpr(
        "*",
        "rank() OVER (PARTITION BY kind, year ORDER BY revenue DESC) AS revenue_rank",
    )
    return ranked.where(f"revenue_rank <= {top}")


def country_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return passengers, manifests, tonnes and revenue per country pair, with origin subtotals and a grand total."""
    db = open_tables(spark, source)
    countries = port_calls(db).select("numberincruise", "countrycode")
    routes = (
        _route_totals(db)
        .join(countries.toDF("fromport", "origin"), "fromport")
        .join(countries.toDF("toport", "destination"), "toport")
    )
    return spark.sql(
        f"""SELECT CASE grouping_id() WHEN 0 THEN 'pair' WHEN 1 THEN 'origin' ELSE 'all' END AS level,
                   origin,
                   destination,
                   sum(if(kind = 'ticket', bookings, 0)) AS passengers,
                   sum(if(kind = 'manifest', bookings, 0)) AS manifests,
                   {to_tonnes("sum(load)")} AS weight,
                   {to_money("sum(revenue)")} AS revenue
            FROM {{routes}} GROUP BY ROLLUP (origin, destination) HAVING count(*) > 0""",
        routes=routes,
    )


def port_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Return passengers embarked and disembarked, and tonnes loaded and unloaded, per port and month.

    A booking's origin and destination are counted separately, each in the departure month of that port call's cruise.
    """
    db = open_tables(spark, source)
    endpoints = paid_bookings(db).selectExpr(
        "kind",
        "amount",
        "stack(2, fromport, true, toport, false) AS (numberincruise, aboard)",
    )
    call_totals = aggregate_by(
        endpoints,
        ["numberincruise"],
        embarked="count_if(kind = 'ticket' AND aboard)",
        disembarked="count_if(kind = 'ticket' AND NOT aboard)",
        loaded="sum(if(kind = 'manifest' AND aboard, amount, NULL))",
        unloaded="sum(if(kind = 'manifest' AND NOT aboard, amount, NULL))",
    )
    return aggregate_by(
        call_totals.join(
            dated_calls(db).join(db.seaport, "portid", "left_semi"), "numberincruise"
        ),
        ["portid", "trunc(depdate, 'month') AS month_start"],
        embarked="sum(embarked)",
        disembarked="sum(disembarked)",
        loaded=to_tonnes("sum(loaded)"),
        unloaded=to_tonnes("sum(unloaded)"),
    )


def cargo_type_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return tonnes per cargo type and payment year, and the tonnes carried on ships of a different cargo type.

    Unknown cargo is grouped under a null typeid.
    """
    db = open_tables(spark, source)
    cargo_lines = (
        db.shipmanifest.where("paymentdate IS NOT NULL")
        .join(db.ship.selectExpr("shipid", "typeid AS carried"), "shipid", "left")
        .selectExpr(
            "year(paymentdate) AS year",
            "clientid",
            "manifestid",
            "carried",
            "inline(cargolines)",
        )
        .join(db.cargo.select("cargoid", "typeid"), "cargoid", "left")
    )
    # Each manifest belongs to one client, so distinct manifest counts are additive across clients.
    shipper_totals = aggregate_by(
        cargo_lines,
        ["year", "typeid", "clientid"],
        lines="count(*)",
        load=f"sum({to_kilograms('weight')})",
        manifests="count(DISTINCT manifestid)",
        mismatched=f"sum(if(typeid = carried, 0, {to_kilograms('weight')}))",
    )
    return aggregate_by(
        shipper_totals,
        ["year", "typeid"],
        line_count="sum(lines)",
        weight=to_tonnes("sum(load)"),
        manifests="sum(manifests)",
        shippers="count(*)",
        mismatched_weight=to_tonnes("sum(mismatched)"),
    )


def _route_totals(db: Tables) -> DataFrame:
    """Pre-aggregate paid bookings by kind and route, so that popular routes do not skew downstream joins."""
    return aggregate_by(
        paid_bookings(db),
        ["kind", "fromport", "toport"],
        bookings="count(*)",
        revenue="sum(price)",
        load="sum(if(kind = 'manifest', amount, NULL))",
    )
