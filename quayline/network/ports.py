"""Shortest paths and PageRank on the graph of ports connected by cruises."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quayline.operators.graphs import find_best_paths
from quayline.operators.propagation import pagerank, shortest_distances
from quayline.operators.relational import aggregate_by
from quayline.operators.running import with_lag
from quayline.operators.scratch import materialize
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import paid_bookings, port_calls

EARTH_RADIUS_MILES = 3440.065


def port_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum number of legs from each port to every other reachable port, ignoring dates."""
    db = open_tables(spark, source)
    start_nodes = db.seaport.selectExpr(
        "portid AS origin", "portid AS node", "0 AS label"
    )
    num_salts = min(spark.sparkContext.defaultParallelism, 64)
    paths = find_best_paths(
        _build_port_edges(db).selectExpr("*", "src AS region"),
        start_nodes,
        lambda hops, _: hops + 1,
        num_salts,
    )
    return paths.where("origin != node").selectExpr(
        "origin AS from_portid", "node AS to_portid", "int(label) AS hops"
    )


def port_sea_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shortest distance in nautical miles from the busiest port to each reachable port.

    Each sailed leg is weighted by its great-circle distance.
    """
    db = open_tables(spark, source)
    coordinates = db.seaport.selectExpr(
        "portid", "radians(latitude)", "radians(longitude)"
    )
    haversine_sql = "pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin((lon2 - lon1) / 2), 2)"
    clamped_sql = f"least(1, greatest(0, {haversine_sql}))"
    edges = (
        _build_port_edges(db)
        .join(coordinates.toDF("src", "lat1", "lon1"), "src")
        .join(coordinates.toDF("dst", "lat2", "lon2"), "dst")
        .selectExpr(
            "src",
            "dst",
            f"2 * {EARTH_RADIUS_MILES}D * asin(sqrt({clamped_sql})) AS length",
        )
    )
    start_node = _find_busiest_port(port_calls(db), "count(*)").selectExpr(
        "portid AS node"
    )
    return shortest_distances(edges, materialize(start_node)).toDF("portid", "miles")


def earliest_arrivals(
    spark: SparkSession, source: Source, start_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the earliest arrival date at each port from the busiest port, allowing unlimited transfers.

    Port calls have no dates, so passengers are assumed to board at any call by the cruise's depdate
    and disembark at a later call on its ardate.
    """
    db = open_tables(spark, source)
    # Only the first call (boarding) and last call (disembarking) at each port matter, so the window
    # partition size is bounded by the number of ports regardless of cruise length.
    visits = aggregate_by(
        port_calls(db),
        ["cruiseid", "portid"],
        calls="count(*)",
        first_and_last="array_distinct(array(min(numberincruise), max(numberincruise)))",
    ).join(db.cruise.where("ardate > depdate"), "cruiseid")
    eligible_calls = visits.where(f"depdate >= DATE '{start_date}'").selectExpr(
        "*", "explode(first_and_last) AS call"
    )
    call_nodes = eligible_calls.selectExpr(
        "cruiseid AS region",
        "unix_date(depdate) AS leaves",
        "unix_date(ardate) AS arrives",
        "string(portid) AS ashore",
        "'call ' || call AS aboard",
        "'call ' || lag(call) OVER (PARTITION BY cruiseid ORDER BY call) AS aboard_before",
    )
    # Model being on board as a separate node, so each call adds three edges instead of one per later call.
    edges = call_nodes.selectExpr(
        "region",
        "arrives",
        """stack(3, ashore, aboard, leaves, aboard_before, aboard, arrives, aboard_before, ashore, arrives)
           AS (src, dst, deadline)""",
    ).where("src IS NOT NULL")
    start_node = _find_busiest_port(visits, "sum(calls)").selectExpr(
        "portid AS origin",
        "string(portid) AS node",
        f"unix_date(DATE '{start_date}') AS label",
    )
    paths = find_best_paths(
        edges,
        start_node,
        lambda day, edge: np.where(day <= edge["deadline"], edge["arrives"], np.inf),
    )
    arrivals = paths.selectExpr(
        "try_cast(node AS bigint) AS portid",
        "date_from_unix_date(int(label)) AS arrival",
    )
    return arrivals.where("portid IS NOT NULL")


def port_importance(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each port, weighting origin-to-destination edges by paid booking count."""
    db = open_tables(spark, source)
    ports = port_calls(db).select("numberincruise", "portid")
    routes = (
        aggregate_by(paid_bookings(db), ["fromport", "toport"], bookings="count(*)")
        .join(ports.toDF("fromport", "src"), "fromport")
        .join(ports.toDF("toport", "dst"), "toport")
    )
    edges = aggregate_by(
        routes.where("src != dst"), ["src", "dst"], weight="sum(bookings)"
    )
    return pagerank(db.seaport.selectExpr("portid AS node"), edges, damping).toDF(
        "portid", "score"
    )


def _build_port_edges(db: Tables) -> DataFrame:
    """Build distinct (src, dst) edges between consecutive port calls, excluding self-loops and unknown ports."""
    legs = with_lag(
        db.portincruise, "portid", "numberincruise", "src", keys=["cruiseid"]
    )
    edges = legs.selectExpr("src", "portid AS dst").where("src != dst").distinct()
    ports = db.seaport.select("portid")
    return edges.join(ports.toDF("src"), "src", "left_semi").join(
        ports.toDF("dst"), "dst", "left_semi"
    )


def _find_busiest_port(df: DataFrame, call_count_sql: str) -> DataFrame:
    call_counts = aggregate_by(df, ["portid"], calls=call_count_sql)
    return call_counts.orderBy(call_counts.calls.desc(), "portid").limit(1)
