"""Destination recommendations for passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_union

from quayline.operators.relational import join_aggregate, aggregate_by
from quayline.operators.scratch import materialize
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import paid_bookings, port_calls


def recommend_destinations(
    spark: SparkSession, source: Source, suggestions: int = 3
) -> DataFrame:
    """Return the top `suggestions` ports per passenger, excluding origins and destinations of their paid trips.

    Passengers are neighbours if they share a home (most used) port. A port's `score` is the fraction
    of neighbours who have visited it. If the neighbours yield too few candidates, the list is padded
    with the most visited ports overall, scored 0. No pairwise client comparison is needed.
    """
    db = open_tables(spark, source)
    endpoints = paid_bookings(db, ["ticket"]).selectExpr(
        "clientid", "explode(array(fromport, toport)) AS numberincruise"
    )
    visits = aggregate_by(
        endpoints.join(port_calls(db), "numberincruise"),
        ["clientid", "portid"],
        visits="count(*)",
    )
    visits = materialize(visits.join(db.shipclient, "clientid", "left_semi"))
    popularity = materialize(aggregate_by(visits, ["portid"], visitors="count(*)"))
    # Break ties in favour of the less popular port, which is more informative about the passenger.
    passengers = materialize(
        aggregate_by(
            visits.join(popularity, "portid"),
            ["clientid"],
            home="max_by(portid, struct(visits, -visitors, portid))",
            seen="collect_list(portid)",
        )
    )

    # Every array and window partition has at most one entry per port, regardless of the number of clients.
    visited = passengers.selectExpr("home", "explode(seen) AS portid")
    neighbour_scores = aggregate_by(visited, ["home", "portid"], neighbours="count(*)")
    neighbour_scores = materialize(
        neighbour_scores.selectExpr(
            "*", "neighbours / max(neighbours) OVER (PARTITION BY home) AS score"
        )
    )
    home_rankings = aggregate_by(
        neighbour_scores.join(popularity, "portid"),
        ["home"],
        favourites="sort_array(collect_list(struct(-neighbours, -visitors, portid))).portid",
    )
    global_ranking = popularity.selectExpr(
        "sort_array(collect_list(struct(-visitors, portid))).portid"
    ).scalar()
    rankings = home_rankings.select(
        "home", array_union("favourites", global_ranking).alias("ranking")
    )

    # With n visited ports, the top unvisited ports are always within the first n + suggestions entries.
    top_unvisited_sql = f"slice(array_except(slice(ranking, 1, size(seen) + {suggestions}), seen), 1, {suggestions})"
    recommendations = join_aggregate(passengers, rankings, ["home"]).selectExpr(
        "*", f"posexplode({top_unvisited_sql}) AS (place, portid)"
    )
    return recommendations.join(
        neighbour_scores, ["home", "portid"], "left"
    ).selectExpr(
        "clientid", "place + 1 AS rank", "portid", "coalesce(score, 0) AS score"
    )
