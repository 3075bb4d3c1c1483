"""Captain reports: activity rankings, workload and availability."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from quayline.operators.relational import (
    join_aggregate,
    aggregate_by,
    top_with_ties,
    union_all,
)
from quayline.operators.routes import explode_spans, explode_enclosing_spans
from quayline.sources.schemas import REPORT_DATE
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import captain_cruises, port_calls

_CAPTAIN_COLUMNS = ("captainid", "lname", "fname", "patr")
_CAPTAIN_DATE_WINDOW = "PARTITION BY captainid ORDER BY depdate"

# Upper bound on the number of days between any two dates.
_MAX_DAYS = 2**32 - 1


def busiest_captains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the captains tied for most assignments, with counts of ships by type, port calls and countries.

    The ranking uses all assignments, but the metrics cover only cruises with a route. A top-ranked
    captain without such a cruise is omitted and is not replaced by the runner-up.
    """
    db = open_tables(spark, source)
    assignment_counts = aggregate_by(
        db.shipincruise, ["captainid"], assignments="count(*)"
    ).join(db.captain, "captainid")
    top_assignments = join_aggregate(
        db.shipincruise,
        top_with_ties(assignment_counts, "assignments"),
        ["captainid"],
        "inner",
    )
    assignment_calls = join_aggregate(
        top_assignments, _calls_by_country(db), ["cruiseid"], "inner"
    )
    return aggregate_by(
        assignment_calls.join(db.ship.select("shipid", "shiptype"), "shipid", "left"),
        _CAPTAIN_COLUMNS,
        cargo_ships="count(DISTINCT if(shiptype = 'carg', shipid, NULL))",
        passenger_ships="count(DISTINCT if(shiptype = 'pass', shipid, NULL))",
        port_calls="sum(calls)",
        countries="count(DISTINCT countrycode)",
    )


def busiest_passenger_captains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the captains tied for most cruises with a route, filtered to those with a passenger ship assignment.

    Passenger ships are counted over all of a captain's assignments, with or without a route, so
    `cruises_less_passenger_ships` can be negative.
    """
    db = open_tables(spark, source)
    calls = _calls_by_country(db)
    captain_cruise_pairs = db.shipincruise.select("captainid", "cruiseid").distinct()
    pairs_with_route = captain_cruise_pairs.join(calls, "cruiseid", "left_semi")
    cruise_counts = aggregate_by(
        pairs_with_route, ["captainid"], cruises="count(*)"
    ).join(db.captain, "captainid")
    top_assignments = join_aggregate(
        db.shipincruise, top_with_ties(cruise_counts, "cruises"), ["captainid"], "inner"
    )
    top_captains = aggregate_by(
        join_aggregate(
            top_assignments.join(
                db.ship.select("shipid", "shiptype"), "shipid", "left"
            ),
            calls,
            ["cruiseid"],
        ),
        [*_CAPTAIN_COLUMNS, "cruises"],
        passenger_ships="count(DISTINCT if(shiptype = 'pass', shipid, NULL))",
        port_calls="sum(calls)",
        countries="count(DISTINCT countrycode)",
    )
    return top_captains.where("passenger_ships > 0").selectExpr(
        *_CAPTAIN_COLUMNS,
        "cruises - passenger_ships AS cruises_less_passenger_ships",
        "passenger_ships",
        "port_calls",
        "countries",
    )


def captain_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return each captain's days at sea, longest continuous period at sea and shortest rest. Overlapping days count once."""
    db = open_tables(spark, source)
    departures_with_rest = _daily_departures(db).selectExpr(
        "*", "datediff(depdate, last_at_sea) - 1 AS rest"
    )
    sea_periods = aggregate_by(
        departures_with_rest.selectExpr(
            "*", f"count_if(rest > 0) OVER ({_CAPTAIN_DATE_WINDOW}) AS spell"
        ),
        ["captainid", "spell"],
        cruises="sum(cruises)",
        days="datediff(max(ardate), min(depdate)) + 1",
        rest="max(if(rest > 0, rest, NULL))",
    )
    workload = aggregate_by(
        sea_periods,
        ["captainid"],
        cruises="sum(cruises)",
        days="sum(days)",
        longest="max(days)",
        rest="min(rest)",
    )
    return db.captain.join(workload, "captainid", "left").selectExpr(
        "captainid",
        "coalesce(cruises, 0) AS cruises",
        "coalesce(days, 0) AS days_at_sea",
        "coalesce(longest, 0) AS longest_spell",
        "rest AS shortest_rest",
    )


def available_captains(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """For each upcoming cruise, count the captains with a permit who are available throughout, and find the most senior.

    Seniority ties are broken by the lowest captainid. Cruises with reversed dates are ignored.
    """
    db = open_tables(spark, source)
    upcoming = db.cruise.where(f"depdate > DATE '{report_date}' AND ardate >= depdate")
    departures = _daily_departures(db)
    last_arrivals = aggregate_by(departures, ["captainid"], last_at_sea="max(ardate)")
    schedule_gaps = union_all(
        [
            departures.selectExpr("captainid", "last_at_sea", "depdate AS next_at_sea"),
            db.captain.select("captainid").join(last_arrivals, "captainid", "left"),
        ]
    )
    idle_intervals = aggregate_by(
        schedule_gaps.join(db.captain.where("permiss"), "captainid"),
        [f"greatest(last_at_sea, DATE '{report_date}') AS last_at_sea", "next_at_sea"],
        captains="count(*)",
        best="min(struct(-bigint(seniority), captainid))",
    ).where("next_at_sea IS NULL OR next_at_sea > last_at_sea")
    idle_intervals = idle_intervals.withColumn(
        "horizon", least("next_at_sea", upcoming.agg(F.max("depdate")).scalar())
    )
    availability = _aggregate_available_captains(
        upcoming.select("depdate", "ardate").distinct(), idle_intervals
    )
    return join_aggregate(upcoming, availability, ["depdate", "ardate"]).selectExpr(
        "cruiseid",
        "coalesce(captains, 0) AS free_captains",
        "best.captainid AS most_senior",
    )


def _aggregate_available_captains(
    date_ranges: DataFrame, idle_intervals: DataFrame
) -> DataFrame:
    """Per (depdate, ardate), sum `captains` over the idle intervals that strictly contain it, and pick the `best` captain.

    Uses a sweep line to avoid a range join. Each interval is split into disjoint spans, so at most one contains a
    given depdate. Each span is swept in descending date order, so the running totals at an ardate cover exactly
    the intervals that end after it.
    """
    day_ranges = idle_intervals.selectExpr(
        "*",
        "unix_date(last_at_sea) + 1L AS first_stop",
        "datediff(horizon, last_at_sea) AS legs",
    )
    end_events = aggregate_by(
        explode_spans(day_ranges),
        ["span", "next_at_sea AS day"],
        captains="sum(captains)",
        best="min(best)",
    )
    query_events = explode_enclosing_spans(
        date_ranges.selectExpr("*", "ardate AS day"),
        "bigint(unix_date(depdate))",
        _MAX_DAYS,
    )
    sweep_window = "OVER (PARTITION BY span ORDER BY day DESC NULLS FIRST, depdate NULLS LAST ROWS UNBOUNDED PRECEDING)"
    running_totals = union_all([end_events, query_events]).selectExpr(
        *date_ranges.columns,
        f"sum(captains) {sweep_window} AS captains",
        f"min(best) {sweep_window} AS best",
    )
    return aggregate_by(
        running_totals.where("depdate IS NOT NULL"),
        date_ranges.columns,
        captains="sum(captains)",
        best="min(best)",
    )


def _daily_departures(db: Tables) -> DataFrame:
    """Return the cruise count, latest ardate and last day at sea on earlier cruises, per captain and departure date.

    Pre-aggregating to one row per day bounds the window partition size, however many cruises a captain has.
    """
    assignments = captain_cruises(db).where("ardate >= depdate")
    departures = aggregate_by(
        assignments, ["captainid", "depdate"], ardate="max(ardate)", cruises="count(*)"
    )
    preceding_window = (
        f"{_CAPTAIN_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return departures.selectExpr(
        "*", f"max(ardate) OVER ({preceding_window}) AS last_at_sea"
    )


def _calls_by_country(db: Tables) -> DataFrame:
    """Count calls at existing ports per existing cruise and country. Pre-aggregating limits fan-out when joining assignments."""
    calls = aggregate_by(port_calls(db), ["cruiseid", "countrycode"], calls="count(*)")
    return calls.join(db.cruise, "cruiseid", "left_semi")
