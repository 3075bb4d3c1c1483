"""Availability checks. Each request is evaluated against the stored bookings, independently of other requests."""

from pyspark.sql import DataFrame, SparkSession

from quayline.booking.capacity import REQUESTED_CABIN_ID, SPACE_KEY, compute_usage_steps
from quayline.booking.requests import (
    HAS_NULL_LINES,
    explode_cargo_lines,
    with_cargo_ship,
    with_early_flag,
    with_classified_lines,
)
from quayline.functions.amounts import to_kilograms, to_tonnes, total
from quayline.operators.relational import join_aggregate, aggregate_by, union_all
from quayline.operators.routes import (
    RouteIndex,
    explode_legs,
    explode_spans,
    explode_enclosing_spans,
)
from quayline.operators.scratch import materialize_with_metrics
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import bookings, cabins, deduplicated_requests

# Lines are loaded greedily in list order. A line that does not fit is skipped but a later, lighter one may fit, so
# unless all fit this needs a fold rather than a running sum. Loading a non-positive weight makes the plan null.
_LOADING_PLAN = f"""if(
    array_min(loads) > 0 AND {total("loads")} <= room,
    struct(right_type AS lines, {total("loads")} AS load, true AS sound),
    aggregate(
        zip_with(right_type, loads, (number, load) -> struct(number AS number, load AS load)),
        struct(CAST(array() AS array<int>) AS lines, 0L AS load, true AS sound),
        (plan, line) -> if(
            plan.load + line.load <= room,
            struct(
                array_append(plan.lines, line.number) AS lines,
                plan.load + line.load AS load,
                plan.sound AND line.load > 0 AS sound),
            plan),
        plan -> if(plan.sound, plan, NULL)))"""


def blocking_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored bookings that overlap each request's route in the same cabin or ship and count against it."""
    db = open_tables(spark, source)
    route_index, requests_df, max_request_legs = _prepare_requests(
        db, ["ticket", "manifest"]
    )
    # Only early requests get an is_hold = true row, so the joins produce no pairs that the hold rule would filter out.
    requests_df = requests_df.selectExpr(
        "* EXCEPT (cabinid)",
        f"{REQUESTED_CABIN_ID} AS cabinid",
        "explode(if(early, array(false, true), array(false))) AS is_hold",
    ).where("legs > 0")
    bookings_df = route_index.locate(bookings(db)).where("legs > 0")
    bookings_df, max_booking_legs = materialize_with_metrics(
        bookings_df.selectExpr(
            *SPACE_KEY,
            "paymentdate IS NULL AS is_hold",
            "booking_id",
            "first_stop",
            "legs",
        ),
        "max(legs)",
    )

    def join_starts_within(
        routes_df: DataFrame, max_legs: int, starts_df: DataFrame
    ) -> DataFrame:
        pairs_df = explode_spans(routes_df).join(
            explode_enclosing_spans(starts_df, "first_stop", max_legs),
            [*SPACE_KEY, "is_hold", "span"],
        )
        return pairs_df.select("request_seq", "booking_id", "kind", "is_hold")

    # Either the booking starts on the request's route, or the request starts on a later leg of the booking.
    later_legs_df = bookings_df.selectExpr(
        "* EXCEPT (first_stop, legs)",
        "first_stop + 1 AS first_stop",
        "legs - 1 AS legs",
    )
    return join_starts_within(requests_df, max_request_legs, bookings_df).union(
        join_starts_within(later_legs_df, max_booking_legs, requests_df)
    )


def alternative_cabins(spark: SparkSession, source: Source) -> DataFrame:
    """For each ticket request whose cabin is full, find the cheapest cabin on that ship available on every leg."""
    db = open_tables(spark, source)
    route_index, requests_df, max_legs = _prepare_requests(db, ["ticket"])
    occupancy_df = compute_usage_steps(
        route_index.locate(bookings(db, ["ticket"]))
    ).join(cabins(db), ["shipid", "cabinid"])
    # The size of each collected set is bounded by the ship's number of cabins.
    full_cabins_df = aggregate_by(
        explode_enclosing_spans(
            explode_legs(occupancy_df.where("paid + held >= seats")), "stop", max_legs
        ),
        ["shipid", "span"],
        with_holds="collect_set(cabinid)",
        sold_out="collect_set(if(paid >= seats, cabinid, NULL))",
    )
    unavailable_cabins_df = aggregate_by(
        join_aggregate(
            explode_spans(requests_df), full_cabins_df, ["shipid", "span"], "inner"
        ),
        ["request_seq"],
        closed="array_distinct(flatten(collect_set(if(early, with_holds, sold_out))))",
    )
    is_available = "(legs = 0 OR cabin.seats > 0) AND array_contains(closed, cabin.cabinid) IS NOT TRUE"
    return (
        requests_df.join(unavailable_cabins_df, "request_seq", "left")
        .join(cabins(db), ["shipid", "cabinid"])
        .where("array_contains(closed, cabinid) OR (legs > 0 AND seats <= 0)")
        .join(db.ship.select("shipid", "cabins"), "shipid")
        .selectExpr("request_seq", f"filter(cabins, cabin -> {is_available}) AS free")
        .selectExpr(
            "*",
            "array_min(transform(free, cabin -> struct(cabin.fare, cabin.cabinid))) AS offer",
        )
        .selectExpr(
            "request_seq",
            "bigint(size(free)) AS free_cabins",
            "offer.cabinid AS offered_cabinid",
            "offer.fare AS offered_fare",
        )
    )


def route_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak leg load and the remaining tonnage on each cargo request's route."""
    db = open_tables(spark, source)
    route_index, requests_df, max_legs = _prepare_requests(db, ["manifest"])
    return _with_peak_load(
        with_cargo_ship(db, requests_df),
        _compute_peak_loads(db, route_index, requests_df, max_legs),
    ).selectExpr(
        "request_seq",
        "legs",
        f"{to_tonnes('peak')} AS peak",
        f"CAST(tonnage - {to_tonnes('peak')} AS decimal(18,3)) AS headroom",
        f"coalesce(peak >= {to_kilograms('tonnage')}, false) AS is_full",
    )


def cargo_compatibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return every requested cargo line with a flag for whether the requested ship carries its cargo type."""
    db = open_tables(spark, source)
    return explode_cargo_lines(
        db, with_cargo_ship(db, deduplicated_requests(db, "manifest"))
    )


def load_cargo(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines of each cargo request that would currently be loaded, or nulls if its line list is invalid."""
    return build_loading_plans(open_tables(spark, source)).selectExpr(
        "request_seq",
        "array_join(CAST(loaded_lines AS array<string>), ',') AS loaded_lines",
        "bigint(array_size(cargolines) - array_size(loaded_lines)) AS skipped",
        "loaded_weight",
    )


def build_loading_plans(db: Tables) -> DataFrame:
    """Return each cargo request with its legs, its ship's cargo attributes, `loaded_lines` and `loaded_weight`."""
    route_index, requests_df, max_legs = _prepare_requests(db, ["manifest"])
    requests_df = _with_peak_load(
        with_classified_lines(db, with_cargo_ship(db, requests_df)),
        _compute_peak_loads(db, route_index, requests_df, max_legs),
    )
    requests_df = requests_df.selectExpr(
        "*", f"{to_kilograms('tonnage')} - peak AS room"
    )
    plans_df = requests_df.selectExpr(
        "*", f"if({HAS_NULL_LINES}, NULL, {_LOADING_PLAN}) AS plan"
    )
    return plans_df.selectExpr(
        "* EXCEPT (plan)",
        "plan.lines AS loaded_lines",
        f"if(plan IS NULL, NULL, {to_tonnes('plan.load')}) AS loaded_weight",
    )


def _prepare_requests(
    db: Tables, kinds: list[str]
) -> tuple[RouteIndex, DataFrame, int | None]:
    """Return the route index, the requests with route positions and the `early` flag, and their maximum leg count."""
    route_index = RouteIndex(db.portincruise, bookings(db, kinds), db.booking_request)
    requests_df = with_early_flag(
        db, route_index.locate(deduplicated_requests(db, *kinds))
    ).drop("sent_at", "ticketid", "clientid")
    return route_index, *materialize_with_metrics(requests_df, "max(legs)")


def _compute_peak_loads(
    db: Tables, route_index: RouteIndex, requests_df: DataFrame, max_legs: int | None
) -> DataFrame:
    """Compute the peak leg load (`heaviest`, in kilograms) for each cargo request that overlaps stored cargo.

    The load step function gets a breakpoint at each request's first stop, so only step starts need to be joined.
    """
    breakpoints_df = requests_df.selectExpr(
        "kind",
        "shipid",
        "0 AS cabinid",
        "first_stop",
        "least(legs, 1) AS legs",
        "0 AS amount",
    )
    steps_df = compute_usage_steps(
        union_all([route_index.locate(bookings(db, ["manifest"])), breakpoints_df])
    )
    usage_df = explode_enclosing_spans(
        steps_df.where("paid != 0 OR held != 0"), "first_stop", max_legs
    )
    span_loads_df = aggregate_by(
        usage_df, ["shipid", "span"], paid="max(paid)", with_holds="max(paid + held)"
    )
    overlaps_df = join_aggregate(
        explode_spans(requests_df), span_loads_df, ["shipid", "span"], "inner"
    )
    return aggregate_by(
        overlaps_df, ["request_seq"], heaviest="max(if(early, with_holds, paid))"
    )


def _with_peak_load(requests_df: DataFrame, peak_loads_df: DataFrame) -> DataFrame:
    return requests_df.join(peak_loads_df, "request_seq", "left").selectExpr(
        "* EXCEPT (heaviest)", "greatest(heaviest, 0) AS peak"
    )
