"""Maintenance jobs for the stored tables: decommissioning ships and renumbering port calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, when

from quayline.functions.payload import with_parsed_payload
from quayline.ingest.master_data import changed_rows, decide_rows, refused_rows
from quayline.operators.relational import join_aggregate, aggregate_by, upsert
from quayline.operators.running import with_prefix_sum
from quayline.operators.scratch import materialize
from quayline.operators.tasks import run_in_parallel
from quayline.sinks.publishing import publish
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import (
    bookings,
    dated_calls,
    denormalized_lookups,
    normalize_lookup,
)

_ACT_COLUMNS = ("actid", "decommissiondate", "reasonid", "reasonname")
_ENDPOINT_COLUMNS = ("fromport", "toport")


class ReferentialIntegrityError(ValueError):
    """Raised when a job would publish rows with dangling foreign keys."""


def write_off_ships(
    spark: SparkSession, source: Source, output: str | None = None, reasonid: int = 1
) -> DataFrame:
    """Record a decommission act for each ship that an accepted change retires, and return all requested acts.

    The act is dated on the day the change was sent. It is rejected as DUPLICATE_KEY if the ship already has
    one, and as FOREIGN_KEY if no stored ship has `reasonid`; the status change is applied either way.
    `stranded_bookings` counts the ship's bookings on cruises that depart after the act. Publishes `ship` with
    the changes and the new acts, the rejected acts as `quarantine`, and `refused_changes`.
    """
    db = open_tables(spark, source)
    decisions = decide_rows(db, "ship")
    acts = materialize(_resolve_decommission_acts(db, decisions, reasonid))
    accepted_acts = acts.where("outcome = 'ACCEPTED'").selectExpr(
        "row_id AS shipid", f"struct({', '.join(_ACT_COLUMNS)}) AS act"
    )
    ships = upsert(db.ship, changed_rows(db, "ship", decisions), ["shipid"]).join(
        accepted_acts, "shipid", "left"
    )
    ships = ships.withColumns(
        {name: expr(f"if(act IS NULL, {name}, act.{name})") for name in _ACT_COLUMNS}
    )
    rejected_acts = acts.where("outcome != 'ACCEPTED'").selectExpr(
        "change_seq", "sent_at", "shipid", "outcome AS reason"
    )
    publish(
        spark,
        output,
        ship=ships.select(*db.ship.columns),
        quarantine=rejected_acts,
        refused_changes=refused_rows("ship", decisions),
    )

    ship_bookings = (
        bookings(db)
        .join(accepted_acts, "shipid")
        .selectExpr("fromport AS numberincruise", "act.*")
    )
    stranded_bookings = ship_bookings.join(dated_calls(db), "numberincruise").where(
        "depdate > decommissiondate"
    )
    stranded_counts = aggregate_by(stranded_bookings, ["actid"], stranded="count(*)")
    return acts.join(stranded_counts, "actid", "left").selectExpr(
        "change_seq",
        "shipid",
        "outcome",
        "actid",
        "decommissiondate",
        "if(actid IS NULL, NULL, coalesce(stranded, 0)) AS stranded_bookings",
    )


def renumber_port_calls(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Renumber port calls from 1 so that each cruise has a contiguous range, and return each call's new number.

    Cruises stay ordered by their first call. `children` counts the bookings that start or end at a call, and
    `outcome` says whether its key could have been updated without cascading: UNCHANGED, FOREIGN_KEY or ALLOWED.
    All keys are updated at once, together with the booking endpoints. Publishes `portincruise`, `ticket`,
    `shipmanifest` and `call_numbers`. A booking with an unknown endpoint, which could now collide with another
    call's number, is written unchanged to `ticket_quarantine` or `shipmanifest_quarantine`.
    """
    db = open_tables(spark, source)
    routes = aggregate_by(
        db.portincruise,
        ["cruiseid"],
        first_call="min(numberincruise)",
        calls="count(*)",
    )
    routes = with_prefix_sum(routes, "calls", "first_call", "calls_before")
    ranked_calls = with_prefix_sum(
        db.portincruise, "1", "numberincruise", "place", keys=["cruiseid"]
    ).join(routes, "cruiseid")
    calls = materialize(
        ranked_calls.selectExpr(
            *db.portincruise.columns, "calls_before + place + 1 AS new_number"
        )
    )
    key_mapping = calls.select("numberincruise", "new_number")

    def with_new_endpoints(table: str) -> DataFrame:
        df = db[table]
        for endpoint in _ENDPOINT_COLUMNS:
            df = df.join(
                key_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "left"
            )
        return materialize(
            df.selectExpr(
                "*", "new_fromport IS NOT NULL AND new_toport IS NOT NULL AS known"
            )
        )

    tables = {
        "portincruise": calls.selectExpr(
            "new_number AS numberincruise", "cruiseid", "portid"
        )
    }
    for table, df in run_in_parallel(
        spark, with_new_endpoints, ["ticket", "shipmanifest"]
    ).items():
        remapped = df.where("known").withColumns(
            {endpoint: col(f"new_{endpoint}") for endpoint in _ENDPOINT_COLUMNS}
        )
        tables[table] = remapped.select(*db[table].columns)
        tables[f"{table}_quarantine"] = df.where("NOT known").select(*db[table].columns)
    validate_booking_endpoints(
        Tables(
            spark,
            **{
                table: tables[table]
                for table in ("portincruise", "ticket", "shipmanifest")
            },
        )
    )
    publish(spark, output, **tables, call_numbers=key_mapping)

    return calls.join(
        _count_bookings_per_endpoint(db), "numberincruise", "left"
    ).selectExpr(
        "numberincruise",
        "cruiseid",
        "new_number",
        "coalesce(children, 0) AS children",
        "if(new_number = numberincruise, 'UNCHANGED', if(children > 0, 'FOREIGN_KEY', 'ALLOWED')) AS outcome",
    )


def validate_booking_endpoints(db: Tables) -> None:
    """Raise ReferentialIntegrityError unless every booking endpoint references an existing port call."""
    if (
        orphan := _count_bookings_per_endpoint(db)
        .join(db.portincruise, "numberincruise", "left_anti")
        .first()
    ):
        raise ReferentialIntegrityError(
            f"{orphan.children} bookings name call {orphan.numberincruise}, which does not exist"
        )


def _count_bookings_per_endpoint(db: Tables) -> DataFrame:
    endpoints = bookings(db).selectExpr(
        "explode(array_distinct(array(fromport, toport))) AS numberincruise"
    )
    return aggregate_by(endpoints, ["numberincruise"], children="count(*)")


def _resolve_decommission_acts(
    db: Tables, decisions: DataFrame, reasonid: int
) -> DataFrame:
    """Return the accepted changes that set the status to 'dec', each with an `outcome` and, if ACCEPTED, its act."""
    requests = with_parsed_payload(
        decisions.where("outcome = 'ACCEPTED' AND status = 'dec'")
    ).where("sent['status'] = 'dec'")
    requests = materialize(requests.select("change_seq", "sent_at", "shipid", "row_id"))
    reasons = normalize_lookup(denormalized_lookups(db)["decommissionreason"])
    reason = reasons.where(col("reasonid") == reasonid).first()
    validated = (
        join_aggregate(
            requests,
            aggregate_by(requests, ["row_id"], first="min(change_seq)"),
            ["row_id"],
        )
        .join(
            db.ship.selectExpr("shipid AS row_id", "actid AS stored_act"),
            "row_id",
            "left",
        )
        .selectExpr(
            *requests.columns,
            f"""CASE WHEN stored_act IS NOT NULL THEN 'DUPLICATE_KEY'
                     WHEN {reason is None} THEN 'FOREIGN_KEY'
                     WHEN change_seq > first THEN 'DUPLICATE_KEY'
                     ELSE 'ACCEPTED' END AS outcome""",
        )
    )
    numbered = with_prefix_sum(
        validated, "int(outcome = 'ACCEPTED')", "change_seq", "earlier"
    )
    act_values = {
        "actid": db.ship.agg(expr("coalesce(max(actid), 0)")).scalar()
        + col("earlier")
        + 1,
        "decommissiondate": to_date("sent_at"),
        "reasonid": lit(reasonid).cast("bigint"),
        "reasonname": lit(reason and reason.reasonname).cast("string"),
    }
    return numbered.withColumns(
        {
            name: when(col("outcome") == "ACCEPTED", value)
            for name, value in act_values.items()
        }
    )
