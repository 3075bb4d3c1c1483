"""Booking pipelines that read an input snapshot and publish output tables.

Each run depends only on its input and publishes all its tables in a single commit. Runs are idempotent:
rerunning a completed or interrupted run publishes the same tables and creates no duplicate bookings.
"""

from pyspark.sql import DataFrame, SparkSession

from quayline.booking.manifests import (
    decide_manifests,
    loading_list,
    manifest_outcomes,
    new_manifests,
    refused_manifests,
)
from quayline.booking.screening import validate_requests
from quayline.booking.tickets import (
    decide_tickets,
    refused_tickets,
    sold_tickets,
    ticket_outcomes,
)
from quayline.functions.amounts import to_money
from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.scratch import materialize
from quayline.operators.tasks import run_in_parallel
from quayline.reports.cruises import call_revenue
from quayline.sinks.publishing import publish
from quayline.sources.tables import Source, open_tables


def intake_booking_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate the request feed, and return each request's delivery count and failed checks.

    Publishes the deduplicated valid requests as `ticket_requests` and `manifest_requests`, and the
    invalid ones unchanged as `quarantine`.
    """
    validated_df = materialize(validate_requests(open_tables(spark, source)))
    valid_df = validated_df.where("failed = ''").drop("deliveries", "failed")
    publish(
        spark,
        output,
        ticket_requests=valid_df.where("kind = 'ticket'"),
        manifest_requests=valid_df.where("kind = 'manifest'"),
        quarantine=validated_df.where("failed != ''"),
    )
    return validated_df.select("request_seq", "deliveries", "failed")


def book_tickets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Book tickets in request order and return each request's outcome and price.

    Publishes `ticket` with the sold tickets appended, and `refused_requests`.
    """
    db = open_tables(spark, source)
    decisions_df = decide_tickets(db)
    tickets_df = db.ticket.unionByName(sold_tickets(decisions_df))
    publish(
        spark, output, ticket=tickets_df, refused_requests=refused_tickets(decisions_df)
    )
    return ticket_outcomes(decisions_df)


def book_manifests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Accept, load and price cargo in request order, and return each request's outcome, weight and price.

    Publishes `shipmanifest` with the new manifests and their lines appended, `skipped_lines` and
    `refused_requests`.
    """
    db = open_tables(spark, source)
    decisions_df = decide_manifests(db)
    publish(
        spark,
        output,
        shipmanifest=db.shipmanifest.unionByName(new_manifests(decisions_df)),
        skipped_lines=loading_list(decisions_df).where("outcome != 'LOADED'"),
        refused_requests=refused_manifests(decisions_df),
    )
    return manifest_outcomes(decisions_df)


def book_manifest_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the loading list: every line of the accepted cargo requests, with the reason for any skipped line.

    Publishes `loaded_lines`, each with its new manifest id.
    """
    lines_df = loading_list(decide_manifests(open_tables(spark, source)))
    publish(
        spark, output, loaded_lines=lines_df.where("outcome = 'LOADED'").drop("outcome")
    )
    return lines_df.drop("manifestid")


def close_booking_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all requests and return new bookings, rejected requests and revenue per cruise.

    Publishes the updated `ticket` and `shipmanifest` in one commit, along with `skipped_lines` and `refused_requests`.
    """
    db = open_tables(spark, source)
    ticket_decisions_df, manifest_decisions_df = run_in_parallel(
        spark, lambda decide: decide(db), [decide_tickets, decide_manifests]
    ).values()
    publish(
        spark,
        output,
        ticket=db.ticket.unionByName(sold_tickets(ticket_decisions_df)),
        shipmanifest=db.shipmanifest.unionByName(new_manifests(manifest_decisions_df)),
        skipped_lines=loading_list(manifest_decisions_df).where("outcome != 'LOADED'"),
        refused_requests=union_all(
            [
                refused_tickets(ticket_decisions_df).selectExpr(
                    "'ticket' AS kind", "*"
                ),
                refused_manifests(manifest_decisions_df).selectExpr(
                    "'manifest' AS kind", "*"
                ),
            ]
        ),
    )

    common_columns = ("fromport", "outcome", "paymentdate")
    decisions_df = ticket_decisions_df.selectExpr(
        "'ticket' AS kind", "ticketcost AS price", *common_columns
    ).unionByName(
        manifest_decisions_df.selectExpr(
            "'manifest' AS kind", "totalcost AS price", *common_columns
        )
    )
    count_exprs = {
        "new_tickets": "count_if(outcome = 'ACCEPTED' AND kind = 'ticket')",
        "new_manifests": "count_if(outcome = 'ACCEPTED' AND kind = 'manifest')",
        "turned_away": "count_if(outcome IN ('CABIN_FULL', 'SHIP_FULL'))",
        "invalid": "count_if(outcome NOT IN ('ACCEPTED', 'CABIN_FULL', 'SHIP_FULL'))",
    }
    per_call_df = aggregate_by(
        decisions_df,
        ["fromport AS numberincruise"],
        **count_exprs,
        sold="sum(if(paymentdate IS NULL, NULL, price))",
    )
    per_cruise_df = aggregate_by(
        call_revenue(db).join(per_call_df, "numberincruise", "left"),
        ["cruiseid"],
        **{name: f"sum({name})" for name in count_exprs},
        revenue_before=to_money("sum(passenger_revenue + cargo_revenue)"),
        revenue_after=to_money(
            "sum(passenger_revenue + cargo_revenue + coalesce(sold, 0))"
        ),
    )
    return per_cruise_df.where("invalid IS NOT NULL").join(
        db.cruise, "cruiseid", "left_semi"
    )
