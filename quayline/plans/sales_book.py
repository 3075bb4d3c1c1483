"""Incremental booking runs that append to persistent tables, so each run writes only its own sales.

    <output>/ticket.parquet/step=0/      initial load of the snapshot's tickets
    <output>/ticket.parquet/step=3/      tickets sold by the third run
    <output>/outcomes.parquet/step=3/    requests processed by the third run

Outcomes are committed in the same step as the bookings and serve as the only checkpoint. A request is therefore
processed exactly once even if it is redelivered, and requests that arrive out of order are still processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayline.booking.manifests import decide_manifests, loading_list, new_manifests
from quayline.booking.tickets import decide_tickets, sold_tickets
from quayline.operators.scratch import materialize, scratch_scope
from quayline.operators.tasks import run_in_parallel
from quayline.sinks.standing import Changes, StandingTables
from quayline.sources.tables import BOOKING_TABLES, Source, Tables, open_tables

_OUTCOMES_SCHEMA = "run int, request_seq bigint, kind string, outcome string, booking_id bigint, price decimal(8,2)"


def post_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_request: int = 2**63 - 1,
) -> DataFrame:
    """Process the requests that no earlier run has handled, and return all decisions to date with their `run`.

    Appends to `ticket`, `shipmanifest`, `skipped_lines` and `outcomes` without modifying existing files.
    Requests numbered above `last_request` are deferred. The first run loads existing bookings from the snapshot;
    later runs read them from `output` and use their snapshot only for requests and master data. A rejected request
    has the rejection reason as its outcome, and a null booking_id and price. If requests arrive in order, the
    results match a single run over all of them. Reruns are idempotent, even after an interruption.
    """
    db = open_tables(spark, source)
    sink = StandingTables(spark, output)
    if not sink.resume():
        initial_tables = {name: Changes(db[name]) for name in BOOKING_TABLES}
        sink.apply(
            0,
            **initial_tables,
            outcomes=Changes(spark.createDataFrame([], _OUTCOMES_SCHEMA).limit(0)),
        )
    with scratch_scope(spark):
        pending = _pending_requests(db, sink.read("outcomes"), last_request)
        if not pending.isEmpty():
            current_db = db.replace(
                booking_request=pending,
                **{name: sink.read(name) for name in BOOKING_TABLES},
            )
            _commit_run(current_db, sink)
    return sink.read("outcomes")


def _pending_requests(db: Tables, outcomes: DataFrame, last_request: int) -> DataFrame:
    requests = db.booking_request.where(
        col("kind").isin("ticket", "manifest") & (col("request_seq") <= last_request)
    )
    # Filter out outcomes that precede the feed's first request to avoid shuffling them.
    recent_outcomes = outcomes.where(
        col("request_seq") >= requests.agg(F.min("request_seq")).scalar()
    )
    return (
        requests
        if recent_outcomes.isEmpty()
        else materialize(
            requests.join(recent_outcomes, "request_seq", "left_anti").select(
                *requests.columns
            )
        )
    )


def _commit_run(db: Tables, sink: StandingTables) -> None:
    run_id = sink.resume()
    tickets, manifests = run_in_parallel(
        db.spark, lambda decide: decide(db), [decide_tickets, decide_manifests]
    ).values()
    key_exprs = (f"{run_id} AS run", "request_seq")
    outcomes = tickets.selectExpr(
        *key_exprs,
        "'ticket' AS kind",
        "outcome",
        "if(outcome = 'ACCEPTED', ticketid, NULL) AS booking_id",
        "ticketcost AS price",
    ).union(
        manifests.selectExpr(
            *key_exprs,
            "'manifest'",
            "coalesce(reason, outcome)",
            "manifestid",
            "totalcost",
        )
    )
    sink.apply(
        run_id,
        ticket=Changes(sold_tickets(tickets)),
        shipmanifest=Changes(new_manifests(manifests)),
        skipped_lines=Changes(loading_list(manifests).where("outcome != 'LOADED'")),
        outcomes=Changes(outcomes),
    )
