"""Streaming ticket and cargo booking. First deliveries of requests must arrive in request_seq order.

Seats, cargo loads and used ticket ids are keyed state (see `claims`), so the stored bookings are read only once,
when a stream first starts. Each micro-batch runs the batch booking logic against its overlapping claims, so the
result does not depend on batch boundaries. Duplicates are ignored whenever they arrive. Port calls are
indexed at each start, and master data is filtered to the rows that a batch references.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayline.booking.capacity import REQUESTED_CABIN_ID, get_occupying_bookings
from quayline.booking.manifests import (
    decide_manifests,
    loading_list,
    manifest_outcomes,
    new_manifests,
    refused_manifests,
)
from quayline.booking.tickets import (
    decide_tickets,
    refused_tickets,
    sold_tickets,
    ticket_outcomes,
)
from quayline.operators.relational import union_all
from quayline.operators.routes import RouteIndex, StaticRouteIndex
from quayline.operators.scratch import materialize
from quayline.operators.tasks import run_concurrently
from quayline.sinks.standing import Changes, Content, StandingTables
from quayline.sources.tables import Source, Tables
from quayline.streaming.batches import begin, commit_batches, narrowed, unseen
from quayline.streaming.claims import (
    ClaimStateStore,
    decode_route_claims,
    decode_ticket_id_claims,
    claim_log_changes,
    route_claims,
    ticket_id_claims,
    requested_ticket_id_claims,
)
from quayline.streaming.replay import replay


def ticket_sales(
    db: Tables, out: StandingTables, requests: DataFrame
) -> DataStreamWriter:
    """Book ticket requests, appending each batch to `new_tickets`, `refused_requests` and `outcomes`."""

    def build_claim_changes(tickets: DataFrame) -> dict[str, Changes]:
        return claim_log_changes(
            route_claims(
                get_occupying_bookings(db.replace(ticket=tickets), "ticket")
            ).union(ticket_id_claims(tickets))
        )

    def book_batch(
        batch_db: Tables, routes: RouteIndex, claims: DataFrame
    ) -> dict[str, Content]:
        decisions = decide_tickets(
            batch_db.replace(ticket=decode_ticket_id_claims(claims)),
            routes,
            decode_route_claims(claims),
        )
        return build_claim_changes(sold_tickets(decisions)) | {
            "new_tickets": Changes(sold_tickets(decisions)),
            "refused_requests": Changes(refused_tickets(decisions)),
            "outcomes": Changes(ticket_outcomes(decisions)),
        }

    begin(out, **build_claim_changes(db.ticket))
    ticket_requests = requests.where("kind = 'ticket'")
    return _build_sales_writer(
        db,
        out,
        ticket_requests,
        _requested_route_claims(ticket_requests).union(
            requested_ticket_id_claims(ticket_requests)
        ),
        book_batch,
    )


def cargo_sales(
    db: Tables, out: StandingTables, requests: DataFrame
) -> DataStreamWriter:
    """Book cargo requests, appending each batch to `new_manifests`, `skipped_lines`, `refused_requests` and `outcomes`."""

    def build_claim_changes(manifests: DataFrame) -> dict[str, Changes]:
        return claim_log_changes(
            route_claims(
                get_occupying_bookings(db.replace(shipmanifest=manifests), "manifest")
            )
        )

    def get_max_manifest_id(*dfs: DataFrame) -> DataFrame:
        return union_all(df.select("manifestid") for df in dfs).selectExpr(
            "max(manifestid) AS manifestid"
        )

    def book_batch(
        batch_db: Tables, routes: RouteIndex, claims: DataFrame
    ) -> dict[str, Content]:
        cargo_ids = batch_db.booking_request.selectExpr(
            "explode(cargolines.cargoid) AS cargoid"
        )
        batch_db = narrowed(
            batch_db, cargo=db.cargo.join(cargo_ids, "cargoid", "left_semi")
        )
        decisions = decide_manifests(
            batch_db, routes, decode_route_claims(claims), out.read("last_id")
        )
        return build_claim_changes(new_manifests(decisions)) | {
            "last_id": get_max_manifest_id(out.read("last_id"), decisions),
            "new_manifests": Changes(new_manifests(decisions)),
            "skipped_lines": Changes(
                loading_list(decisions).where("outcome != 'LOADED'")
            ),
            "refused_requests": Changes(refused_manifests(decisions)),
            "outcomes": Changes(manifest_outcomes(decisions)),
        }

    begin(
        out,
        **build_claim_changes(db.shipmanifest),
        last_id=get_max_manifest_id(db.shipmanifest),
    )
    manifest_requests = requests.where("kind = 'manifest'")
    return _build_sales_writer(
        db,
        out,
        manifest_requests,
        _requested_route_claims(manifest_requests),
        book_batch,
    )


def stream_book_tickets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the request feed through `ticket_sales` and return the same outcomes as `book_tickets`."""
    return replay(
        spark, source, output, ticket_sales, ["booking_request"], reads_own_output=True
    ).read("outcomes")


def stream_book_manifests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the request feed through `cargo_sales` and return the same outcomes as `book_manifests`."""
    return replay(
        spark, source, output, cargo_sales, ["booking_request"], reads_own_output=True
    ).read("outcomes")


def _build_sales_writer(
    db: Tables,
    out: StandingTables,
    request_stream: DataFrame,
    claim_queries: DataFrame,
    book_batch: Callable,
) -> DataStreamWriter:
    """Build a writer that commits `book_batch(tables, routes, claims)` with the data relevant to each batch."""
    route_index = StaticRouteIndex(db.portincruise)
    claim_store = ClaimStateStore(out)

    def process_batch(batch: DataFrame) -> dict[str, Content]:
        requests, request_count, claims = claim_store.split(batch)
        if not request_count and out.has("outcomes"):
            return claim_store.progress()
        requests = unseen(requests, out, "outcomes", "request_seq")
        batch_db, routes = run_concurrently(
            out.spark,
            lambda: narrowed(db, **_lookups_for_batch(db, requests)),
            lambda: route_index.covering(requests, decode_route_claims(claims)),
        )
        return (
            book_batch(batch_db.replace(booking_request=requests), routes, claims)
            | claim_store.progress()
        )

    return commit_batches(
        claim_store.beside(request_stream, claim_queries), out, process_batch
    )


def _requested_route_claims(requests: DataFrame) -> DataFrame:
    columns = (
        "shipid",
        f"{REQUESTED_CABIN_ID} AS cabinid",
        "fromport",
        "toport",
        "0 AS paid",
        "0 AS held",
    )
    return route_claims(requests.selectExpr(*columns))


def _lookups_for_batch(db: Tables, batch: DataFrame) -> dict[str, DataFrame]:
    """Return the calls, cruises, ships and clients referenced by a batch."""
    call_ids = batch.selectExpr("explode(array(fromport, toport)) AS numberincruise")
    calls = materialize(db.portincruise.join(call_ids, "numberincruise", "left_semi"))
    return {
        "portincruise": calls,
        "cruise": db.cruise.join(calls, "cruiseid", "left_semi"),
        "ship": db.ship.join(batch, "shipid", "left_semi"),
        "shipclient": db.shipclient.join(batch, "clientid", "left_semi"),
    }
