"""Running totals per cruise, updated incrementally with each micro-batch.

There is no watermark: late rows are always counted, and duplicates are detected however far apart they arrive.
Each batch is pre-aggregated by port call before joining to the calls, so a popular call cannot skew the join.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayline.functions.amounts import to_kilograms, to_money, to_tonnes
from quayline.operators.relational import aggregate_by
from quayline.operators.scratch import materialize
from quayline.reports.cruises import recent_cruises
from quayline.sinks.standing import Changes, StandingTables
from quayline.sources.schemas import REPORT_DATE
from quayline.sources.tables import Source, Tables
from quayline.sources.views import paid_bookings, deduplicated_requests
from quayline.streaming.batches import commit_batches
from quayline.streaming.replay import replay


def request_demand(
    db: Tables, out: StandingTables, feed: DataFrame
) -> DataStreamWriter:
    """Upsert `demand` with request totals per cruise and date sent, regardless of booking outcome."""
    weight_sql = f"aggregate(cargolines, 0L, (total, line) -> total + greatest({to_kilograms('line.weight')}, 0))"
    # Streaming deduplication keeps every request_seq in Spark's state store.
    requests = deduplicated_requests(
        db.replace(booking_request=feed.selectExpr("*", f"{weight_sql} AS load")),
        "ticket",
        "manifest",
    )

    def process_batch(batch: DataFrame) -> dict[str, Changes]:
        call_totals = aggregate_by(
            batch,
            ["fromport", "sent_on"],
            ticket_requests="count_if(kind = 'ticket')",
            manifest_requests="count_if(kind = 'manifest')",
            unpaid="count_if(paymentdate IS NULL)",
            requested_weight=to_tonnes("sum(if(kind = 'manifest', load, 0))"),
        )
        return {
            "demand": _increment_totals(
                out, "demand", ["cruiseid", "sent_on"], call_totals, db.portincruise
            )
        }

    projected = requests.selectExpr(
        "fromport", "date(sent_at) AS sent_on", "kind", "paymentdate", "load"
    )
    return commit_batches(projected, out, process_batch)


def live_revenue(
    db: Tables,
    out: StandingTables,
    tickets: DataFrame,
    manifests: DataFrame,
    report_date: date = REPORT_DATE,
) -> DataStreamWriter:
    """Upsert `revenue` with the paid revenue of the cruises covered by `cruise_revenue`."""
    calls = db.portincruise.join(
        recent_cruises(db, report_date), "cruiseid", "left_semi"
    )

    def process_batch(batch: DataFrame) -> dict[str, Changes]:
        call_totals = aggregate_by(
            batch,
            ["fromport"],
            passenger_revenue=to_money("sum(if(kind = 'ticket', price, NULL))"),
            cargo_revenue=to_money("sum(if(kind = 'manifest', price, NULL))"),
            total_revenue=to_money("sum(price)"),
        )
        return {
            "revenue": _increment_totals(
                out, "revenue", ["cruiseid"], call_totals, calls
            )
        }

    paid = paid_bookings(db.replace(ticket=tickets, shipmanifest=manifests))
    return commit_batches(paid.select("fromport", "kind", "price"), out, process_batch)


def stream_request_demand(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the request feed through `request_demand` and return the demand per cruise and day."""
    return replay(spark, source, output, request_demand, ["booking_request"]).read(
        "demand"
    )


def stream_cruise_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Replay tickets and manifests through `live_revenue` and return the paid revenue per recent cruise."""
    job = partial(live_revenue, report_date=report_date)
    return replay(spark, source, output, job, ["ticket", "shipmanifest"]).read(
        "revenue"
    )


def _increment_totals(
    out: StandingTables,
    table: str,
    key: list[str],
    call_totals: DataFrame,
    calls: DataFrame,
) -> Changes:
    """Return the upserts that add a batch's totals per fromport to the running totals in `table`."""
    call_to_cruise = calls.selectExpr("numberincruise AS fromport", "cruiseid")
    totals = (
        materialize(call_totals, out.spark)
        .join(call_to_cruise, "fromport")
        .drop("fromport")
    )
    sum_exprs = {
        name: f"CAST(sum({name}) AS {dtype})"
        for name, dtype in totals.dtypes
        if name not in key
    }
    totals = aggregate_by(totals, key, **sum_exprs)
    if out.has(table):
        totals = aggregate_by(
            totals.unionByName(out.read(table).join(totals, key, "left_semi")),
            key,
            **sum_exprs,
        )
    return Changes(totals, key)
