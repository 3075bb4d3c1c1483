"""Alerts for paid tickets that oversell their cabin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from quayline.operators.relational import join_aggregate, aggregate_by, union_all
from quayline.operators.routes import StaticRouteIndex, explode_legs
from quayline.operators.running import with_prefix_sum
from quayline.operators.scratch import materialize, materialize_with_metrics
from quayline.sinks.standing import Changes, StandingTables
from quayline.sources.tables import Source, Tables
from quayline.sources.views import cabins
from quayline.streaming.batches import commit_batches, narrowed, with_added
from quayline.streaming.replay import replay

_CABIN_KEY = ["shipid", "cabinid"]
_CABIN_STOP_KEY = [*_CABIN_KEY, "stop"]


def overbooking_alerts(
    db: Tables, out: StandingTables, tickets: DataFrame
) -> DataStreamWriter:
    """Append to `alerts` each paid ticket that exceeds its cabin's capacity on any leg.

    Tickets must arrive in ticketid order. Each micro-batch appends its seat counts to `seats_sold`, keyed by
    cabin and by the route's start and end call ids. Calls can therefore be inserted anywhere between runs,
    and earlier tickets will also count toward the new legs.
    """
    route_index = StaticRouteIndex(db.portincruise)
    call_ids = materialize(
        route_index.whole.stops().selectExpr("stop", "leg AS first_leg")
    )

    def process_batch(batch: DataFrame) -> dict[str, Changes]:
        batch, min_fromport, max_toport = materialize_with_metrics(
            batch, "min(fromport)", "max(toport)", spark=out.spark
        )
        batch_sales = aggregate_by(
            batch, [*_CABIN_KEY, "fromport", "toport"], sold="count(*)"
        )
        prior_sales = with_added(
            batch_sales.limit(0), out, "seats_sold"
        ).withColumnRenamed("sold", "before")
        overlaps_batch = (col("fromport") < max_toport) & (col("toport") > min_fromport)
        prior_sales = materialize(
            prior_sales.where(overlaps_batch).join(batch, _CABIN_KEY, "left_semi")
        )
        routes = route_index.covering(batch, prior_sales)
        leg_sales = explode_legs(routes.locate(union_all([batch_sales, prior_sales])))
        leg_totals = aggregate_by(
            leg_sales,
            _CABIN_STOP_KEY,
            sold="sum(sold)",
            before="coalesce(sum(before), 0)",
        )
        ticket_legs = explode_legs(routes.locate(batch)).select(
            "ticketid", *_CABIN_STOP_KEY
        )
        cabin_capacity = cabins(
            narrowed(db, ship=db.ship.join(batch, "shipid", "left_semi"))
        )
        # Ticket order only matters on the few oversold legs, so restrict the prefix sum to those.
        oversold = leg_totals.join(cabin_capacity, _CABIN_KEY).where(
            "before + sold > seats"
        )
        candidates = join_aggregate(
            ticket_legs,
            oversold.selectExpr(*_CABIN_STOP_KEY, "seats - before AS free"),
            _CABIN_STOP_KEY,
            "inner",
        )
        over_capacity = with_prefix_sum(
            materialize(candidates), "1", "ticketid", "ahead", keys=_CABIN_STOP_KEY
        ).where("ahead >= free")
        alerts = materialize(
            aggregate_by(
                over_capacity,
                ["ticketid", *_CABIN_KEY],
                oversold_legs="count(*)",
                stop="min(stop)",
            )
        )
        return {
            "alerts": Changes(alerts.join(call_ids, "stop").drop("stop")),
            "seats_sold": Changes(batch_sales),
        }

    paid_tickets = tickets.where("paymentdate IS NOT NULL").select(
        "ticketid", "shipid", "cabinid", "fromport", "toport"
    )
    return commit_batches(paid_tickets, out, process_batch)


def stream_overbooking_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stored tickets through `overbooking_alerts` and return all alerts."""
    return replay(spark, source, output, overbooking_alerts, ["ticket"]).read("alerts")
