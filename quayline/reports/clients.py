"""Client reports. Only paid bookings whose origin matches a stored port call are included."""

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.amounts import to_money
from quayline.operators.relational import join_aggregate, aggregate_by
from quayline.operators.running import with_prefix_sum
from quayline.operators.scratch import materialize
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import paid_bookings


def client_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return manifest, ticket, port and cruise counts for each paying client, ordered by clientid.

    By the carrier's definition, `ports` sums the distinct route lengths within each booking kind;
    `client_activity_exact` sums them over all bookings.
    """
    db = open_tables(spark, source)
    # Grouping sets compute both distinct sets in one shuffle and spread a skewed client (an agency) across tasks.
    grouped_counts = (
        _paid_bookings_with_span(db)
        .groupingSets(
            [["clientid", "kind", "span"], ["clientid", "cruiseid"]],
            "clientid",
            "kind",
            "span",
            "cruiseid",
        )
        .count()
    )
    activity = aggregate_by(
        grouped_counts,
        ["clientid"],
        manifests="sum(if(kind = 'manifest', count, 0))",
        tickets="sum(if(kind = 'ticket', count, 0))",
        ports="sum(span)",
        cruises="count(cruiseid)",
    )
    clients = db.shipclient.select(
        "clientid", "passeries", "pasnumber", "lname", "fname", "patr"
    )
    return clients.join(activity, "clientid").orderBy("clientid")


def client_activity_exact(spark: SparkSession, source: Source) -> DataFrame:
    """Return ports covered and total spend per paying client, ranked by spend. Ties share a rank."""
    db = open_tables(spark, source)
    totals = aggregate_by(
        _paid_bookings_with_span(db),
        ["clientid"],
        bookings="count(*)",
        ports="sum(span)",
        spent=to_money("sum(price)"),
        last_payment="max(paymentdate)",
    )
    clients = materialize(totals.join(db.shipclient, "clientid", "left_semi"))
    spend_histogram = aggregate_by(clients, ["spent"], clients="count(*)")
    ranks = with_prefix_sum(
        spend_histogram, "clients", order="-spent * 100", name="ahead"
    )
    return join_aggregate(clients, ranks, ["spent"]).selectExpr(
        *clients.columns, "ahead + 1 AS spend_rank"
    )


def _paid_bookings_with_span(db: Tables) -> DataFrame:
    origins = db.portincruise.selectExpr("numberincruise AS fromport", "cruiseid")
    return (
        paid_bookings(db)
        .join(origins, "fromport")
        .selectExpr("*", "toport - fromport + 1 AS span")
    )
