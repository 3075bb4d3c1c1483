"""Contact tracing for passengers who shared a cabin."""

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.components import connected_components
from quayline.operators.relational import join_aggregate, aggregate_by
from quayline.operators.routes import RouteIndex
from quayline.operators.scratch import materialize
from quayline.operators.sparse import missing_keys, with_known
from quayline.operators.steps import explode_blocks
from quayline.sources.tables import Source, open_tables

_EARLIER_BOARDINGS_WINDOW = """OVER (PARTITION BY shipid, cabinid, _block ORDER BY first_stop, clientid
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def cabin_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group clients connected, directly or transitively, by paid tickets for the same cabin on the same leg.

    The group ID is the lowest clientid in the group. A passenger with no contacts forms a singleton group.
    """
    db = open_tables(spark, source)
    paid_tickets = db.ticket.where("paymentdate IS NOT NULL")
    missing_client_ids = missing_keys(paid_tickets, db.shipclient.select("clientid"))
    tickets = with_known(paid_tickets, missing_client_ids, "client_known").where(
        "client_known"
    )
    located_tickets = RouteIndex(db.portincruise, paid_tickets).locate(
        tickets.dropna(subset=["shipid", "cabinid"])
    )
    components = connected_components(_build_contact_edges(located_tickets)).toDF(
        "clientid", "component"
    )

    passengers = tickets.select("clientid").distinct()
    labelled = passengers.join(components, "clientid", "left")
    members = materialize(
        labelled.selectExpr("clientid", "coalesce(component, clientid) AS component")
    )
    groups = aggregate_by(
        members, ["component"], group_id="min(clientid)", group_size="count(*)"
    )
    return join_aggregate(members, groups, ["component"]).drop("component")


def _build_contact_edges(located_tickets: DataFrame) -> DataFrame:
    """Build edges (a, b) from each boarding client to the current cabin occupant who disembarks last.

    This gives the same components as all pairs on all legs, with one edge per ticket and block of stops.
    """
    last_occupant_sql = f"max(struct(first_stop + legs AS leaves, clientid)) {_EARLIER_BOARDINGS_WINDOW} AS longest"
    overlaps = (
        explode_blocks(located_tickets)
        .selectExpr("first_stop", "clientid", last_occupant_sql)
        .where("longest.leaves > first_stop")
    )
    return overlaps.selectExpr("clientid AS a", "longest.clientid AS b")
