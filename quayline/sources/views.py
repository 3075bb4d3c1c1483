"""Flattened views of the stored tables and feeds, shared by many jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayline.functions.amounts import to_kilograms
from quayline.operators.relational import aggregate_by, union_all
from quayline.sources.tables import Tables

WRITE_OPS = ("insert", "update")


def bookings(db: Tables, kinds: Iterable[str] = ("ticket", "manifest")) -> DataFrame:
    """Union tickets and manifests into a common schema.

    `amount` is the capacity a booking uses on each leg: one seat, or the weight of its cargo lines in kilograms
    (null if it has none). Manifests get cabinid 0, so (kind, shipid, cabinid) identifies a cabin or a cargo hold.
    """
    common_columns = ("clientid", "shipid", "fromport", "toport", "paymentdate")
    weight_sql = f"aggregate(cargolines.weight, 0L, (total, weight) -> total + {to_kilograms('weight')})"
    columns_by_kind = {
        "ticket": (
            "ticketid AS booking_id",
            "cabinid",
            "ticketcost AS price",
            "1L AS amount",
        ),
        "manifest": (
            "manifestid AS booking_id",
            "0 AS cabinid",
            "totalcost AS price",
            f"if(size(cargolines.weight) > 0, {weight_sql}, NULL) AS amount",
        ),
    }
    table_by_kind = {"ticket": "ticket", "manifest": "shipmanifest"}
    return union_all(
        db[table_by_kind[kind]].selectExpr(
            f"'{kind}' AS kind", *common_columns, *columns_by_kind[kind]
        )
        for kind in kinds
    )


def paid_bookings(
    db: Tables, kinds: Iterable[str] = ("ticket", "manifest")
) -> DataFrame:
    """Return bookings that have a payment date, excluding unpaid holds."""
    return bookings(db, kinds).where("paymentdate IS NOT NULL")


def cabins(db: Tables) -> DataFrame:
    """Return one row per cabin: shipid, cabinid, typeid, typename, seats and fare."""
    return db.ship.selectExpr("shipid", "inline(cabins)")


def denormalized_lookups(db: Tables) -> dict[str, DataFrame]:
    """Extract the four denormalized lookups, duplicates included. Columns are id, name, then other attributes."""
    return {
        "country": db.seaport.select("countrycode", "countryname"),
        "cargotype": db.cargo.select("typeid", "typename", "costcoef"),
        "cabintype": cabins(db).select("typeid", "typename", "seats", "fare"),
        "decommissionreason": db.ship.select("reasonid", "reasonname"),
    }


def normalize_lookup(df: DataFrame) -> DataFrame:
    """Deduplicate a denormalized lookup by id, preferring the most frequent version with a non-null name."""
    key, *attributes = df.columns
    version_counts = aggregate_by(
        df.where(f"{key} IS NOT NULL"), df.columns, uses=f"count({attributes[0]})"
    )
    most_frequent = aggregate_by(
        version_counts, [key], version=f"max(struct(uses, {', '.join(attributes)}))"
    )
    return most_frequent.select(key, "version.*").drop("uses")


def countries(db: Tables) -> DataFrame:
    """Return the country lookup, derived from the base snapshot's ports."""
    return normalize_lookup(db.first.seaport.select("countrycode", "countryname"))


def normalized_relations(db: Tables) -> dict[str, DataFrame]:
    """Normalize the snapshot into 17 relations, splitting out lookups, cabins, decommission acts and cargo lines."""
    return {
        "ticket": db.ticket,
        "shipmanifest": db.shipmanifest.drop("cargolines"),
        "shipmanifestrow": db.shipmanifest.selectExpr(
            "manifestid", "inline(cargolines)"
        ),
        "client": db.shipclient,
        "cargo": db.cargo.select("cargoid", "typeid"),
        "cruise": db.cruise,
        "portincruise": db.portincruise,
        "shipincruise": db.shipincruise,
        "captain": db.captain,
        "ship": db.ship.drop(
            "costcoef", "actid", "decommissiondate", "reasonid", "reasonname", "cabins"
        ),
        "cabin": cabins(db).select("shipid", "cabinid", "typeid"),
        "actofdecommission": db.ship.dropna(subset="actid").select(
            "actid", "shipid", "decommissiondate", "reasonid"
        ),
        "port": db.seaport.drop("countryname"),
        **{name: normalize_lookup(df) for name, df in denormalized_lookups(db).items()},
    }


def dated_calls(db: Tables) -> DataFrame:
    """Inner join port calls to their cruise's depdate, since calls have no dates of their own."""
    return db.portincruise.join(db.cruise.select("cruiseid", "depdate"), "cruiseid")


def port_calls(db: Tables) -> DataFrame:
    """Inner join port calls to their ports."""
    return db.portincruise.join(db.seaport, "portid")


def dated_assignments(db: Tables) -> DataFrame:
    """Inner join assignments to their cruise's depdate and ardate."""
    return db.shipincruise.join(
        db.cruise.select("cruiseid", "depdate", "ardate"), "cruiseid"
    )


def captain_cruises(db: Tables) -> DataFrame:
    """Return one row per captain and stored cruise with its dates, even if the captain has two ships on it."""
    pairs = db.shipincruise.select("captainid", "cruiseid").distinct()
    return pairs.join(db.cruise, "cruiseid").select(
        "captainid", "cruiseid", "depdate", "ardate"
    )


def deduplicated_requests(db: Tables, *kinds: str) -> DataFrame:
    """Return booking requests of the given kinds, deduplicated by request_seq to drop redeliveries."""
    return db.booking_request.where(col("kind").isin(*kinds)).dropDuplicates(
        ["request_seq"]
    )


def deduplicated_changes(
    db: Tables, tables: Iterable[str], ops: Iterable[str] = WRITE_OPS
) -> DataFrame:
    """Return change records for the given tables and operations, deduplicated by change_seq to drop redeliveries."""
    predicate = col("tablename").isin(*tables) & col("op").isin(*ops)
    return db.row_change.where(predicate).dropDuplicates(["change_seq"])
