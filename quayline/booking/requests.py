"""Enrich requests and bookings with reference data. Lookups are left joins, so unmatched rows are kept with nulls."""

from pyspark.sql import DataFrame

from quayline.functions.amounts import to_kilograms
from quayline.functions.tariff import IS_EARLY
from quayline.operators.relational import aggregate_by
from quayline.sources.tables import Tables
from quayline.sources.views import cabins, dated_calls, port_calls

# True if a manifest request has a null line list, a null line or a null weight.
HAS_NULL_LINES = (
    "(cargolines IS NULL OR size(array_compact(cargolines.weight)) < size(cargolines))"
)


def with_departure_date(db: Tables, df: DataFrame) -> DataFrame:
    """Add `depdate`, the departure date of the cruise that the origin port call belongs to."""
    return df.join(
        dated_calls(db).selectExpr("numberincruise AS fromport", "depdate"),
        "fromport",
        "left",
    )


def with_early_flag(db: Tables, df: DataFrame) -> DataFrame:
    """Add `early`: whether the request was paid early enough before departure for holds to count against it."""
    return with_departure_date(db, df).selectExpr(
        "* EXCEPT (depdate)", f"{IS_EARLY} AS early"
    )


def with_cabin(db: Tables, df: DataFrame) -> DataFrame:
    """Add the cabin's `seats` and `fare`."""
    return df.join(
        cabins(db).select("shipid", "cabinid", "seats", "fare"),
        ["shipid", "cabinid"],
        "left",
    )


def with_cargo_ship(db: Tables, df: DataFrame) -> DataFrame:
    """Add the ship's `tonnage`, its rate `transpcost`, its surcharge `costcoef` and the cargo type `carried`."""
    ships_df = db.ship.selectExpr(
        "shipid", "tonnage", "transpcost", "costcoef", "typeid AS carried"
    )
    return df.join(ships_df, "shipid", "left")


def with_port_fees(db: Tables, df: DataFrame) -> DataFrame:
    """Add `fee_from` and `fee_to`, the handling fees of the origin and destination ports."""
    fees_df = port_calls(db).select("numberincruise", "unloadcost")
    with_origin_fee_df = df.join(
        fees_df.toDF("fromport", "fee_from"), "fromport", "left"
    )
    return with_origin_fee_df.join(fees_df.toDF("toport", "fee_to"), "toport", "left")


def explode_cargo_lines(db: Tables, requests_df: DataFrame) -> DataFrame:
    """Return one row per cargo line, numbered from 1, with a flag for whether its cargo type matches `carried`."""
    return (
        requests_df.selectExpr(
            "request_seq", "carried", "posexplode(cargolines) AS (place, line)"
        )
        .selectExpr(
            "request_seq",
            "place + 1 AS line_no",
            "line.cargoid",
            "line.weight",
            "carried",
        )
        .join(db.cargo.select("cargoid", "typeid"), "cargoid", "left")
        .selectExpr(
            "request_seq",
            "line_no",
            "cargoid",
            "weight",
            "coalesce(typeid = carried, false) AS type_matches",
        )
    )


def with_classified_lines(
    db: Tables, df: DataFrame, raw_requests_df: DataFrame | None = None
) -> DataFrame:
    """Add the line number arrays `wrong_type` and `right_type`, and the latter's weights in kilograms as `loads`.

    `df` is scanned twice unless the same requests are also passed as `raw_requests_df`, which may contain duplicates.
    """
    mismatched_lines_df = explode_cargo_lines(
        db, df if raw_requests_df is None else raw_requests_df
    ).where("NOT type_matches")
    joined_df = df.join(
        aggregate_by(
            mismatched_lines_df, ["request_seq"], numbers="collect_set(line_no)"
        ),
        "request_seq",
        "left",
    )
    return joined_df.selectExpr(
        "* EXCEPT (numbers)",
        "coalesce(numbers, array()) AS wrong_type",
        "array_except(transform(cargolines, (line, place) -> place + 1), wrong_type) AS right_type",
    ).selectExpr(
        "*",
        f"transform(right_type, number -> {to_kilograms('cargolines[number - 1].weight')}) AS loads",
    )
