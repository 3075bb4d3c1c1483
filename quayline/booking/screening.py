"""Validate the raw request feed and detect late-arriving requests, before any capacity checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayline.booking.requests import HAS_NULL_LINES
from quayline.operators.running import with_prefix_max
from quayline.operators.sparse import missing_keys, once_each, with_known
from quayline.operators.tasks import run_concurrently
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import cabins

_VALIDATION_RULES = {
    "MISSING": f"""clientid IS NULL OR fromport IS NULL OR toport IS NULL OR shipid IS NULL
        OR if(kind = 'ticket', ticketid IS NULL OR cabinid IS NULL, {HAS_NULL_LINES})""",
    "CLIENT": "clientid IS NOT NULL AND NOT client_known",
    "CALL": "(fromport IS NOT NULL AND NOT from_known) OR (toport IS NOT NULL AND NOT to_known)",
    "ROUTE": "toport <= fromport",
    "SHIP": "shipid IS NOT NULL AND NOT ship_known",
    "CABIN": "kind = 'ticket' AND ship_known AND cabinid IS NOT NULL AND NOT cabin_known",
    "NO_RATE": "kind = 'manifest' AND ship_known AND NOT rate_known",
}


def validate_requests(db: Tables) -> DataFrame:
    """Deduplicate requests and add their delivery count (`deliveries`) and comma-separated error codes (`failed`)."""
    requests_df = db.booking_request
    reference_checks = {
        "client_known": (requests_df, db.shipclient.select("clientid")),
        "from_known": (
            requests_df,
            db.portincruise.selectExpr("numberincruise AS fromport"),
        ),
        "to_known": (
            requests_df,
            db.portincruise.selectExpr("numberincruise AS toport"),
        ),
        "ship_known": (
            requests_df,
            db.ship.where("cabins IS NOT NULL").select("shipid"),
        ),
        "cabin_known": (
            requests_df.where("kind = 'ticket'"),
            cabins(db).select("shipid", "cabinid"),
        ),
        "rate_known": (
            requests_df.where("kind = 'manifest'"),
            db.ship.where("transpcost IS NOT NULL").select("shipid"),
        ),
    }
    missing_key_tasks = (
        partial(missing_keys, *check) for check in reference_checks.values()
    )
    checked_df, *missing_key_results = run_concurrently(
        db.spark, partial(once_each, requests_df, "request_seq"), *missing_key_tasks
    )
    for flag_column, unmatched_keys in zip(reference_checks, missing_key_results):
        checked_df = with_known(checked_df, unmatched_keys, flag_column)
    error_code_exprs = ", ".join(
        f"if({condition}, '{code}', NULL)"
        for code, condition in _VALIDATION_RULES.items()
    )
    failed_expr = f"if(kind IN ('ticket', 'manifest'), concat_ws(',', {error_code_exprs}), 'KIND') AS failed"
    return checked_df.selectExpr(*requests_df.columns, "deliveries", failed_expr)


def late_requests(
    spark: SparkSession, source: Source, tolerance_seconds: int = 3600
) -> DataFrame:
    """Return out-of-order requests: those that arrived after a request sent more than `tolerance_seconds` later."""
    requests_df = open_tables(spark, source).booking_request.select(
        "request_seq", "sent_at", "kind", "clientid"
    )
    return (
        with_prefix_max(requests_df.distinct(), "sent_at", "request_seq", "newest")
        .where(f"newest - sent_at > INTERVAL {tolerance_seconds} SECONDS")
        .selectExpr(
            "request_seq",
            "kind",
            "clientid",
            "bigint(newest - sent_at) AS behind_seconds",
        )
    )
