"""Fleet reports: ship activity, revenue and decommissioning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.amounts import to_money, subtract_years
from quayline.operators.relational import aggregate_by
from quayline.sources.schemas import REPORT_DATE
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import bookings, paid_bookings


def ship_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return cruise count, booking count and revenue for every ship, including idle and decommissioned ones.

    By the carrier's definition, revenue counts each distinct price once and includes unpaid holds;
    `ship_activity_exact` returns the actual revenue.
    """
    db = open_tables(spark, source)
    return (
        _ships_with_revenue(db)
        .join(_count_assignments(db), "shipid", "left")
        .selectExpr(
            "shipid",
            "shipname",
            "coalesce(assignments, 0) AS cruises",
            "shiptype",
            "status",
            "coalesce(bookings, 0) AS bookings",
            f"{to_money('distinct_revenue')} AS revenue",
        )
    )


def ship_activity_exact(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ship's revenue without deduplicating prices, and how much `ship_activity` understates it."""
    db = open_tables(spark, source)
    return _ships_with_revenue(db).selectExpr(
        "shipid",
        "coalesce(bookings, 0) AS bookings",
        f"{to_money('revenue')} AS revenue",
        f"{to_money('paid_revenue')} AS paid_revenue",
        f"{to_money('revenue - distinct_revenue')} AS understated_by",
    )


def decommission_summary(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE, years: int = 5
) -> DataFrame:
    """Count ships decommissioned per year after `report_date` minus `years` years, with the most frequent reasons."""
    decommissioned = open_tables(spark, source).ship.where(
        f"actid IS NOT NULL AND reasonname IS NOT NULL AND decommissiondate > {subtract_years(report_date, years)}"
    )
    reason_counts = aggregate_by(
        decommissioned,
        ["year(decommissiondate) AS year", "reasonname"],
        ships="count(*)",
    )
    return aggregate_by(
        reason_counts.selectExpr(
            "*", "ships = max(ships) OVER (PARTITION BY year) AS leads"
        ),
        ["year"],
        ships="sum(ships)",
        top_reasons="array_join(sort_array(collect_list(if(leads, reasonname, NULL))), ', ')",
    )


def retired_ship_careers(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean age, cruise count and lifetime paid revenue of decommissioned ships, by reason and ship type."""
    db = open_tables(spark, source)
    lifetime_stats = (
        db.ship.where("decommissiondate IS NOT NULL")
        .join(
            aggregate_by(paid_bookings(db), ["shipid"], revenue="sum(price)"),
            "shipid",
            "left",
        )
        .join(_count_assignments(db), "shipid", "left")
    )
    return aggregate_by(
        lifetime_stats,
        ["reasonname", "shiptype"],
        ships="count(*)",
        mean_age_days="avg(datediff(decommissiondate, made))",
        assignments="coalesce(sum(assignments), 0)",
        revenue=to_money("sum(revenue)"),
    )


def _count_assignments(db: Tables) -> DataFrame:
    return aggregate_by(db.shipincruise, ["shipid"], assignments="count(*)")


def _ships_with_revenue(db: Tables) -> DataFrame:
    """Return each ship with its manifest totals, falling back to its ticket totals if it has no manifests.

    Each table is aggregated separately, so a table bucketed by ship needs no shuffle.
    """
    measures = {
        "bookings": "sum(sold)",
        "revenue": f"sum({to_money('price * sold')})",
        "paid_revenue": f"sum({to_money('price * paid')})",
        "distinct_revenue": "sum(price)",
    }

    def sum_by_ship(kind: str) -> DataFrame:
        prices = aggregate_by(
            bookings(db, [kind]),
            ["shipid", "price"],
            sold="count(*)",
            paid="count(paymentdate)",
        )
        return aggregate_by(
            prices,
            ["shipid"],
            **{f"{kind}_{name}": sql for name, sql in measures.items()},
        )

    joined = db.ship.join(sum_by_ship("manifest"), "shipid", "left").join(
        sum_by_ship("ticket"), "shipid", "left"
    )
    return joined.selectExpr(
        "*",
        *(f"coalesce(manifest_{name}, ticket_{name}) AS {name}" for name in measures),
    )
