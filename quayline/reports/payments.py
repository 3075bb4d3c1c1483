"""Payment reports: monthly revenue and payment lead times."""

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.amounts import to_money
from quayline.functions.tariff import HOLD_DAYS
from quayline.operators.relational import aggregate_by
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import bookings, dated_calls, paid_bookings


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid revenue per month and booking kind, with the year-to-date total and the prior year's same month."""
    monthly_totals = aggregate_by(
        paid_bookings(open_tables(spark, source)),
        ["kind", "trunc(paymentdate, 'month') AS month_start"],
        bookings="count(*)",
        revenue=to_money("sum(price)"),
    )
    year_to_date = (
        "sum(revenue) OVER (PARTITION BY kind, year(month_start) ORDER BY month_start)"
    )
    # Each kind has only one row per month, so both windows can share a single shuffle by kind.
    return monthly_totals.repartition("kind").selectExpr(
        "*",
        f"{to_money(year_to_date)} AS year_to_date",
        """max(revenue) OVER (
            PARTITION BY kind, month(month_start) ORDER BY year(month_start)
            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS year_before""",
    )


def payment_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days from payment to departure per booking kind and departure year, in bands split at `HOLD_DAYS`.

    The median is exact. It is computed from a histogram with one row per lead time in days, so no task
    has to hold all of a band's bookings.
    """
    db = open_tables(spark, source)
    departures = dated_calls(db).selectExpr("numberincruise AS fromport", "depdate")
    histogram = aggregate_by(
        bookings(db).join(departures, "fromport"),
        ["kind", "year(depdate) AS year", "datediff(depdate, paymentdate) AS days"],
        bookings="count(*)",
        amount="sum(price)",
    ).selectExpr(
        "*",
        f"""CASE WHEN days IS NULL THEN 'unpaid' WHEN days >= {HOLD_DAYS} THEN 'early'
                 WHEN days >= 0 THEN 'last_week' ELSE 'after_departure' END AS band""",
    )
    window = "PARTITION BY kind, year, band"
    with_median_flag = histogram.selectExpr(
        "*",
        f"2 * sum(bookings) OVER ({window} ORDER BY days) >= sum(bookings) OVER ({window}) AS past_middle",
    )
    return aggregate_by(
        with_median_flag,
        ["kind", "year", "band"],
        bookings="sum(bookings)",
        amount=to_money("sum(amount)"),
        median_lead="min(if(past_middle, days, NULL))",
    )
