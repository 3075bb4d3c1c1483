"""Approximate reports using fixed-size sketches, for metrics that would shuffle every booking if computed exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from quayline.operators.relational import aggregate_by
from quayline.sinks.publishing import publish
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import bookings, paid_bookings

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error below 1%.
_CLIENT_SKETCH_SQL = "hll_sketch_agg(clientid, 14)"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_port_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid booking counts and approximate distinct client counts per origin port and payment year."""
    db = open_tables(spark, source)
    return aggregate_by(
        paid_bookings(db).join(
            db.portincruise.selectExpr("numberincruise AS fromport", "portid"),
            "fromport",
        ),
        ["portid", "year(paymentdate) AS year"],
        bookings="count(*)",
        clients_estimate=f"hll_sketch_estimate({_CLIENT_SKETCH_SQL})",
    )


def approx_active_clients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct paying clients per month and over the trailing twelve months.

    Publishes one sketch per month as `client_sketches` and computes the result from those alone, so
    any other range of months can be queried later without rescanning the bookings.
    """
    paid = paid_bookings(open_tables(spark, source))
    monthly_sketches = aggregate_by(
        paid, ["trunc(paymentdate, 'month') AS paid_in"], sketch=_CLIENT_SKETCH_SQL
    )
    output_folder = publish(spark, output, client_sketches=monthly_sketches)
    rolling_counts = aggregate_by(
        output_folder.read("client_sketches").selectExpr(
            "*", "explode(sequence(0, 11)) AS age"
        ),
        ["add_months(paid_in, age) AS month_start"],
        month_clients="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
        year_clients="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return rolling_counts.where("month_clients IS NOT NULL")


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of paid prices per booking kind and year."""
    yearly_stats = aggregate_by(
        paid_bookings(open_tables(spark, source)),
        ["kind", "year(paymentdate) AS year"],
        bookings="count(*)",
        cents=f"approx_percentile(int(price * 100), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    quantiles = [
        f"CAST(cents[{i}] * 0.01 AS decimal(8,2)) AS {name}"
        for i, name in enumerate(["p50", "p90", "p99"])
    ]
    return yearly_stats.selectExpr("kind", "year", "bookings", *quantiles)


def approx_heavy_clients(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Return the clients, such as agencies, with more than `share` of all bookings, including unpaid holds.

    A frequent-items sketch finds the heavy-hitter candidates and a second scan counts only those, so
    neither pass shuffles a row per client.
    """
    client_ids = bookings(open_tables(spark, source)).select("clientid")
    # The sketch holds at most 2 / share ids, which bounds the broadcast size.
    candidates = client_ids.freqItems(["clientid"], share / 2).selectExpr(
        "explode(clientid_freqItems) AS clientid"
    )
    booking_counts = aggregate_by(
        client_ids.join(broadcast(candidates), "clientid", "left_semi"),
        ["clientid"],
        bookings_estimate="count(*)",
    )
    return booking_counts.where(
        col("bookings_estimate") > client_ids.selectExpr(f"{share} * count(*)").scalar()
    )
