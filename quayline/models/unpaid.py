"""Ticket non-payment prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from quayline.operators.routes import RouteIndex
from quayline.operators.scratch import materialize_with_count
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import cabins, dated_calls

# Price and payment date would leak the label, so only trip and cabin features are used.
_FEATURES = (
    "double(legs)",
    "log1p(legs)",
    "double(fare)",
    "log1p(greatest(fare, 0))",
    "double(seats)",
)

# Minimal regularization to keep the coefficients finite when the classes are perfectly separable.
_REG_PARAM = 1e-4


def predict_unpaid_tickets(
    spark: SparkSession, source: Source, train_until: date = date(2023, 6, 30)
) -> DataFrame:
    """Predict each ticket's non-payment probability by logistic regression on cruises departed by `train_until`."""
    db = open_tables(spark, source)
    tickets, train_count = materialize_with_count(
        RouteIndex(db.portincruise, db.ticket)
        .locate(db.ticket)
        .join(
            dated_calls(db).selectExpr("numberincruise AS fromport", "depdate"),
            "fromport",
        )
        .join(cabins(db), ["shipid", "cabinid"])
        .selectExpr(
            "ticketid",
            f"depdate <= DATE '{train_until}' AS in_training",
            "paymentdate IS NULL AS unpaid",
            "legs",
            "fare",
            "seats",
        ),
        "in_training",
    )
    probability_sql = (
        _fit_logistic_regression(tickets.where("in_training"))
        if train_count
        else "double(NULL)"
    )
    return tickets.selectExpr(
        "ticketid", "in_training", "unpaid", f"{probability_sql} AS p_unpaid"
    )


def _fit_logistic_regression(train_df: DataFrame) -> str:
    """Fit a logistic regression and return the SQL expression for its predicted probability.

    Identical samples are collapsed into one weighted row, so iterations do not rescan the table.
    """
    samples = train_df.groupBy("legs", "fare", "seats", "unpaid").count()
    samples = samples.selectExpr(
        f"array({', '.join(_FEATURES)}) AS features", "double(unpaid) AS label", "count"
    )
    estimator = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-7)
    model = estimator.fit(samples.withColumn("features", array_to_vector("features")))
    terms = [
        f"{weight}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), _FEATURES)
    ]
    return f"1 / (1 + exp(-(double('{model.intercept}') + {' + '.join(terms)})))"
