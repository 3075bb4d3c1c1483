"""Cruise duration prediction."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quayline.operators.relational import aggregate_by
from quayline.sources.schemas import REPORT_DATE
from quayline.sources.tables import Source, open_tables

_FEATURES = ("distance", "warships", "calls")


def predict_cruise_duration(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the planned and predicted duration in days of each upcoming cruise.

    The model is a least-squares fit of duration on distance, escort size and number of port calls,
    trained on completed cruises.
    """
    db = open_tables(spark, source)
    call_counts = aggregate_by(db.portincruise, ["cruiseid"], counted="count(*)")
    cruises = db.cruise.join(call_counts, "cruiseid", "left").selectExpr(
        "*",
        "coalesce(counted, 0) AS calls",
        "datediff(ardate, depdate) AS planned_days",
    )
    completed = cruises.where(f"planned_days > 0 AND ardate <= DATE '{report_date}'")
    upcoming = cruises.where(f"depdate > DATE '{report_date}'")
    return upcoming.selectExpr(
        "cruiseid",
        "planned_days",
        f"{_fit_linear_regression(completed, 'planned_days')} AS predicted_days",
    )


def _fit_linear_regression(train_df: DataFrame, target: str) -> str:
    """Fit a linear regression in a single pass and return the SQL expression for its prediction.

    The normal equations are solved by pseudo-inverse, which stays exact for constant or collinear
    features, where MLlib would fall back to an iterative solver.
    """
    columns = [*_FEATURES, target]
    moments = train_df.selectExpr(
        f"array({', '.join(f'avg(double({column}))' for column in columns)}) AS means",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in _FEATURES for b in columns)}) AS covariances",
    ).first()
    if moments.means[0] is None:
        return "double(NULL)"
    covariances = np.reshape(moments.covariances, (len(_FEATURES), len(columns)))
    stddevs = np.sqrt(covariances.diagonal())
    stddevs[stddevs == 0] = 1
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.lstsq(correlations, covariances[:, -1] / stddevs, rcond=1e-12)[0]
        / stddevs
    )
    terms = [
        f"{slope}D * ({name} - {mean}D)"
        for name, slope, mean in zip(_FEATURES, slopes, moments.means)
    ]
    return " + ".join([f"{moments.means[-1]}D", *terms])
