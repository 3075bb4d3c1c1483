"""Passenger demand forecasting per port."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quayline.operators.relational import aggregate_by
from quayline.operators.scratch import materialize
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import dated_calls, paid_bookings

# Exponential decay applied to the weight of historical data per year of age.
_DECAY_FACTOR = 0.6

# Fraction of the seasonal effect retained: network-wide, plus an additional port-specific term.
_NETWORK_SHRINKAGE = 0.7
_PORT_SHRINKAGE = 0.1


def forecast_port_demand(
    spark: SparkSession, source: Source, first_month: date = date(2023, 7, 1)
) -> DataFrame:
    """Return forecast and actual paid departing passengers per port for twelve months from `first_month`.

    The model is fitted on earlier months only. A port's level is its exponentially smoothed demand,
    projected at the network growth rate, which is damped according to its variance across months.
    The monthly profile blends network seasonality, port seasonality and a uniform distribution,
    because a single port's monthly demand is too noisy to use on its own.
    """
    db = open_tables(spark, source)
    start_sql = f"DATE '{first_month.replace(day=1)}'"
    boardings = aggregate_by(
        paid_bookings(db, ["ticket"]),
        ["fromport AS numberincruise"],
        tickets="count(*)",
    )
    demand = materialize(
        aggregate_by(
            boardings.join(
                dated_calls(db).join(db.seaport, "portid", "left_semi"),
                "numberincruise",
            ),
            [
                "portid",
                f"int(months_between(trunc(depdate, 'month'), {start_sql})) AS month",
            ],
            actual="sum(tickets)",
        )
    )
    history = demand.where("month < 0")
    # Safe to collect: one row per calendar month.
    growth, exposure, seasonal_factors = _fit_network_seasonality(
        dict(aggregate_by(history, ["month"], total="sum(actual)").collect())
    )

    weighted_demand_sql = (
        f"sum(actual * pow({_DECAY_FACTOR * growth}D, -floor(month / 12)))"
    )
    smoothed = aggregate_by(
        history, ["portid", "pmod(month, 12) AS month"], own=weighted_demand_sql
    )
    levels = aggregate_by(smoothed, ["portid"], level=f"sum(own) / {exposure.sum()}D")
    calendar_sql = ", ".join(
        f"{month}, {exposure[month]}D, {seasonal_factors[month]}D"
        for month in range(12)
    )
    return (
        levels.selectExpr(
            "*", f"stack(12, {calendar_sql}) AS (month, exposure, season)"
        )
        .join(smoothed, ["portid", "month"], "left")
        .join(demand, ["portid", "month"], "left")
        .selectExpr(
            "portid",
            f"add_months({start_sql}, month) AS month_start",
            "coalesce(actual, 0) AS actual",
            f"""level + {_NETWORK_SHRINKAGE} * level * (season - 1)
                      + {_PORT_SHRINKAGE} * if(exposure > 0, coalesce(own, 0) / exposure - level, 0) AS forecast""",
        )
    )


def _fit_network_seasonality(
    monthly_totals: dict[int, int],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the annual growth factor and, per month of the year, the total history weight and seasonal factor.

    `monthly_totals` is keyed by month offset, ending at -1. Missing months after the first count as zero demand.
    """
    months = np.arange(min(monthly_totals, default=-1), 0)
    demand = np.array([monthly_totals.get(month, 0) for month in months], float)
    age_years = -(months // 12)
    weights = _DECAY_FACTOR**age_years
    growth = _fit_growth(demand[:-12], demand[12:], weights[12:])

    exposure = np.bincount(months % 12, weights, minlength=12)
    observed = np.bincount(
        months % 12, demand * (_DECAY_FACTOR * growth) ** age_years, minlength=12
    )
    expected = exposure * observed.sum() / exposure.sum()
    return (
        growth,
        exposure,
        np.divide(observed, expected, out=np.ones(12), where=expected > 0),
    )


def _fit_growth(
    previous: np.ndarray, current: np.ndarray, weights: np.ndarray
) -> float:
    """Estimate the year-over-year growth factor, shrunk towards 1 by the fraction attributable to noise."""
    baseline = weights @ previous
    growth_rate = weights @ current / baseline - 1 if baseline else 0.0
    if not growth_rate:
        return 1.0
    variance = np.sum(
        (weights * (current - (1 + growth_rate) * previous) / baseline) ** 2
    )
    return 1 + growth_rate**3 / (growth_rate**2 + variance)
