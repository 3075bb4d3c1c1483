"""SQL expression builders for the monetary amounts, weights and dates used in reports.

Weights are stored in tonnes with three decimals. Jobs sum them as integer kilograms, which
loses no precision and keeps sums in 64-bit integers.
"""

from datetime import date


def to_money(amount: str) -> str:
    """Cast an amount to two decimal places, treating null (such as an empty sum) as 0."""
    return f"CAST(coalesce({amount}, 0) AS decimal(18,2))"


def to_kilograms(tonnes: str) -> str:
    """Convert tonnes to integer kilograms."""
    return f"bigint({tonnes} * 1000)"


def total(weights_kg: str) -> str:
    """Sum an array of weights in integer kilograms."""
    return f"aggregate({weights_kg}, 0L, (so_far, one) -> so_far + one)"


def to_tonnes(kilograms: str) -> str:
    """Convert integer kilograms to tonnes, treating null (such as an empty sum) as 0."""
    return f"CAST(coalesce({kilograms}, 0) * 0.001 AS decimal(18,3))"


def subtract_years(base_date: date, years: int) -> str:
    """Subtract `years` from a date; 29 February becomes the 28th in non-leap years."""
    return f"add_months(DATE '{base_date.isoformat()}', {-12 * years})"
