"""Pricing and hold rules as SQL expressions that expect specific input column names."""

# Charged to a hold in place of each fare, rate and fee.
NOMINAL_PRICE = "0.01"

# Exclusive upper bound for stored prices.
PRICE_LIMIT = 1_000_000

# Holds take priority over requests paid at least this many days before departure.
HOLD_DAYS = 7

# Requires paymentdate and the depdate of the request's cruise.
IS_EARLY = f"coalesce(datediff(depdate, paymentdate) >= {HOLD_DAYS}, false)"

# Requires legs, paymentdate and the cabin's fare.
TICKET_PRICE = (
    f"CAST(legs * if(paymentdate IS NULL, {NOMINAL_PRICE}, fare) AS decimal(18,2))"
)

# The cargo type's surcharge applies to handling only. Requires fee_from, fee_to and costcoef.
_SURCHARGE_FACTOR = "(1 + costcoef * 0.01)"
LIST_HANDLING_FEE = f"CAST((fee_from + fee_to) * {_SURCHARGE_FACTOR} AS decimal(18,6))"


def _charged_price(column: str) -> str:
    """Use the list price for a paid booking and the nominal price for a hold, preserving nulls."""
    return (
        f"if(paymentdate IS NULL AND {column} IS NOT NULL, {NOMINAL_PRICE}, {column})"
    )


CHARGED_RATE = _charged_price("transpcost")
CHARGED_HANDLING_FEE = (
    f"({_charged_price('fee_from')} + {_charged_price('fee_to')}) * {_SURCHARGE_FACTOR}"
)


def manifest_price(weight: str) -> str:
    """Compute freight for `weight` tonnes over `legs` plus handling at both ports, rounded once to cents."""
    return f"CAST({CHARGED_RATE} * legs * {weight} + {CHARGED_HANDLING_FEE} AS decimal(18,2))"
