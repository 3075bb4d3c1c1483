"""Capacity, quotes and first-come-first-served sales of seats and cargo space."""

from quayline.booking.availability import (
    alternative_cabins,
    blocking_bookings,
    cargo_compatibility,
    load_cargo,
    route_peak_load,
)
from quayline.booking.capacity import (
    cabin_occupancy,
    displaced_holds,
    overbooked_sailings,
    route_legs,
    ship_leg_load,
)
from quayline.booking.quotes import (
    handling_fees,
    outstanding_holds,
    quote_manifests,
    quote_tickets,
)
from quayline.booking.screening import late_requests

__all__ = [
    "alternative_cabins",
    "blocking_bookings",
    "cabin_occupancy",
    "cargo_compatibility",
    "displaced_holds",
    "handling_fees",
    "late_requests",
    "load_cargo",
    "outstanding_holds",
    "overbooked_sailings",
    "quote_manifests",
    "quote_tickets",
    "route_legs",
    "route_peak_load",
    "ship_leg_load",
]
