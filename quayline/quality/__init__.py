"""Read-only data quality checks and audits."""

from quayline.quality.audits import (
    audit_booking_routes,
    audit_manifest_prices,
    audit_repeated_bookings,
    audit_retired_ships,
    audit_ticket_prices,
)
from quayline.quality.references import check_foreign_keys, guard_parent_keys
from quayline.quality.schedules import (
    captain_conflicts,
    reschedule_conflicts,
    ship_schedule_overlaps,
)

__all__ = [
    "audit_booking_routes",
    "audit_manifest_prices",
    "audit_repeated_bookings",
    "audit_retired_ships",
    "audit_ticket_prices",
    "captain_conflicts",
    "check_foreign_keys",
    "guard_parent_keys",
    "reschedule_conflicts",
    "ship_schedule_overlaps",
]
