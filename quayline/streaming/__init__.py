"""Structured Streaming jobs, each with a `stream_*` function that replays recorded data through it."""

from quayline.streaming.alerts import stream_overbooking_alerts
from quayline.streaming.sales import stream_book_manifests, stream_book_tickets
from quayline.streaming.sessions import stream_booking_sessions
from quayline.streaming.totals import stream_cruise_revenue, stream_request_demand
from quayline.streaming.upkeep import (
    stream_assign_captains,
    stream_ingest_ships,
    stream_update_manifests,
)

__all__ = [
    "stream_assign_captains",
    "stream_book_manifests",
    "stream_book_tickets",
    "stream_booking_sessions",
    "stream_cruise_revenue",
    "stream_ingest_ships",
    "stream_overbooking_alerts",
    "stream_request_demand",
    "stream_update_manifests",
]
