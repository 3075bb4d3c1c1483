"""End-to-end pipelines that read a snapshot, process it, and publish tables to an output folder."""

from quayline.plans.booking_runs import (
    book_manifest_lines,
    book_manifests,
    book_tickets,
    close_booking_run,
    intake_booking_requests,
)
from quayline.plans.ledger import post_booking_ledger
from quayline.plans.maintenance import renumber_port_calls, write_off_ships
from quayline.plans.sales_book import post_sales

__all__ = [
    "book_manifest_lines",
    "book_manifests",
    "book_tickets",
    "close_booking_run",
    "intake_booking_requests",
    "post_booking_ledger",
    "post_sales",
    "renumber_port_calls",
    "write_off_ships",
]
