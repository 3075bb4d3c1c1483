"""Test the additional reports and data quality audits against hand-computed results for the small snapshot."""

from datetime import date
from decimal import Decimal

import pytest

from quayline import booking, quality, reports
from tests.compare import assert_same_rows
from tests.snapshots import feed, small_snapshot, lines, make_records, write_snapshot


@pytest.fixture(scope="module")
def calm(spark, tmp_path_factory):
    return write_snapshot(small_snapshot(), tmp_path_factory.mktemp("calm"))


@pytest.fixture(scope="module")
def troubled(spark, tmp_path_factory):
    """Write the small snapshot with synthetic data quality issues injected for these tests."""
    tables = small_snapshot()
    # Ticket 5 duplicates ticket 1, 6 is underpriced and takes a held seat, 7 references a missing cabin
    # and 8 has a reversed route.
    tables["ticket"] += make_records(
        "ticketid clientid fromport toport cabinid ticketcost paymentdate",
        (5, 1, 1, 2, 1, 100, date(2024, 2, 1)),
        (6, 2, 3, 4, 1, 90, date(2024, 3, 4)),
        (7, 2, 4, 6, 9, 70, date(2023, 2, 15)),
        (8, 2, 8, 7, 2, 10, date(2023, 7, 1)),
        shipid=2,
    )
    # Add five tonnes of oil to a bulk carrier whose second leg is already exactly at capacity.
    tables["shipmanifest"] += make_records(
        "manifestid shipid clientid fromport toport totalcost paymentdate cargolines",
        (3, 1, 2, 2, 3, 60, date(2024, 3, 3), lines((3, 5))),
    )
    # Ships 3 and 4 are retired, but 3 is still assigned to a cruise and 4 is marked as in use.
    tables["shipincruise"] += make_records("cruiseid shipid captainid", (4, 3, 1))
    tables["ship"][3]["status"] = "use"
    tables["row_change"] = feed(
        "cruise",
        "op cruiseid payload",
        ("update", 4, {"depdate": "2024-03-20"}),
        ("update", 4, {"depdate": "2024-03-21"}),
        ("update", 2, {"depdate": "2024-03-15"}),
    )
    return write_snapshot(tables, tmp_path_factory.mktemp("troubled"))


def test_captain_workload_counts_overlapping_days_once(spark, calm):
    expected = [(1, 2, 22, 11, 243), (2, 2, 21, 21, None), (3, 1, 10, 10, None)]
    assert_same_rows(reports.captain_workload(spark, calm), expected)


def test_available_captains_excludes_assigned_captains(spark, calm, troubled):
    assert_same_rows(reports.available_captains(spark, calm), [(4, 2, 1)])
    assert_same_rows(reports.available_captains(spark, troubled), [(4, 1, 2)])


def test_itineraries_list_ports_in_order(spark, calm):
    expected = [
        (1, 4, "Alder > Birch > Cedar > Damson", 3, False),
        (2, 2, "Damson > Alder", 2, False),
        (3, 2, "Alder > Birch", 1, False),
        (4, 0, "", 0, False),
    ]
    assert_same_rows(reports.cruise_itineraries(spark, calm), expected)


def test_margin_includes_port_call_and_ship_costs_except_warships(spark, calm):
    expected = [
        (1, 534, 20, 200, 314),
        (2, 100, 10, 100, -10),
        (3, 0, 10, 100, -110),
        (4, 0, 0, 100, -100),
    ]
    assert_same_rows(reports.cruise_margin(spark, calm), expected)


def test_throughput_counts_origin_and_destination_of_paid_bookings(spark, calm):
    march = date(2024, 3, 1)
    expected = [
        (1, march, 2, 1, 60, 0),
        (2, march, 0, 1, 0, 0),
        (3, march, 0, 0, 0, 60),
        (4, march, 1, 1, 0, 0),
    ]
    assert_same_rows(reports.port_throughput(spark, calm), expected)


def test_load_factors_exclude_holds_and_cruises_without_a_route(spark, calm):
    expected = [
        (1, 1, 3, 0, 120, None, 0.4),
        (3, 1, 1, 0, 0, None, 0.0),
        (1, 2, 3, 4, 0, 4 / 9, None),
        (2, 2, 1, 1, 0, 1 / 3, None),
    ]
    assert_same_rows(reports.sailing_load_factors(spark, calm), expected)


def test_exact_revenue_does_not_deduplicate_equal_prices(spark, calm):
    active_ships = [
        (1, 2, Decimal("284.82"), 284, 0),
        (2, 4, Decimal("350.02"), 350, 100),
    ]
    idle_ships = [(shipid, 0, 0, 0, 0) for shipid in range(3, 9)]
    assert_same_rows(
        reports.ship_activity_exact(spark, calm), active_ships + idle_ships
    )


def test_routes_with_equal_revenue_share_a_rank(spark, calm):
    expected = [
        ("ticket", 2024, 1, 4, 1, 150, 1),
        ("ticket", 2024, 1, 2, 1, 100, 2),
        ("ticket", 2024, 4, 1, 1, 100, 2),
        ("manifest", 2024, 1, 3, 1, 284, 1),
    ]
    assert_same_rows(reports.top_routes_by_year(spark, calm), expected)


def test_service_life_is_averaged_by_retirement_reason(spark, troubled):
    expected = [
        ("age", "pass", 4, (8521 + 8521 + 8340 + 7120) / 4, 1, 0),
        ("fire", "pass", 2, (8644 + 8050) / 2, 0, 0),
    ]
    assert_same_rows(reports.retired_ship_careers(spark, troubled), expected)


def test_cumulative_revenue_resets_each_year(spark, troubled):
    expected = [
        ("ticket", date(2023, 2, 1), 1, 70, 70, None),
        ("ticket", date(2023, 7, 1), 1, 10, 80, None),
        ("ticket", date(2024, 2, 1), 4, 450, 450, 70),
        ("ticket", date(2024, 3, 1), 1, 90, 540, None),
        ("manifest", date(2024, 2, 1), 1, 284, 284, None),
        ("manifest", date(2024, 3, 1), 1, 60, 344, None),
    ]
    assert_same_rows(reports.monthly_revenue(spark, troubled), expected)


def test_lead_time_buckets_seven_days_as_early_and_six_as_last_week(spark, troubled):
    expected = [
        ("ticket", 2023, "after_departure", 1, 10, -1),
        ("ticket", 2024, "early", 5, 520, 38),
        ("ticket", 2024, "last_week", 1, 90, 6),
        ("ticket", 2024, "unpaid", 1, Decimal("0.02"), None),
        ("manifest", 2024, "early", 2, 344, 7),
        ("manifest", 2024, "unpaid", 1, Decimal("0.82"), None),
    ]
    assert_same_rows(reports.payment_lead_times(spark, troubled), expected)


def test_oil_on_bulk_carrier_counts_as_mismatched_weight(spark, troubled):
    expected = [(2024, 1, 2, 60, 1, 1, 0), (2024, 2, 1, 5, 1, 1, 5)]
    assert_same_rows(reports.cargo_type_volumes(spark, troubled), expected)


def test_holds_are_listed_at_full_price_until_departure(spark, calm):
    expected = [
        ("ticket", 3, 3, date(2024, 3, 3), 200),
        ("manifest", 2, 3, date(2024, 3, 3), 226),
    ]
    assert_same_rows(booking.outstanding_holds(spark, calm, date(2024, 3, 9)), expected)
    assert_same_rows(booking.outstanding_holds(spark, calm, date(2024, 3, 10)), [])


def test_sailing_at_exact_capacity_is_not_overbooked(spark, calm, troubled):
    assert_same_rows(booking.overbooked_sailings(spark, calm), [])
    assert_same_rows(
        booking.overbooked_sailings(spark, troubled),
        [(1, 1, 0, 0, 1, 0), (1, 2, 2, 1, 0, 0)],
    )


def test_holds_are_displaced_only_on_sold_legs(spark, troubled):
    assert_same_rows(
        booking.displaced_holds(spark, troubled),
        [("ticket", 3, 3, 1, 3), ("manifest", 2, 3, 1, 2)],
    )


def test_price_audits_flag_tariff_mismatches(spark, troubled):
    expected = [(6, 1, 90, 100, -10), (7, 2, 70, None, None), (8, 0, 10, 0, 10)]
    assert_same_rows(quality.audit_ticket_prices(spark, troubled), expected)
    assert_same_rows(
        quality.audit_manifest_prices(spark, troubled), [(3, 1, 5, 60, 65, -5)]
    )


def test_duplicate_audit_flags_the_later_booking(spark, troubled):
    assert_same_rows(
        quality.audit_repeated_bookings(spark, troubled), [("ticket", 5, 1, 1)]
    )


def test_route_audit_returns_one_row_per_violation(spark, troubled):
    expected = [
        ("ticket", 7, "OTHER_CRUISE", 1),
        ("ticket", 8, "NO_LEGS", 3),
        ("ticket", 8, "SHIP_NOT_ASSIGNED", 3),
    ]
    assert_same_rows(quality.audit_booking_routes(spark, troubled), expected)


def test_audit_flags_retired_ships_still_assigned_or_in_use(spark, troubled):
    retired_on = date(2023, 5, 1)
    expected = [
        (3, "dec", retired_on, False, 1, date(2024, 8, 1)),
        (4, "use", retired_on, True, 0, None),
    ]
    assert_same_rows(quality.audit_retired_ships(spark, troubled), expected)


def test_same_day_arrival_and_departure_counts_as_overlap(spark, calm):
    assert_same_rows(
        quality.ship_schedule_overlaps(spark, calm), [(2, 1, 1), (2, 2, 1)]
    )


def test_rescheduling_reports_only_new_overlaps(spark, troubled):
    assert_same_rows(quality.reschedule_conflicts(spark, troubled), [(0, 1, 1, 4)])
