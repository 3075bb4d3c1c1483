"""Tests for ship write-offs, port call renumbering and snapshot constraint validation."""

import json
from datetime import date, datetime

import pytest

from quayline import OutputFolder, Tables, plans, reports
from quayline.plans.maintenance import (
    ReferentialIntegrityError,
    validate_booking_endpoints,
)
from tests.compare import assert_same_rows
from tests.snapshots import feed, small_snapshot, make_records


def test_each_ship_is_written_off_once(spark, snapshot, tmp_path):
    decommissioned_ship = {"shiptype": "pass", "status": "dec", "shiprank": "C"}
    changes = feed(
        "ship",
        "op shipid payload",
        ("update", 2, {"status": "dec"}),
        ("update", 2, {"shiprank": "B"}),
        ("update", 2, {"status": "use"}),
        ("update", 2, {"status": "dec"}),
        ("update", 3, {"status": "dec"}),
        ("update", 1, {"status": "dec", "servcost": "0"}),
        ("insert", None, decommissioned_ship | {"shipname": "Hulk"}),
        ("insert", None, decommissioned_ship | {"shipname": "Wreck"}),
    )
    # Cruise 1 departs on the write-off date, so only ticket 2 is for a later cruise.
    write_off_date = date(2024, 3, 10)
    source = snapshot(
        small_snapshot()
        | {
            "row_change": [
                row | {"sent_at": datetime(2024, 3, 10, 23)} for row in changes * 2
            ]
        }
    )
    rejected = ("DUPLICATE_KEY", None, None, None)
    new_ships = [
        (6, None, "ACCEPTED", 7, write_off_date, 0),
        (7, None, "ACCEPTED", 8, write_off_date, 0),
    ]
    assert_same_rows(
        plans.write_off_ships(spark, source, tmp_path),
        [
            (0, 2, "ACCEPTED", 6, write_off_date, 1),
            (3, 2, *rejected),
            (4, 3, *rejected),
            *new_ships,
        ],
    )
    out = OutputFolder(spark, tmp_path)
    summary_df = reports.decommission_summary(
        spark, Tables(spark, ship=out.read("ship"))
    )
    assert_same_rows(
        summary_df, [(2022, 2, "age, fire"), (2023, 3, "age"), (2024, 3, "age")]
    )
    assert_same_rows(out.read("quarantine").select("change_seq"), [(3,), (4,)])
    unknown_reason_rows = (
        plans.write_off_ships(spark, source, reasonid=9).orderBy("change_seq").collect()
    )
    assert [row.outcome for row in unknown_reason_rows] == ["FOREIGN_KEY"] * 2 + [
        "DUPLICATE_KEY"
    ] + ["FOREIGN_KEY"] * 2


def test_port_call_renumbering_cascades_to_bookings(spark, snapshot, tmp_path):
    tables = {
        "portincruise": make_records(
            "numberincruise cruiseid", (1, 7), (2, 5), (6, 7), (9, 5), (10, 7), portid=1
        ),
        "ticket": make_records(
            "ticketid fromport toport", (1, 1, 6), (2, 2, 2), (3, 2, 3)
        ),
        "shipmanifest": make_records("manifestid fromport toport", (1, 2, 9)),
    }
    fk_violations = [
        (6, 7, 2, 1, "FOREIGN_KEY"),
        (2, 5, 4, 3, "FOREIGN_KEY"),
        (9, 5, 5, 1, "FOREIGN_KEY"),
    ]
    assert_same_rows(
        plans.renumber_port_calls(spark, snapshot(tables), tmp_path),
        [(1, 7, 1, 1, "UNCHANGED"), (10, 7, 3, 0, "ALLOWED"), *fk_violations],
    )
    out = OutputFolder(spark, tmp_path)
    expected_routes = {
        "ticket": [(1, 2), (4, 4)],
        "shipmanifest": [(4, 5)],
        "ticket_quarantine": [(2, 3)],
    }
    for table, expected in expected_routes.items():
        assert_same_rows(out.read(table).select("fromport", "toport"), expected)
    rerun_df = plans.renumber_port_calls(spark, tmp_path / out.current())
    assert {row.outcome for row in rerun_df.collect()} == {"UNCHANGED"}
    with pytest.raises(ReferentialIntegrityError, match="call 3"):
        validate_booking_endpoints(Tables(spark, snapshot(tables)))
