"""Test incremental sales posting against a single full run over all requests."""

from datetime import date
from pathlib import Path

import pytest

from quayline import OutputFolder, plans
from quayline.sinks.folder import Folder
from tests.compare import assert_same_rows
from tests.snapshots import SENT_AT, small_snapshot, read_snapshot, make_records


def file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.glob("*.parquet/*/*.parquet")
    }


def snapshot_with_requests(*requests: tuple) -> dict:
    """Return the small snapshot with ticket requests for the first two legs in cabin 2, which has one free seat."""
    defaults = dict(
        kind="ticket", sent_at=SENT_AT, shipid=2, cabinid=2, fromport=1, toport=3
    )
    rows = make_records(
        "request_seq ticketid clientid",
        *requests,
        paymentdate=date(2024, 3, 3),
        **defaults,
    )
    return small_snapshot() | {"booking_request": rows}


def test_incremental_runs_match_full_run_and_only_append_new_rows(
    spark, storm, tmp_path
):
    request_seqs = sorted(
        request["request_seq"] for request in read_snapshot(storm)["booking_request"]
    )
    sales_dir = tmp_path / "books"
    full_output = OutputFolder(spark, tmp_path / "whole")
    plans.post_sales(
        spark, storm, sales_dir, last_request=request_seqs[len(request_seqs) // 2]
    )
    first_run_mtimes = file_mtimes(sales_dir)
    outcomes = plans.post_sales(spark, storm, sales_dir).collect()
    second_run_mtimes = file_mtimes(sales_dir)
    assert first_run_mtimes.items() < second_run_mtimes.items()

    plans.close_booking_run(spark, storm, tmp_path / "whole")
    for table in ("ticket", "shipmanifest", "skipped_lines"):
        expected_df = full_output.read(table)
        assert_same_rows(
            spark.read.parquet(f"{sales_dir}/{table}.parquet").select(
                *expected_df.columns
            ),
            expected_df,
        )
    rejected = [
        (row.request_seq, row.outcome) for row in outcomes if row.outcome != "ACCEPTED"
    ]
    assert_same_rows(
        full_output.read("refused_requests").select("request_seq", "reason"), rejected
    )
    sold = [
        (row.booking_id, row.price)
        for row in outcomes
        if row.run == 2 and row.kind == "ticket" and row.price
    ]
    assert sold
    assert_same_rows(
        spark.read.parquet(f"{sales_dir}/ticket.parquet/step=2").select(
            "ticketid", "ticketcost"
        ),
        sold,
    )

    assert_same_rows(plans.post_sales(spark, storm, sales_dir), outcomes)
    assert file_mtimes(sales_dir) == second_run_mtimes


def test_interrupted_run_is_recovered_before_processing_late_request(
    spark, snapshot, tmp_path, monkeypatch
):
    initial_source = snapshot(snapshot_with_requests((5, 10, 1)))
    assert (
        plans.post_sales(spark, initial_source, tmp_path, last_request=4).count() == 0
    )
    original_move_to = Folder.move_to

    def fail_on_ticket_move(folder, target):
        if "ticket.parquet" in target.path:
            raise OSError("stopped")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_on_ticket_move)
        plans.post_sales(spark, initial_source, tmp_path)

    result_df = plans.post_sales(
        spark,
        snapshot(snapshot_with_requests((5, 10, 1), (3, 11, 1), (3, 11, 1))),
        tmp_path,
    )
    assert_same_rows(
        result_df,
        [
            (1, 5, "ticket", "ACCEPTED", 10, 100),
            (2, 3, "ticket", "CABIN_FULL", None, None),
        ],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/ticket.parquet").count()
        == len(small_snapshot()["ticket"]) + 1
    )


def test_feed_without_processed_requests_is_not_copied(spark, snapshot, written):
    request = {
        "kind": "ticket",
        "clientid": 1,
        "fromport": 7,
        "toport": 8,
        "shipid": 2,
        "cabinid": 2,
    }
    requests = make_records(
        "request_seq ticketid",
        (1, 10),
        **request,
        sent_at=SENT_AT,
        paymentdate=date(2023, 1, 1),
    )
    source = snapshot(small_snapshot() | {"booking_request": requests})
    assert_same_rows(
        plans.post_sales(spark, source), [(1, 1, "ticket", "ACCEPTED", 10, 50)]
    )
    assert spark.read.parquet(f"{source}/booking_request.parquet").columns not in [
        df.columns for df in written
    ]
