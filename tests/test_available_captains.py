"""Test that available captains are counted without a range join between cruises and idle intervals."""

from datetime import date, timedelta

from quayline import reports
from tests.compare import assert_same_rows, max_operator_output_rows, run_reference_sql
from tests.snapshots import make_records


def test_intermediate_row_count_is_linear_in_input_size(spark, snapshot):
    def date_at(offset_days: int) -> date:
        return date(2024, 7, 1) + timedelta(offset_days)

    ids = range(1000)
    tables = {
        "cruise": make_records(
            "cruiseid depdate ardate",
            *((n, date_at(n // 4), date_at(n // 4 + n % 11)) for n in ids)
        ),
        "captain": make_records(
            "captainid seniority", *((n, n // 30) for n in ids), permiss=True
        ),
        "shipincruise": make_records(
            "cruiseid captainid", *((n, n) for n in ids), shipid=1
        ),
    }
    source = snapshot(tables)
    assert_same_rows(
        reports.available_captains(spark, source),
        run_reference_sql("available_captains", source),
    )
    assert max_operator_output_rows(
        reports.available_captains(spark, source)
    ) < 30 * len(ids)
