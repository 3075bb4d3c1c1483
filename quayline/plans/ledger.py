"""Booking ledger: all bookings partitioned by departure month and updated by monthly runs.

    <ledger>/ticket.parquet/sail_month=2024-09/run_month=stored/
    <ledger>/ticket.parquet/sail_month=2024-09/run_month=2024-07/
    <ledger>/shipmanifest.parquet/sail_month=unknown/run_month=2024-07/

A run appends its sales as new partitions, without rewriting existing bookings. Its payments and price
corrections overwrite only the stored manifest partitions of the affected months.

All pending runs are evaluated, aggregated and written in one pass. Only the partition overwrite is done per run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from quayline.booking.manifests import (
    decide_manifests,
    new_manifests,
    refused_manifests,
)
from quayline.booking.requests import with_departure_date
from quayline.booking.tickets import decide_tickets, refused_tickets, sold_tickets
from quayline.functions.amounts import to_money
from quayline.ingest.manifest_updates import (
    apply_updates,
    judge_updates,
    refused_updates,
    tracked,
)
from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.routes import RouteIndex
from quayline.operators.scratch import COMPACT_CODEC, materialize, scratch_scope
from quayline.operators.tasks import run_concurrently
from quayline.sinks.backlog import BatchedTables
from quayline.sinks.standing import Changes, Content, Partitions, StandingTables
from quayline.sources.tables import Source, Tables, open_tables
from quayline.sources.views import bookings

# Sentinel partition values: the run_month of the initial load, and the sail_month of bookings without a cruise.
STORED, UNKNOWN = "stored", "unknown"

_PARTITION_COLUMNS = ["sail_month", "run_month"]
_POSTING_KEY = ["run_month", "kind", "sail_month"]
_POSTINGS_SCHEMA = """run_month string, kind string, sail_month string,
    added bigint, updated bigint, bookings bigint, paid_revenue decimal(18,2)"""

# SQL equivalent of `_step_id`.
_STEP_ID_SQL = "int(replace(run_month, '-', ''))"


def post_booking_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_run: str = "9999-12",
) -> DataFrame:
    """Post each month's sales and manifest updates, up to the month `last_run`, to the ledger in `output`.

    The ledger contains `ticket` and `shipmanifest`, plus each run's `refused_requests` and `refused_updates`. A feed
    row is assigned to the month of the running maximum of sent_at, so late-arriving rows never reopen a run. Runs
    already posted are skipped. Returns one row per run, kind and departure month with activity: the bookings
    `added`, the manifests `updated`, and the month's cumulative `bookings` and `paid_revenue` after that run.
    """
    db = open_tables(spark, source)
    ledger = BatchedTables(spark, output)
    requests, changes = run_concurrently(
        spark,
        lambda: _RunSchedule(db.booking_request),
        lambda: _RunSchedule(db.row_change),
    )
    pending_runs = sorted(
        run
        for run in {*requests.months, *changes.months}
        if ledger.resume() <= _step_id(run) <= _step_id(last_run)
    )
    with scratch_scope(spark):
        snapshot = {
            name: _with_sail_month(db, db[name]) for name in ("ticket", "shipmanifest")
        }
        initial_tables = {
            name: df.withColumn("run_month", lit(STORED))
            for name, df in snapshot.items()
        }
        required_partitions = [f"sail_month={UNKNOWN}/run_month={STORED}"]
        ledger.apply(
            0,
            **{
                name: Partitions(
                    df, _PARTITION_COLUMNS, required_partitions, codec=COMPACT_CODEC
                )
                for name, df in initial_tables.items()
            },
            postings=Changes(spark.createDataFrame([], _POSTINGS_SCHEMA).limit(0)),
        )
        if pending_runs:
            input_db = db.replace(
                booking_request=requests.until(pending_runs[-1]),
                row_change=changes.until(pending_runs[-1]),
            )
            processor = _RunProcessor(
                input_db, ledger, pending_runs, requests.month, changes.month
            )
            ledger.prepare(_STEP_ID_SQL, **processor.additions())
            for run in pending_runs:
                ledger.apply(_step_id(run), **processor.posted(run))
    return ledger.read("postings").where(col("run_month") <= last_run)


class _RunSchedule:
    """Splits a feed into monthly runs. `months` lists the runs, and `month` is a SQL expression for a row's run."""

    def __init__(self, feed: DataFrame):
        seq_col = feed.columns[0]
        # Collects one row per calendar month. A row's run is the latest month starting at or before its sequence number.
        first_seqs = aggregate_by(
            feed, [f"{_month_sql('sent_at')} AS month"], first=f"min({seq_col})"
        ).collect()
        run_starts = {}
        for month, first_seq in sorted(first_seqs, reverse=True):
            if all(first_seq < later_start for later_start in run_starts.values()):
                run_starts[month] = first_seq
        cases = " ".join(
            f"WHEN {seq_col} >= {first_seq} THEN '{month}'"
            for month, first_seq in run_starts.items()
        )
        self._feed = feed
        self.months = list(run_starts)
        self.month = f"CASE {cases} END" if run_starts else "string(NULL)"

    def until(self, run: str) -> DataFrame:
        """Return the feed rows of all runs up to and including `run`."""
        return self._feed.where(f"{self.month} <= '{run}'")


class _RunProcessor:
    """Processes the requests and updates of pending runs. No decision depends on a later row, so each is computed once."""

    def __init__(
        self,
        db: Tables,
        ledger: StandingTables,
        pending_runs: Sequence[str],
        request_month: str,
        change_month: str,
    ):
        self._ledger = ledger
        self._request_month = request_month
        self._change_month = change_month

        def with_partition_columns(decisions: DataFrame) -> DataFrame:
            return decisions.selectExpr(
                "*", _sail_month_sql("sails_on"), f"{request_month} AS run_month"
            )

        routes = RouteIndex(db.portincruise, bookings(db), db.booking_request)
        updates = judge_updates(db).join(
            db.shipmanifest.select("manifestid", "fromport"), "manifestid", "left"
        )
        all_decisions = run_concurrently(
            db.spark,
            lambda: with_partition_columns(decide_tickets(db, routes)),
            lambda: with_partition_columns(decide_manifests(db, routes)),
            lambda: materialize(
                _with_sail_month(db, updates).withColumn(
                    "run_month", expr(change_month)
                )
            ),
        )
        self._tickets, self._manifests, self._updates = (
            df.where(f"run_month >= '{pending_runs[0]}'") for df in all_decisions
        )
        self._seats, self._cargo = sold_tickets(
            self._tickets, *_PARTITION_COLUMNS
        ), new_manifests(self._manifests, *_PARTITION_COLUMNS)

        accepted_updates = self._updates.where("outcome = 'ACCEPTED'")
        updated_keys = materialize(
            accepted_updates.select("manifestid", *_PARTITION_COLUMNS).distinct()
        )
        entries = [
            _ledger_entries(self._seats, self._cargo),
            updated_keys.selectExpr("'manifest' AS kind", "*"),
        ]
        count_exprs = {
            "added": "count_if(manifestid IS NULL)",
            "updated": "count(manifestid)",
        }
        self._activity = materialize(
            aggregate_by(
                union_all(entries), _POSTING_KEY, **count_exprs, paid="sum(paid)"
            )
        )
        # Safe to collect: at most two rows per run and calendar month.
        self._touched = self._activity.collect()
        self._restated = materialize(
            _restated(self._amended_in(pending_runs), updated_keys, accepted_updates),
            codec=COMPACT_CODEC,
        )

    def additions(self) -> Mapping[str, Changes | Partitions]:
        """Return the rows that the pending runs append to each ledger table, tagged with their run_month."""
        request_run_sql = f"{self._request_month} AS run_month"
        change_run_sql = f"{self._change_month} AS run_month"
        rejected_requests = [
            refused_tickets(self._tickets)
            .drop(*_PARTITION_COLUMNS)
            .selectExpr(request_run_sql, "'ticket' AS kind", "*"),
            refused_manifests(self._manifests).selectExpr(
                request_run_sql, "'manifest' AS kind", "*"
            ),
        ]
        return {
            "ticket": Partitions(self._seats, _PARTITION_COLUMNS, codec=COMPACT_CODEC),
            "shipmanifest": Partitions(
                self._cargo, _PARTITION_COLUMNS, codec=COMPACT_CODEC
            ),
            "postings": Changes(self._postings()),
            "refused_requests": Changes(union_all(rejected_requests)),
            "refused_updates": Changes(
                refused_updates(self._updates).selectExpr(change_run_sql, "*")
            ),
        }

    def posted(self, run: str) -> Mapping[str, Content]:
        """Return the partitions that `run` overwrites. All earlier runs must already be posted."""
        if not any(row.updated for row in self._touched if row.run_month == run):
            return {}
        stored = self._amended_in([run])
        updated = self._restated.where(f"run_month = '{run}'").withColumn(
            "run_month", lit(STORED)
        )
        # Only the updated manifests are shuffled; the other rows in their partitions are copied as they are read.
        unchanged = stored.join(
            materialize(updated.select("manifestid")), "manifestid", "left_anti"
        )
        return {
            "shipmanifest": Partitions(
                updated.select(*stored.columns),
                _PARTITION_COLUMNS,
                kept=unchanged,
                codec=COMPACT_CODEC,
            )
        }

    def _amended_in(self, runs: Sequence[str]) -> DataFrame:
        """Read the stored manifest partitions in which `runs` update at least one row."""
        months = sorted(
            {
                row.sail_month
                for row in self._touched
                if row.updated and row.run_month in runs
            }
        )
        stored = self._ledger.read("shipmanifest").where(col("run_month") == STORED)
        return stored.where(col("sail_month").isin(months))

    def _postings(self) -> DataFrame:
        """Compute each month's running totals: the current ledger balance plus sales and corrections up to each run."""

        def read_affected_partitions(table: str, kind: str) -> DataFrame:
            months = sorted(
                {row.sail_month for row in self._touched if row.kind == kind}
            )
            return self._ledger.read(table).where(col("sail_month").isin(months))

        balances_and_deltas = [
            _monthly_totals(
                "ticket", "ticketcost", read_affected_partitions("ticket", "ticket")
            ),
            _monthly_totals(
                "manifest",
                "totalcost",
                read_affected_partitions("shipmanifest", "manifest"),
            ),
            self._activity.selectExpr("*", "added AS booked"),
            _payment_adjustments(self._restated),
        ]
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("added", "updated", "booked", "paid")
        }
        running_window = (
            "OVER (PARTITION BY kind, sail_month ORDER BY run_month NULLS FIRST)"
        )
        postings = aggregate_by(
            union_all(balances_and_deltas), _POSTING_KEY, **sum_exprs
        ).selectExpr(
            *_POSTING_KEY,
            "added",
            "updated",
            f"sum(booked) {running_window} AS bookings",
            f"{to_money(f'sum(paid) {running_window}')} AS paid_revenue",
        )
        return postings.where("added + updated > 0 AND bookings > 0")


def _restated(
    stored: DataFrame, updated_keys: DataFrame, accepted_updates: DataFrame
) -> DataFrame:
    """Return one version of a manifest per run that updates it, with its original paid amount as `paid_before`."""
    join_keys = ["manifestid", "sail_month"]
    before = (
        stored.drop("run_month")
        .join(updated_keys, join_keys)
        .selectExpr("*", f"{_paid_amount_sql('totalcost')} AS paid_before")
    )
    updates_to_date = (
        accepted_updates.withColumnRenamed("run_month", "sent_in")
        .join(updated_keys, join_keys)
        .where("sent_in <= run_month")
    )
    # Add the run to the key so that each version is updated independently.
    before, updates_to_date = (
        df.withColumn("manifestid", struct("manifestid", "run_month"))
        for df in (before, updates_to_date)
    )
    after = apply_updates(tracked(before), updates_to_date).select(*before.columns)
    return after.withColumn("manifestid", col("manifestid.manifestid"))


def _payment_adjustments(manifest_versions: DataFrame) -> DataFrame:
    """Return the change in the `paid` amount per updated manifest and run."""
    cumulative_deltas = aggregate_by(
        manifest_versions,
        ["manifestid", *_PARTITION_COLUMNS],
        gain=f"sum({_paid_amount_sql('totalcost')} - paid_before)",
    )
    previous_delta_sql = (
        "lag(gain, 1, 0) OVER (PARTITION BY manifestid, sail_month ORDER BY run_month)"
    )
    return cumulative_deltas.selectExpr(
        "'manifest' AS kind",
        *_PARTITION_COLUMNS,
        f"gain - {previous_delta_sql} AS paid",
    )


def _month_sql(date_col: str) -> str:
    return f"left(string({date_col}), 7)"


def _step_id(run: str) -> int:
    year, month = map(int, run.split("-"))
    return 100 * year + month


def _sail_month_sql(departure_col: str) -> str:
    return f"coalesce({_month_sql(departure_col)}, '{UNKNOWN}') AS sail_month"


def _with_sail_month(db: Tables, df: DataFrame) -> DataFrame:
    return with_departure_date(db, df).selectExpr(
        *df.columns, _sail_month_sql("depdate")
    )


def _paid_amount_sql(price_col: str) -> str:
    return f"if(paymentdate IS NULL, 0, coalesce({price_col}, 0))"


def _ledger_entries(tickets: DataFrame, manifests: DataFrame) -> DataFrame:
    ticket_entries = tickets.selectExpr(
        "'ticket' AS kind",
        *_PARTITION_COLUMNS,
        f"{_paid_amount_sql('ticketcost')} AS paid",
    )
    return ticket_entries.union(
        manifests.selectExpr(
            "'manifest' AS kind",
            *_PARTITION_COLUMNS,
            f"{_paid_amount_sql('totalcost')} AS paid",
        )
    )


def _monthly_totals(kind: str, price_col: str, df: DataFrame) -> DataFrame:
    return aggregate_by(
        df,
        [f"'{kind}' AS kind", "sail_month"],
        booked="count(*)",
        paid=f"sum({_paid_amount_sql(price_col)})",
    )
