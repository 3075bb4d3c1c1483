"""Sessionization of each client's booking requests by inactivity gap.

Spark's session windows would drop late requests and send all of an agency's requests to one task.
Instead, requests are pre-aggregated into time slots the length of the session gap. A slot cannot span
two sessions, so regardless of a client's request volume, a batch sorts only its own slots and the
adjacent sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayline.operators.relational import TOMBSTONE_COLUMN, aggregate_by, union_all
from quayline.operators.scratch import materialize, materialize_with_metrics
from quayline.sinks.standing import Changes, StandingTables
from quayline.sources.tables import Source, Tables
from quayline.streaming.batches import commit_batches, unseen, with_added
from quayline.streaming.replay import replay

SESSION_GAP_MINUTES = 30

_SESSION_KEY = ["clientid", "started_at"]


def booking_sessions(
    db: Tables, out: StandingTables, feed: DataFrame
) -> DataStreamWriter:
    """Upsert `sessions` from requests arriving in any order. A late request can extend or merge sessions.

    Requests are appended to `requests`, which is used to recount the distinct ticket ids of changed sessions.
    """

    def process_batch(batch: DataFrame) -> dict[str, Changes]:
        new_requests = unseen(batch.distinct(), out, "requests", "request_seq")
        slots = aggregate_by(
            new_requests,
            ["clientid", f"{_time_slot_sql('sent_at')} AS slot"],
            started_at="min(sent_at)",
            ended_at="max(sent_at)",
            requests="count(*)",
        )
        intervals = [slots.selectExpr("* EXCEPT (slot)", "true AS fresh")]
        if out.has("sessions"):
            existing_sessions = _sessions_near_slots(out.read("sessions"), slots)
            intervals.append(
                existing_sessions.selectExpr("* EXCEPT (ticket_ids)", "false AS fresh")
            )
        intervals = materialize(_with_session_start(union_all(intervals)))

        upserts = aggregate_by(
            intervals,
            ["clientid", "session_start AS started_at"],
            ended_at="max(ended_at)",
            requests="sum(requests)",
            fresh="bool_or(fresh)",
        )
        upserts = _with_ticket_id_count(
            upserts.where("fresh").drop("fresh"),
            with_added(new_requests, out, "requests"),
        )
        deletes = intervals.where("NOT fresh AND started_at != session_start")
        changes = [
            upserts.selectExpr("*", f"false AS {TOMBSTONE_COLUMN}"),
            deletes.selectExpr(*_SESSION_KEY, f"true AS {TOMBSTONE_COLUMN}"),
        ]
        return {
            "sessions": Changes(union_all(changes), key=_SESSION_KEY),
            "requests": Changes(new_requests),
        }

    client_requests = feed.where("clientid IS NOT NULL").select(
        "request_seq", "clientid", "sent_at", "ticketid"
    )
    return commit_batches(client_requests, out, process_batch)


def stream_booking_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the request feed through `booking_sessions` and return all sessions, including open ones."""
    return replay(spark, source, output, booking_sessions, ["booking_request"]).read(
        "sessions"
    )


def _time_slot_sql(timestamp_column: str) -> str:
    minutes_sql = f"unix_date(date({timestamp_column})) * 1440L + hour({timestamp_column}) * 60 + minute({timestamp_column})"
    return f"floor(({minutes_sql}) / {SESSION_GAP_MINUTES})"


def _explode_time_slots(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "*",
        f"explode(sequence({_time_slot_sql('started_at')}, {_time_slot_sql('ended_at')})) AS slot",
    )


def _sessions_near_slots(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the sessions that overlap one of `slots` or an adjacent slot. No other session can change."""
    candidate_slots = slots.selectExpr(
        "clientid", "explode(sequence(slot - 1, slot + 1)) AS slot"
    )
    candidate_slots, min_epoch_day = materialize_with_metrics(
        candidate_slots, f"coalesce(floor(min(slot) * {SESSION_GAP_MINUTES} / 1440), 0)"
    )
    recent_sessions = sessions.where(
        f"ended_at >= date_from_unix_date({min_epoch_day})"
    )
    return (
        _explode_time_slots(recent_sessions)
        .join(candidate_slots, ["clientid", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def _with_session_start(intervals: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY clientid ORDER BY started_at"
    previous_end_sql = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = intervals.selectExpr(
        "*",
        f"started_at <= {previous_end_sql} + INTERVAL {SESSION_GAP_MINUTES} MINUTES AS continues",
    )
    return flagged.selectExpr(
        "* EXCEPT (continues)",
        f"max(if(continues, NULL, started_at)) OVER ({window_spec}) AS session_start",
    )


def _with_ticket_id_count(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    sessions, min_epoch_day = materialize_with_metrics(
        sessions, "coalesce(min(unix_date(date(started_at))), 0)"
    )
    session_slots = _explode_time_slots(sessions).select(*_SESSION_KEY, "slot")
    recent_requests = requests.where(
        f"ticketid IS NOT NULL AND sent_at >= date_from_unix_date({min_epoch_day})"
    )
    request_slots = recent_requests.selectExpr(
        "clientid", f"{_time_slot_sql('sent_at')} AS slot", "ticketid"
    )
    ticket_counts = aggregate_by(
        request_slots.join(session_slots, ["clientid", "slot"]),
        _SESSION_KEY,
        ticket_ids="count(DISTINCT ticketid)",
    )
    return sessions.join(ticket_counts, _SESSION_KEY, "left").fillna({"ticket_ids": 0})
