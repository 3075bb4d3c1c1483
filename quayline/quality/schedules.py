"""Schedule conflict checks for captains and ships. Two cruises conflict if they overlap by at least one day."""

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.payload import (
    has_field,
    get_validation_error,
    cast_field_value,
    with_parsed_payload,
)
from quayline.operators.intervals import count_overlaps, overlap_join
from quayline.sources.rules import FIELDS
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import (
    deduplicated_changes,
    captain_cruises,
    dated_assignments,
)


def captain_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair of overlapping cruises with the same captain, and the date range of the overlap."""
    assignments = captain_cruises(open_tables(spark, source))
    return (
        overlap_join(assignments, _alias_as_other_cruise(assignments), ["captainid"])
        .where("cruiseid < other_cruiseid")
        .selectExpr(
            "captainid",
            "cruiseid AS cruiseid_a",
            "other_cruiseid AS cruiseid_b",
            "greatest(depdate, other_depdate) AS overlap_from",
            "least(ardate, other_ardate) AS overlap_to",
        )
    )


def reschedule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the captains that a requested cruise date change would newly double-book, with the conflicting cruise.

    Assignment validation misses these conflicts because no assignment changes. Each change is evaluated
    independently, and changes with invalid dates are skipped.
    """
    db = open_tables(spark, source)
    date_fields = [field for field in FIELDS["cruise"] if field.type == "date"]
    date_changes = with_parsed_payload(
        deduplicated_changes(db, ["cruise"], ["update"])
    ).selectExpr(
        "change_seq",
        "cruiseid",
        *(f"{has_field(field)} AS sets_{field.name}" for field in date_fields),
        *(
            f"if({get_validation_error(field)} IS NULL, {cast_field_value(field)}, NULL) AS new_{field.name}"
            for field in date_fields
        ),
    )
    assignments = captain_cruises(db)
    rescheduled = (
        date_changes.where("coalesce(new_depdate, new_ardate) IS NOT NULL")
        .join(
            assignments.toDF("captainid", "cruiseid", "old_depdate", "old_ardate"),
            "cruiseid",
        )
        .selectExpr(
            "*",
            *(
                f"if(sets_{date_col}, new_{date_col}, old_{date_col}) AS {date_col}"
                for date_col in ("depdate", "ardate")
            ),
        )
        # A date range contained in the old one cannot introduce a new overlap.
        .where("ardate > depdate AND (depdate < old_depdate OR ardate > old_ardate)")
    )
    return (
        overlap_join(rescheduled, _alias_as_other_cruise(assignments), ["captainid"])
        .where(
            "other_cruiseid != cruiseid AND NOT (old_depdate <= other_ardate AND other_depdate <= old_ardate)"
        )
        .select("change_seq", "captainid", "other_cruiseid", "cruiseid")
    )


def ship_schedule_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ship assignment that overlaps the ship's other cruises, with the number of overlaps."""
    assignments = dated_assignments(open_tables(spark, source)).where(
        "ardate >= depdate"
    )
    return (
        count_overlaps(assignments, "shipid", "clashes")
        .where("clashes > 0")
        .select("shipid", "cruiseid", "clashes")
    )


def _alias_as_other_cruise(assignments: DataFrame) -> DataFrame:
    return assignments.toDF(
        "captainid", "other_cruiseid", "other_depdate", "other_ardate"
    )
