"""Streaming jobs that keep stored tables up to date from a change feed.

Each job initializes its table from the stored rows, upserts each micro-batch's changes, and appends
rejected changes to `quarantine` and every outcome to `outcomes`, which is used to deduplicate redeliveries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamWriter

from quayline.ingest.assignments import (
    POST,
    changed_posts,
    decide_assignments,
    refused_assignments,
)
from quayline.ingest.manifest_updates import (
    apply_updates,
    judge_updates,
    refused_updates,
    tracked,
)
from quayline.ingest.master_data import (
    changed_rows,
    decide_rows,
    refused_rows,
    row_outcomes,
    rows_in_reach,
)
from quayline.operators.relational import TOMBSTONE_COLUMN, aggregate_by, union_all
from quayline.operators.running import with_prefix_sum
from quayline.operators.scratch import materialize
from quayline.sinks.standing import Changes, StandingTables
from quayline.sources.rules import MASTER_KEYS
from quayline.sources.tables import Source, Tables
from quayline.streaming.batches import commit_batches, narrowed, unseen
from quayline.streaming.replay import replay


def master_register(
    db: Tables, out: StandingTables, changes: DataFrame, table: str
) -> DataStreamWriter:
    """Validate and upsert changes to a master data table. Changes must first arrive in change_seq order.

    A stream cannot know which ids producers will supply later, so it tracks the ids it generates in
    `generated_ids`. When a producer uses one, the existing row gets a new id, recorded in `moved_ids`.
    """
    key = MASTER_KEYS[table]
    if table == "ship":
        db = db.replace(
            cargo=materialize(
                aggregate_by(db.cargo, ["typeid"], costcoef="max(costcoef)")
            )
        )

    def get_max_id(*dfs: DataFrame) -> DataFrame:
        return union_all(df.select(key) for df in dfs).selectExpr(
            f"coalesce(max({key}), 0) AS {key}"
        )

    def process_batch(batch: DataFrame) -> dict[str, Changes | DataFrame]:
        batch = unseen(batch, out, "outcomes", "change_seq")
        batch_db = db.replace(**{table: out.read(table)}, row_change=batch)
        colliding_ids = with_prefix_sum(
            out.read("generated_ids").join(batch, key, "left_semi"), "1", key, "place"
        )
        new_id = get_max_id(out.read("last_id"), batch).scalar() + col("place") + 1
        id_mapping = materialize(colliding_ids.select(key, new_id.alias("new_id")))
        relevant_df = (
            rows_in_reach(batch_db, table)
            .join(id_mapping, key, "left")
            .withColumn(key, coalesce("new_id", key))
        )
        batch_db = narrowed(batch_db, **{table: relevant_df})
        remapped_ids = id_mapping.selectExpr(f"new_id AS {key}")

        decisions = decide_rows(
            batch_db, table, get_max_id(out.read("last_id"), remapped_ids)
        )
        changed_df = materialize(changed_rows(batch_db, table, decisions))
        generated_ids = decisions.where(
            f"outcome = 'ACCEPTED' AND {key} IS NULL"
        ).selectExpr(f"row_id AS {key}")
        tombstones = id_mapping.selectExpr(key, f"true AS {TOMBSTONE_COLUMN}")
        change_dfs = [
            changed_df,
            batch_db[table].join(remapped_ids, key, "left_semi"),
            tombstones.join(changed_df, key, "left_anti"),
        ]
        return {
            table: Changes(
                union_all(change_dfs).fillna({TOMBSTONE_COLUMN: False}), [key]
            ),
            "generated_ids": Changes(
                union_all([tombstones, remapped_ids, generated_ids]).fillna(
                    {TOMBSTONE_COLUMN: False}
                ),
                [key],
            ),
            "moved_ids": Changes(id_mapping),
            "last_id": get_max_id(
                out.read("last_id"), batch, remapped_ids, generated_ids
            ),
            "quarantine": Changes(refused_rows(table, decisions)),
            "outcomes": Changes(row_outcomes(table, decisions)),
        }

    initial_state = {
        table: Changes(db[table], [key]),
        "generated_ids": Changes(db[table].select(key).limit(0), [key]),
        "last_id": get_max_id(db[table]),
    }
    return commit_batches(
        changes.where(f"tablename = '{table}'"), out, process_batch, **initial_state
    )


def crew_plan(db: Tables, out: StandingTables, changes: DataFrame) -> DataStreamWriter:
    """Upsert changes to `shipincruise` using the rules of `assign_captains`. Changes must first arrive in order."""

    def process_batch(batch: DataFrame) -> dict[str, Changes]:
        batch, assignments = unseen(batch, out, "outcomes", "change_seq"), out.read(
            "shipincruise"
        )
        relevant_df = materialize(
            union_all(
                assignments.join(batch, join_key, "left_semi")
                for join_key in (POST, "captainid")
            ).distinct()
        )
        batch_db = narrowed(
            db,
            shipincruise=relevant_df,
            cruise=db.cruise.join(
                union_all([batch, relevant_df]), "cruiseid", "left_semi"
            ),
            ship=db.ship.join(batch, "shipid", "left_semi"),
            captain=db.captain.join(batch, "captainid", "left_semi"),
        )
        decisions = decide_assignments(batch_db.replace(row_change=batch))
        return {
            "shipincruise": Changes(
                changed_posts(decisions).withColumnRenamed(
                    "change_seq", "last_change_seq"
                ),
                POST,
            ),
            "quarantine": Changes(refused_assignments(decisions)),
            "outcomes": Changes(decisions.select("change_seq", "outcome")),
        }

    initial_state = Changes(
        db.shipincruise.selectExpr("*", "bigint(NULL) AS last_change_seq"), POST
    )
    return commit_batches(
        changes.where("tablename = 'shipincruise'"),
        out,
        process_batch,
        shipincruise=initial_state,
    )


def manifest_ledger(
    db: Tables, out: StandingTables, changes: DataFrame
) -> DataStreamWriter:
    """Apply payments and price corrections to `shipmanifest`. Changes may arrive in any order."""

    def process_batch(batch: DataFrame) -> dict[str, Changes]:
        decisions = materialize(
            judge_updates(
                db.replace(row_change=unseen(batch, out, "outcomes", "change_seq"))
            )
        )
        return {
            "shipmanifest": Changes(
                apply_updates(out.read("shipmanifest"), decisions, changed_only=True),
                ["manifestid"],
            ),
            "quarantine": Changes(refused_updates(decisions)),
            "outcomes": Changes(decisions.select("change_seq", "outcome")),
        }

    initial_state = Changes(tracked(db.shipmanifest), ["manifestid"])
    return commit_batches(
        changes.where("tablename = 'shipmanifest'"),
        out,
        process_batch,
        shipmanifest=initial_state,
    )


def stream_ingest_ships(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the ship changes through `master_register` and return the same outcomes as `ingest_ships`."""
    return replay(
        spark, source, output, partial(master_register, table="ship"), ["row_change"]
    ).read("outcomes")


def stream_assign_captains(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the change feed through `crew_plan` and return each assignment with its captain and last change."""
    return replay(spark, source, output, crew_plan, ["row_change"]).read("shipincruise")


def stream_update_manifests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the change feed through `manifest_ledger` and return each manifest's values and last change."""
    manifests = replay(spark, source, output, manifest_ledger, ["row_change"]).read(
        "shipmanifest"
    )
    return manifests.select("manifestid", "totalcost", "paymentdate", "last_change_seq")
