"""Apply ordered inserts, updates, key changes and deletes to port calls, cabins and decommission acts.

All three tables are normalized to a common schema. The key is an `owner` (the call number or ship id) and a `part`
(the cabin id, else 0). A row is an array of *cells* [value, since], where `since` is the change_seq from which the
referenced parent row exists, or null if it never does. These lookups are resolved up front with joins, for both
incoming and stored values, so the sequential fold only merges cells and tracks which keys are in use.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quayline.operators.folding import FoldRule
from quayline.operators.ordered import fold_in_order
from quayline.operators.relational import (
    TOMBSTONE_COLUMN,
    get_latest_records,
    join_aggregate,
    aggregate_by,
    union_all,
    upsert,
)
from quayline.operators.running import with_prefix_sum
from quayline.operators.scratch import materialize
from quayline.operators.sql_fold import SqlFoldRule, sql_let, merge_maps
from quayline.operators.tasks import runs_on_executors
from quayline.sources.rules import MASTER_KEYS
from quayline.sources.tables import Tables
from quayline.sources.views import (
    bookings,
    cabins,
    denormalized_lookups,
    normalize_lookup,
)

CALL = "portincruise"
CABIN = "cabin"
ACT = "actofdecommission"

_VALUE_COLUMNS_BY_TABLE = {
    CALL: ("cruiseid", "portid"),
    CABIN: ("typeid",),
    ACT: ("actid", "decommissiondate", "reasonid"),
}
_VALUE_COLUMNS = [
    column for columns in _VALUE_COLUMNS_BY_TABLE.values() for column in columns
]
_KEY_COLUMNS = ["owner", "part", "tablename"]
_MIN_SEQ = f"{-(2**63)}L"
_IS_SUPPORTED = f"tablename IN {tuple(_VALUE_COLUMNS_BY_TABLE)} AND op IN ('insert', 'update', 'delete')"


def evaluate_detail_changes(
    db: Tables, parent_decisions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the deduplicated changes with their `outcome` and, if ACCEPTED, their keys and resulting `cells`.

    The outcome is the first that applies of UNSUPPORTED, NOT_FOUND, NOT_NULL, CHECK, DUPLICATE_KEY, FOREIGN_KEY
    (a parent is missing, or a stored booking references the key being removed) and ACCEPTED. `parent_decisions` holds
    the evaluated changes to "cruise" and "ship", whose inserted rows can be referenced from their change_seq onward.
    """
    changes_df = materialize(db.detail_change.dropDuplicates(["change_seq"]))
    parent_keys = _get_parent_keys(db, parent_decisions)
    stored_df = _get_stored_rows(db)
    incoming_df = _pack_cells(
        _with_keys(db, changes_df.where(_IS_SUPPORTED)), parent_keys, "sent"
    )
    joined_df = _pack_cells(
        incoming_df.join(
            stored_df.selectExpr("*", "true AS found"), _KEY_COLUMNS, "left"
        ),
        parent_keys,
        "stored",
    )
    existing_keys_df = stored_df.selectExpr(
        "owner AS new_owner", "part AS new_part", "tablename", "true AS taken"
    )
    events_df = (
        join_aggregate(
            join_aggregate(joined_df, _get_booked_keys(db), _KEY_COLUMNS),
            parent_keys["shipid"],
            ["shipid"],
        )
        .join(existing_keys_df, ["new_owner", "new_part", "tablename"], "left")
        .selectExpr(
            "* EXCEPT (stored)",
            "if(found, stored, NULL) AS stored",
            f"tablename = '{CALL}' OR coalesce(shipid_since <= change_seq, false) AS ship_known",
            """if(owner IS NULL OR part IS NULL, array(xxhash64(change_seq)),
                array(xxhash64(tablename, owner, part), xxhash64(tablename, new_owner, new_part))) AS touches""",
        )
    )
    key_columns = ("owner", "part", "new_owner", "new_part")
    input_columns = (
        "change_seq",
        "tablename",
        "op",
        *key_columns,
        "sent",
        "stored",
        "taken",
        "booked",
        "ship_known",
    )
    rule = FoldRule(
        _apply_change,
        input_columns,
        "outcome string, cells array<array<bigint>>",
        sql=_build_sql_rule(),
    )
    decisions_df = fold_in_order(
        events_df, "change_seq", rule, keep=("change_seq", *key_columns)
    )
    return materialize(
        changes_df.join(decisions_df, "change_seq", "left").fillna(
            {"outcome": "UNSUPPORTED"}
        )
    )


def get_detail_outcomes(decisions_df: DataFrame) -> DataFrame:
    """Return each change's outcome and the column values of the resulting row."""
    return decisions_df.selectExpr("change_seq", "outcome", *_unpack_cells())


def apply_detail_changes(db: Tables, decisions_df: DataFrame) -> Tables:
    """Apply the accepted changes to `portincruise` and `ship`, looking up cabin types and reasons in `db.first`."""
    accepted_df = decisions_df.where("outcome = 'ACCEPTED'")
    old_keys_df = accepted_df.where("owner != new_owner OR part != new_part").select(
        *_KEY_COLUMNS, "change_seq"
    )
    writes_df = accepted_df.selectExpr(
        "new_owner AS owner", "new_part AS part", "tablename", "change_seq", "cells"
    )
    latest_df = get_latest_records(
        union_all([old_keys_df, writes_df]), _KEY_COLUMNS, "change_seq"
    )
    latest_df = materialize(
        latest_df.selectExpr(
            *_KEY_COLUMNS, f"cells IS NULL AS {TOMBSTONE_COLUMN}", *_unpack_cells()
        )
    )
    calls_df, cabins_df, acts_df = (
        latest_df.where(f"tablename = '{table}'") for table in _VALUE_COLUMNS_BY_TABLE
    )
    lookups = {
        name: normalize_lookup(denormalized)
        for name, denormalized in denormalized_lookups(db.first).items()
    }

    # The collected lists are bounded by the ship's number of cabins before and after the changes, respectively.
    stored_cabins_df = cabins(db).selectExpr(
        "shipid AS owner", "bigint(cabinid) AS part", "true AS was_stored"
    )
    cabin_updates_df = aggregate_by(
        join_aggregate(cabins_df, lookups["cabintype"], ["typeid"]).join(
            stored_cabins_df, ["owner", "part"], "left"
        ),
        ["owner AS shipid"],
        outdated="collect_list(if(was_stored, int(part), NULL))",
        fitted=f"collect_list(if({TOMBSTONE_COLUMN}, NULL, struct(int(part) AS cabinid, typeid, typename, seats, fare)))",
    )
    act_columns = (*_VALUE_COLUMNS_BY_TABLE[ACT], "reasonname")
    acts_df = join_aggregate(acts_df, lookups["decommissionreason"], ["reasonid"])
    acts_df = acts_df.selectExpr(
        "owner AS shipid", f"struct({', '.join(act_columns)}) AS act"
    )
    update_exprs = {
        name: f"if(act IS NULL, {name}, act.{name})" for name in act_columns
    }
    update_exprs[
        "cabins"
    ] = """if(fitted IS NULL, cabins,
        sort_array(filter(cabins, cabin -> NOT array_contains(outdated, cabin.cabinid)) || fitted))"""
    ships_df = db.ship.join(cabin_updates_df, "shipid", "left").join(
        acts_df, "shipid", "left"
    )
    calls_df = calls_df.selectExpr(
        "owner AS numberincruise", *_VALUE_COLUMNS_BY_TABLE[CALL], TOMBSTONE_COLUMN
    )
    return db.replace(
        portincruise=upsert(db.portincruise, calls_df, ["numberincruise"]),
        ship=ships_df.selectExpr(
            *(f"{update_exprs.get(name, name)} AS {name}" for name in db.ship.columns)
        ),
    )


def _get_parent_keys(
    db: Tables, parent_decisions: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Map each foreign key column to its valid ids, with the change_seq from which each exists as `<column>_since`."""
    parent_tables = {
        "cruiseid": db.cruise,
        "portid": db.seaport,
        "shipid": db.ship,
        "typeid": cabins(db),
        "reasonid": db.ship.dropna(subset="reasonid"),
    }
    parent_keys = {
        column: df.selectExpr(column, f"{_MIN_SEQ} AS change_seq")
        for column, df in parent_tables.items()
    }
    for table, decisions_df in parent_decisions.items():
        inserted_df = decisions_df.where(
            "outcome = 'ACCEPTED' AND op = 'insert'"
        ).select("row_id", "change_seq")
        parent_keys[MASTER_KEYS[table]] = parent_keys[MASTER_KEYS[table]].union(
            inserted_df
        )
    return {
        column: aggregate_by(df, [column], **{f"{column}_since": "min(change_seq)"})
        for column, df in parent_keys.items()
    }


def _get_stored_rows(db: Tables) -> DataFrame:
    table_specs = {
        CALL: (db.portincruise, "numberincruise", "0"),
        CABIN: (cabins(db), "shipid", "cabinid"),
        ACT: (db.ship.dropna(subset="actid"), "shipid", "0"),
    }
    return union_all(
        df.selectExpr(
            f"{owner} AS owner",
            f"bigint({part}) AS part",
            f"'{table}' AS tablename",
            *_VALUE_COLUMNS_BY_TABLE[table],
        )
        for table, (df, owner, part) in table_specs.items()
    )


def _get_booked_keys(db: Tables) -> DataFrame:
    referenced_keys_expr = f"""stack(3, fromport, 0L, '{CALL}', toport, 0L, '{CALL}',
        shipid, bigint(cabinid), if(kind = 'ticket', '{CABIN}', NULL)) AS (owner, part, tablename)"""
    return bookings(db).selectExpr(referenced_keys_expr, "true AS booked").distinct()


def _with_keys(db: Tables, changes_df: DataFrame) -> DataFrame:
    """Add each change's old and new key, and fill in default values for inserts."""
    call_numbers_df = union_all(
        [
            db.portincruise.selectExpr("numberincruise AS call"),
            bookings(db).selectExpr("greatest(fromport, toport) AS call"),
            db.detail_change.selectExpr("greatest(numberincruise, new_number) AS call"),
        ]
    )
    keyless_inserts_df = changes_df.where(
        f"tablename = '{CALL}' AND op = 'insert' AND numberincruise IS NULL"
    ).select("change_seq")
    generated_number = call_numbers_df.agg(
        expr("coalesce(max(call), 0)")
    ).scalar() + expr("earlier + 1")
    numbered_df = changes_df.join(
        with_prefix_sum(keyless_inserts_df, "1", "change_seq", "earlier"),
        "change_seq",
        "left",
    )
    defaults = {
        "numberincruise": coalesce("numberincruise", generated_number),
        "decommissiondate": expr(
            "coalesce(decommissiondate, if(op = 'insert', date(sent_at), NULL))"
        ),
    }
    return numbered_df.withColumns(defaults).selectExpr(
        "change_seq",
        "tablename",
        "op",
        "shipid",
        *_VALUE_COLUMNS,
        f"if(tablename = '{CALL}', numberincruise, shipid) AS owner",
        f"bigint(if(tablename = '{CABIN}', cabinid, 0)) AS part",
        f"if(tablename = '{CALL}' AND op = 'update', coalesce(new_number, owner), owner) AS new_owner",
        f"if(tablename = '{CABIN}' AND op = 'update', coalesce(new_cabinid, part), part) AS new_part",
    )


def _pack_cells(
    df: DataFrame, parent_keys: Mapping[str, DataFrame], output_column: str
) -> DataFrame:
    """Replace the value columns with `output_column`, an array with one cell per value column of the row's table."""
    passthrough_columns = [
        column for column in df.columns if column not in _VALUE_COLUMNS
    ]
    for column in (column for column in _VALUE_COLUMNS if column in parent_keys):
        df = join_aggregate(df, parent_keys[column], [column])

    def build_cell_expr(column: str) -> str:
        value_expr = f"unix_date({column})" if column == "decommissiondate" else column
        return f"array(bigint({value_expr}), {f'{column}_since' if column in parent_keys else _MIN_SEQ})"

    when_clauses = (
        f"WHEN '{table}' THEN array({', '.join(map(build_cell_expr, columns))})"
        for table, columns in _VALUE_COLUMNS_BY_TABLE.items()
    )
    return df.selectExpr(
        *passthrough_columns,
        f"CASE tablename {' '.join(when_clauses)} END AS {output_column}",
    )


def _unpack_cells() -> list[str]:
    casts = {"typeid": "int({})", "decommissiondate": "date_from_unix_date(int({}))"}
    return [
        f"if(tablename = '{table}', {casts.get(column, '{}').format(f'cells[{index}][0]')}, NULL) AS {column}"
        for table, columns in _VALUE_COLUMNS_BY_TABLE.items()
        for index, column in enumerate(columns)
    ]


@runs_on_executors
def _apply_change(state: dict, change: tuple) -> tuple[str, list | None]:
    old_key = (change.tablename, change.owner, change.part)
    new_key = (change.tablename, change.new_owner, change.new_part)
    old_row, new_row = (
        change.sent if change.op == "insert" else state.get(old_key, change.stored)
    ), None
    if old_row is None:
        return "NOT_FOUND", None
    if change.op != "delete":
        new_row = [
            old_cell if new_cell[0] is None else new_cell
            for new_cell, old_cell in zip(change.sent, old_row)
        ]
        if None in new_key or any(value is None for value, _ in new_row):
            return "NOT_NULL", None
        if change.tablename == CABIN and change.new_part <= 0:
            return "CHECK", None
        if (change.op == "insert" or old_key != new_key) and state.get(
            new_key, change.taken
        ):
            return "DUPLICATE_KEY", None
        if not change.ship_known or any(
            since is None or since > change.change_seq for _, since in new_row
        ):
            return "FOREIGN_KEY", None
    if change.booked and (change.op == "delete" or old_key != new_key):
        return "FOREIGN_KEY", None
    state[old_key] = None
    state[new_key] = new_row
    return "ACCEPTED", new_row


def _build_sql_rule() -> SqlFoldRule:
    """Build `_apply_change` in SQL. The state wraps each row in an array to distinguish deleted from unchanged rows."""
    updated_rows_expr = merge_maps(
        merge_maps("state.rows", "map(here, array(if(false, cells, NULL)))"),
        "map(there, array(cells))",
    )
    step_expr = sql_let(
        f"""if(outcome = 'ACCEPTED',
            struct(struct({updated_rows_expr} AS rows) AS state, struct(outcome AS outcome, cells AS cells) AS result),
            struct(state AS state, struct(outcome AS outcome, NULL AS cells) AS result))""",
        here="struct(event.tablename, event.owner, event.part)",
        there="struct(event.tablename, event.new_owner AS owner, event.new_part AS part)",
        former="if(event.op = 'insert', event.sent, coalesce(state.rows[here], array(event.stored))[0])",
        cells="if(event.op = 'delete', NULL, zip_with(event.sent, former, (one, was) -> if(one[0] IS NULL, was, one)))",
        outcome=f"""CASE
            WHEN former IS NULL THEN 'NOT_FOUND'
            WHEN event.op = 'delete' THEN if(event.booked, 'FOREIGN_KEY', 'ACCEPTED')
            WHEN there.owner IS NULL OR there.part IS NULL OR exists(cells, one -> one[0] IS NULL) THEN 'NOT_NULL'
            WHEN event.tablename = '{CABIN}' AND there.part <= 0 THEN 'CHECK'
            WHEN (event.op = 'insert' OR here != there)
                AND if(state.rows[there] IS NULL, event.taken, state.rows[there][0] IS NOT NULL) THEN 'DUPLICATE_KEY'
            WHEN NOT event.ship_known OR exists(cells, one -> one[1] IS NULL OR one[1] > event.change_seq)
                OR event.booked AND here != there THEN 'FOREIGN_KEY'
            ELSE 'ACCEPTED'
        END""",
    )
    return SqlFoldRule(
        "rows map<struct<tablename string, owner bigint, part bigint>, array<array<array<bigint>>>>",
        step_expr,
    )
