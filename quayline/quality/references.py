"""Referential integrity checks: dangling foreign keys, and parent rows that are still referenced."""

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.scratch import materialize
from quayline.sources.rules import (
    DECLARED_FOREIGN_KEYS,
    PARENT_KEYS,
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    key_string_sql,
)
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import cabins, normalized_relations

# Word index and bit mask of an id in a bitmap.
_BITMAP_POSITION_EXPRS = (
    "shiftright(id, 6) AS word",
    "shiftleft(1L, int(id & 63)) AS bit",
)

_ROW_KEY_SQL = "concat_ws(':', first, second) AS row_key"


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stored row, foreign key column and missing parent id. Null foreign keys are valid.

    The first scan subtracts bitmaps of the parent ids from bitmaps of the referenced ids, so only bitmaps are
    shuffled. The second scan selects the few rows that reference a missing id. Bitmaps are 64-bit words,
    which keeps the aggregation in whole-stage codegen and is cheap for sparse ids.
    """
    db = open_tables(spark, source)
    targets = [
        *dict.fromkeys((fk.parent, fk.parent_column) for fk in FOREIGN_KEYS),
        ("cargo", "cargoid"),
    ]
    cargo_target = len(targets) - 1
    cabin_target = len(targets)

    def explode_foreign_keys(table: str) -> DataFrame:
        table_fks = [fk for fk in FOREIGN_KEYS if fk.table == table]
        target_by_column = {
            fk.column: targets.index((fk.parent, fk.parent_column)) for fk in table_fks
        }
        target_by_column |= {"cabinid": cabin_target} if table == "ticket" else {}
        ids_sql = f"array({', '.join(target_by_column)})"
        if table == "shipmanifest":
            target_by_column = target_by_column | {"cargoid": cargo_target}
            ids_sql = f"{ids_sql} || array_distinct(cargolines.cargoid)"
        first_key, second_key, *_ = (*PRIMARY_KEYS[table], "bigint(NULL)")
        return (
            db[table]
            .selectExpr("*", f"posexplode({ids_sql}) AS (place, id)")
            .selectExpr(
                "id",
                f"array({', '.join(map(str, target_by_column.values()))})[least(place, {len(target_by_column) - 1})] AS target",
                (
                    f"if(target = {cabin_target}, shipid, 0) AS aboard"
                    if table == "ticket"
                    else "0L AS aboard"
                ),
                f"'{table}' AS tablename",
                f"array({', '.join(map(repr, target_by_column))})[least(place, {len(target_by_column) - 1})] AS column_name",
                f"{first_key} AS first",
                f"{second_key} AS second",
            )
        )

    parent_dfs = [
        db[table].selectExpr(column, str(target), "0L")
        for target, (table, column) in enumerate(targets)
    ]
    parent_dfs.append(
        cabins(db).selectExpr("bigint(cabinid)", str(cabin_target), "shipid")
    )
    parent_ids = union_all(
        df.toDF("id", "target", "aboard") for df in parent_dfs
    ).selectExpr("*", *_BITMAP_POSITION_EXPRS)
    referenced_ids = union_all(
        map(explode_foreign_keys, dict.fromkeys(fk.table for fk in FOREIGN_KEYS))
    ).selectExpr("*", *_BITMAP_POSITION_EXPRS)

    bitmap_key = ["word", "target", "aboard"]
    all_bits = referenced_ids.selectExpr(
        *bitmap_key, "bit AS named", "0L AS stored"
    ).union(parent_ids.selectExpr(*bitmap_key, "0L", "bit"))
    missing_bitmaps = aggregate_by(
        all_bits, bitmap_key, missing="bit_or(named) & ~bit_or(stored)"
    ).where("missing != 0")
    orphans = referenced_ids.join(materialize(missing_bitmaps), bitmap_key).where(
        "bit & missing != 0"
    )
    return orphans.selectExpr(
        "tablename", "column_name", _ROW_KEY_SQL, "id AS missing_id"
    )


def guard_parent_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report for each parent row whether it is `safe` to delete it or update its key.

    Covers all 22 foreign keys between the 17 declared relations. `children` counts the rows that reference the
    key directly, once each even if they reference it twice, and `blocked_by` lists their relations. Counts are
    partially aggregated before the shuffle, so a hot key with a third of all rows causes no skew.
    """
    relations = normalized_relations(open_tables(spark, source))
    parent_tables = list(PARENT_KEYS)
    child_tables = sorted(DECLARED_FOREIGN_KEYS)

    def parent_key_sql(parent: str, columns: tuple[str, ...]) -> str:
        first_key, second_key, *_ = (*columns, "NULL")
        return (
            f"{parent_tables.index(parent)}, bigint({first_key}), bigint({second_key})"
        )

    def unpivot_foreign_keys(child: str) -> DataFrame:
        key_exprs, previous_fk = [], {}
        for parent, *columns in DECLARED_FOREIGN_KEYS[child]:
            key_exprs.append(
                parent_key_sql(
                    parent,
                    (
                        [f"nullif({columns[0]}, {previous_fk[parent]})"]
                        if parent in previous_fk
                        else columns
                    ),
                )
            )
            previous_fk[parent] = columns[0]
        stack_sql = f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (parent, first, second)"
        return relations[child].selectExpr(
            stack_sql, f"{1 << child_tables.index(child)} AS child"
        )

    parent_dfs = (
        relations[parent].selectExpr(
            f"stack(1, {parent_key_sql(parent, key)}) AS (parent, first, second)"
        )
        for parent, key in PARENT_KEYS.items()
    )
    reference_counts = aggregate_by(
        union_all([*parent_dfs, *map(unpivot_foreign_keys, child_tables)]),
        ["parent", "first", "second"],
        children="count(child)",
        blockers="bit_or(child)",
        stored="bool_or(child IS NULL)",
    )
    blocker_names_sql = ", ".join(
        f"if(blockers & {1 << bit_index} != 0, '{child}', NULL)"
        for bit_index, child in enumerate(child_tables)
    )
    return reference_counts.where("stored").selectExpr(
        f"array({', '.join(map(repr, parent_tables))})[parent] AS relation",
        _ROW_KEY_SQL,
        "children",
        f"concat_ws(',', {blocker_names_sql}) AS blocked_by",
        "children = 0 AS safe",
    )
