"""Incrementally maintained tables that process a backlog of steps without scanning the new rows once per step.

The new rows of all steps are staged in one write under `_prepared`, partitioned by step and invisible to readers.
Applying a step moves its partition into the table, so steps are still committed atomically and one at a time.
Data staged by an interrupted job is never reused, and is left for the owner to clean up.
"""

import os
from uuid import uuid4

from pyspark.sql import SparkSession

from quayline.operators.tasks import run_in_parallel
from quayline.sinks.folder import Folder
from quayline.sinks.standing import STEP, Changes, Content, Partitions, StandingTables


class BatchedTables(StandingTables):
    """`StandingTables` that can stage several upcoming steps in a single write per table."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        super().__init__(spark, path)
        self._prepared: dict[str, tuple[Folder, Changes | Partitions]] = {}

    def prepare(self, step_sql: str, **tables: Changes | Partitions) -> None:
        """Stage the appended rows and new partitions of upcoming steps. `step_sql` computes each row's step."""
        staging_dir = self.folder / f"_prepared/{uuid4().hex}"

        def stage_table(table: str) -> tuple[Folder, Changes | Partitions]:
            target = staging_dir / table
            content = tables[table]
            partition_cols, codec = (
                (content.by, content.codec)
                if isinstance(content, Partitions)
                else ((), None)
            )
            df = content.rows.selectExpr("*", f"{step_sql} AS {STEP}").hint(
                "rebalance", STEP, *partition_cols
            )
            df.write.partitionBy(STEP, *partition_cols).parquet(
                target.path, compression=codec
            )
            return target, content

        self._prepared = run_in_parallel(self.spark, stage_table, tables)

    def apply(self, step: int, **tables: Content) -> None:
        """Commit the changes in `tables` with the data staged for `step`. Do nothing if it is already applied."""
        super().apply(step, **(dict.fromkeys(self._prepared) | tables))

    def _write(
        self, work_dir: Folder, step: int, table: str, content: Content | None
    ) -> None:
        if content is not None:
            super()._write(work_dir, step, table, content)
        if table not in self._prepared:
            return
        staging_dir, staged_content = self._prepared[table]
        step_dir = staging_dir / f"{STEP}={step}"
        target = work_dir / f"{table}.parquet"
        if isinstance(staged_content, Partitions):
            for partition in step_dir.glob(
                "/".join(f"{column}=*" for column in staged_content.by)
            ):
                (step_dir / partition).move_to(target / partition)
        elif step_dir.exists():
            step_dir.move_to(target / f"{STEP}={step}")
        else:
            # Write an empty file so that the table is readable even when it has no rows.
            super()._write(work_dir, step, table, Changes(staged_content.rows.limit(0)))
