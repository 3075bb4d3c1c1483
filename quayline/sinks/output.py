"""Atomic, versioned publishing of full snapshots of multiple Parquet tables.

    <output>/00000002-9f1c04ab/ticket.parquet
    <output>/CURRENT                             contains "00000002-9f1c04ab"

Each version is written to its own directory before the pointer file is atomically replaced. An interrupted job
therefore publishes nothing, and earlier versions are never modified. Concurrent writers are not supported.
"""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.scratch import new_scratch_folder
from quayline.operators.tasks import run_in_parallel
from quayline.sinks.folder import Folder

POINTER_FILE = "CURRENT"


class OutputFolder:
    """The tables that a job publishes. Without a path, a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        self.spark = spark
        self.folder = (
            new_scratch_folder(spark, "output")
            if path is None
            else Folder(spark, str(path))
        )
        # Cache the written schemas to avoid a schema inference job when the tables are read back.
        self._schemas = {}

    def commit(self, **tables: DataFrame) -> None:
        """Write `tables` as a new version and make it current."""
        version = self.new_version()
        dfs_by_path = {f"{version}/{table}.parquet": df for table, df in tables.items()}
        run_in_parallel(
            self.spark,
            lambda p: dfs_by_path[p].write.parquet(f"{self.folder.path}/{p}"),
            dfs_by_path,
        )
        self._schemas = {rel_path: df.schema for rel_path, df in dfs_by_path.items()}
        self.switch_to(version)

    def new_version(self) -> str:
        """Return a unique version directory name that sorts after the current one."""
        current = self.current()
        return f"{int(current.partition('-')[0]) + 1 if current else 0:08d}-{uuid4().hex[:8]}"

    def switch_to(self, version: str) -> None:
        """Update the pointer file to `version`, which must be fully written."""
        (self.folder / POINTER_FILE).write_text(version)

    def current(self) -> str | None:
        """Return the directory name of the current version, or None if nothing has been published."""
        pointer = self.folder / POINTER_FILE
        return pointer.read_line() if pointer.exists() else None

    def has(self, table: str) -> bool:
        """Return whether the current version contains `table`."""
        current = self.current()
        return (
            current is not None
            and (self.folder / f"{current}/{table}.parquet").exists()
        )

    def read(self, table: str) -> DataFrame:
        """Read `table` from the current version."""
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table} is published in {self.folder.path}"
            )
        rel_path = f"{self.current()}/{table}.parquet"
        reader = (
            self.spark.read.schema(self._schemas[rel_path])
            if rel_path in self._schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.folder.path}/{rel_path}")
