"""Access to one snapshot of the carrier's data."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayline.sources.schemas import SCHEMAS

BOOKING_TABLES = ("ticket", "shipmanifest")


class SchemaMismatchError(ValueError):
    """Raised when a table is missing a declared column or stores it with a different type."""


class Tables:
    """The stored tables and feeds as DataFrames, accessed as `db.ticket` or `db["ticket"]`.

    A table is read from `<folder>/<name>.parquet` with its declared schema, unless it is overridden with a
    DataFrame. Use overrides to plug in catalog tables, other formats or a job's own output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        **overrides: DataFrame,
    ):
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self._folder = folder
        self._given = overrides
        self._opened = dict(overrides)
        self._first: Tables | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = StructType.fromDDL(SCHEMAS[name])
            # Select only the declared columns to exclude discovered partition columns.
            self._opened[name] = (
                self.spark.read.schema(schema)
                .parquet(self._path(name))
                .selectExpr(*schema.names)
            )
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy of this snapshot with the given tables overridden."""
        updated = Tables(self.spark, self._folder, **(self._given | overrides))
        updated._opened, updated._first = self._opened | overrides, self._first
        return updated

    def later(self, **overrides: DataFrame) -> "Tables":
        """Like `replace`, but for tables produced by applying changes.

        Keeps a reference to the base snapshot, so a denormalized lookup value stays available
        after the last row containing it is gone.
        """
        updated = self.replace(**overrides)
        updated._first = self.first
        return updated

    @property
    def first(self) -> "Tables":
        """The base snapshot these tables were derived from via `later`, or `self` if there is none."""
        return self._first or self

    def starting_at(self, calls: DataFrame) -> "Tables":
        """Return these tables with bookings pruned to a superset of those starting at one of `calls`."""
        # Call ids come from a single sequence in planning order, so this filters out older bookings.
        min_call_filter = col("fromport") >= calls.agg(F.min("numberincruise")).scalar()
        return self.replace(
            **{name: self[name].where(min_call_filter) for name in BOOKING_TABLES}
        )

    def verify(self, name: str) -> None:
        """Validate a table against its declared schema and raise SchemaMismatchError on a mismatch.

        Without this check, a read would return nulls or fail deep inside a task.
        """
        df = (
            self._given[name]
            if name in self._given
            else self.spark.read.parquet(self._path(name))
        )
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"table {name}: {'; '.join(mismatches)}")

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise ValueError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a job's source, either a folder path or a Tables instance, as Tables."""
    return source if isinstance(source, Tables) else Tables(spark, source)
