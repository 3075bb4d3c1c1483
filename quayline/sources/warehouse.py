"""A partitioned and bucketed snapshot for repeated reporting, with partition pruning and shuffle-free joins by ship.

Bookings are range-partitioned by the id of their departure call. Call ids are assigned in planning order, so
a report on recent cruises reads only the last partitions. Unlike a date partition, a booking's range stays valid
when its cruise is rescheduled. Bookings, assignments and ships are also bucketed identically by shipid.

A bucketed scan reads each bucket in a single task. If bookings are skewed toward a few ships, read the same files
as plain `Tables` instead, or set `spark.sql.sources.bucketing.enabled` to false, which keeps partition pruning.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod

from quayline.operators.tasks import run_in_parallel
from quayline.sinks.output import OutputFolder
from quayline.sources.schemas import STORED_SCHEMAS
from quayline.sources.tables import BOOKING_TABLES, Tables

CALL_RANGE_COLUMN = "call_range"

_SHIP_BUCKETED_TABLES = (*BOOKING_TABLES, "ship", "shipincruise")


class Warehouse(Tables):
    """The tables most recently published to `folder` by `write_warehouse`. Usable as the source of any job."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        out = OutputFolder(spark, folder)
        num_buckets, self._cuts = out.read("layout").first()
        version_path = f"{out.folder.path}/{out.current()}"
        self._laid_out = {
            name: _load_bucketed_table(spark, version_path, name, num_buckets)
            for name in _SHIP_BUCKETED_TABLES
        }
        super().__init__(
            spark,
            version_path,
            **{name: df.drop(CALL_RANGE_COLUMN) for name, df in self._laid_out.items()},
        )

    def starting_at(self, calls: DataFrame) -> Tables:
        """Return these tables with bookings dynamically pruned to the partitions that contain one of `calls`."""
        # Safe to broadcast: there is at most one row per partition.
        ranges = broadcast(
            calls.selectExpr(
                f"{_range_index_sql('numberincruise', self._cuts)} AS {CALL_RANGE_COLUMN}"
            ).distinct()
        )
        pruned = {
            name: self._laid_out[name].join(ranges, CALL_RANGE_COLUMN, "left_semi")
            for name in BOOKING_TABLES
        }
        return self.replace(
            **{name: df.drop(CALL_RANGE_COLUMN) for name, df in pruned.items()}
        )


def write_warehouse(
    db: Tables, out: OutputFolder, num_ranges: int, num_buckets: int
) -> None:
    """Publish the stored tables, using `num_ranges` roughly equal call ranges and `num_buckets` shipid buckets."""
    if num_ranges < 1 or num_buckets < 1:
        raise ValueError("ranges and buckets must be at least 1")
    percentiles = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    quantiles = db.portincruise.selectExpr(
        f"approx_percentile(numberincruise, array({percentiles}))"
    ).first()[0]
    boundaries = sorted(set(quantiles or ()))[1:]
    version = out.new_version()
    version_path = f"{out.folder.path}/{version}"

    def write_table(name: str) -> None:
        if name not in _SHIP_BUCKETED_TABLES:
            return db[name].write.parquet(f"{version_path}/{name}.parquet")
        partition_columns = (
            {CALL_RANGE_COLUMN: expr(_range_index_sql("fromport", boundaries))}
            if name in BOOKING_TABLES
            else {}
        )
        # Rebalance to write few files per partition and bucket, while still splitting those skewed by a busy ship.
        with_bucket = db[name].withColumns(
            partition_columns | {"_bucket": pmod(F.hash("shipid"), num_buckets)}
        )
        rebalanced = with_bucket.hint("rebalance", *partition_columns, "_bucket").drop(
            "_bucket"
        )
        writer = rebalanced.write.partitionBy(list(partition_columns)).bucketBy(
            num_buckets, "shipid"
        )
        return writer.saveAsTable(
            _catalog_table_name(version_path, name),
            "parquet",
            path=f"{version_path}/{name}.parquet",
        )

    run_in_parallel(db.spark, write_table, STORED_SCHEMAS)
    layout_sql = f"SELECT {num_buckets} AS buckets, CAST(array({', '.join(map(str, boundaries))}) AS array<bigint>) AS cuts"
    db.spark.sql(layout_sql).write.parquet(f"{version_path}/layout.parquet")
    out.switch_to(version)


def _load_bucketed_table(
    spark: SparkSession, version_path: str, name: str, num_buckets: int
) -> DataFrame:
    """Load a bucketed table, registering it if needed, since Spark reads bucketing metadata only from the catalog."""
    table = _catalog_table_name(version_path, name)
    if not spark.catalog.tableExists(table):
        partition_clause = (
            f"PARTITIONED BY ({CALL_RANGE_COLUMN} int)"
            if name in BOOKING_TABLES
            else ""
        )
        location = f"{version_path}/{name}.parquet".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"""CREATE TABLE {table} ({STORED_SCHEMAS[name]}) USING parquet {partition_clause}
            CLUSTERED BY (shipid) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        if partition_clause:
            spark.catalog.recoverPartitions(table)
    return spark.table(table)


def _catalog_table_name(version_path: str, name: str) -> str:
    return f"quayline_{version_path.rpartition('-')[2]}_{name}"


def _range_index_sql(
    call_column: str, boundaries: Sequence[int], offset: int = 0
) -> str:
    """Build a binary search in SQL that counts the `boundaries` less than or equal to a call id."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _range_index_sql(call_column, boundaries[:mid], offset)
    right_sql = _range_index_sql(call_column, boundaries[mid + 1 :], offset + mid + 1)
    return f"if({call_column} < {boundaries[mid]}, {left_sql}, {right_sql})"
