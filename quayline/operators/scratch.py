"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the
optimizer accurate size statistics and allows column pruning in later steps.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from quayline.sinks.folder import Folder

# Compression codec for tables that are about as large as a job's input.
COMPACT_CODEC = "zstd"

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """An unused folder under `spark.checkpoint.dir`, which only a local session may leave unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"quayline-{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `spark` session if one is given.

    The files are kept until the application or the enclosing `scratch_scope` exits. They are
    compressed with `codec`, which defaults to the session's setting.
    """
    spark = spark or rows.sparkSession
    scope_folder = _scratch_scope.get()
    folder = (
        scope_folder / uuid4().hex
        if scope_folder
        else new_scratch_folder(spark, "scratch")
    )
    # Plain encoding is much faster to write and keeps the file size close to the actual broadcast size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        folder.path, compression=codec
    )
    if not scope_folder:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame,
    *metric_exprs: str,
    spark: SparkSession | None = None,
    codec: str | None = None,
) -> tuple:
    """Materialize `rows` and return the DataFrame followed by the SQL aggregates observed in the same pass."""
    observation = Observation()
    metrics = [expr(f"{sql} AS measure_{i}") for i, sql in enumerate(metric_exprs)]
    materialized_df = materialize(rows.observe(observation, *metrics), spark, codec)
    return materialized_df, *(
        observation.get[f"measure_{i}"] for i in range(len(metric_exprs))
    )


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the DataFrame and the number of rows matching `condition`."""
    return materialize_with_metrics(rows, f"count_if({condition})")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so a long-running stream does not fill the disk."""
    folder = new_scratch_folder(spark, "scratch")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)
