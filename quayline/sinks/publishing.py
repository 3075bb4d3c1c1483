"""Idempotent publishing of a run's tables. Any reader can locate them through the pointer file:

current = spark.read.text(f"{output}/CURRENT").first()[0]
tickets = spark.read.parquet(f"{output}/{current}/ticket.parquet")
"""

import os

from pyspark.sql import DataFrame, SparkSession

from quayline.sinks.output import OutputFolder


def publish(
    spark: SparkSession, output: str | os.PathLike | None, **tables: DataFrame
) -> OutputFolder:
    """Publish `tables` as the current version of `output`, skipping the write if they are all unchanged."""
    output_folder = OutputFolder(spark, output)
    if not all(
        _is_up_to_date(output_folder, table, df) for table, df in tables.items()
    ):
        output_folder.commit(**tables)
    return output_folder


def _is_up_to_date(output_folder: OutputFolder, table: str, df: DataFrame) -> bool:
    return output_folder.has(table) and _fingerprint(
        output_folder.read(table)
    ) == _fingerprint(df)


def _fingerprint(df: DataFrame) -> tuple:
    """Return the schema and an order-independent content hash, which reflect changed input, options or code."""
    return (
        df.dtypes,
        df.selectExpr(
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28,0)))"
        ).first(),
    )
