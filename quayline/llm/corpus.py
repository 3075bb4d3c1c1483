"""Shared DataFrame helpers for the corpus operators. Documents have at least `doc_id` and `text` columns."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, struct, transform

from quayline.operators.scratch import materialize, scratch_scope

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous SHUFFLE_CLEANUP_CONF values, one per active write. The first is the original value.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_saved_settings_lock = Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` as a string, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def settle(rows: DataFrame, codec: str = "snappy") -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory, read them back, and clean up upstream shuffle files.

    Spark would otherwise keep those files until its next garbage collection, and each can be as large as the corpus.
    """
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, codec=codec)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. If threads overlap, the last to exit restores the original setting."""
    with _saved_settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _saved_settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())


def distil(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate tables it materialized."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, build())


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count for about `partition_bytes` of text each, with at least one partition per core."""
    total_bytes = docs.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16), 0)"
    ).first()[0]
    return max(
        math.ceil(total_bytes / partition_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by doc_id, keeping the row with the greatest text. All rows with a null doc_id are kept.

    The duplicate check reads only the ID column, so a table with unique IDs is not shuffled.
    """
    duplicate_ids = (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    row = struct("*")
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", "text", row.alias("row")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(expr("max_by(row, struct(text, to_json(row))) AS row"))
        .select("row.*")
    )
    return (
        docs.limit(0)
        .unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))
        .unionByName(deduplicated)
    )


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `annotations` (at most one row per doc_id) onto `docs`, replacing columns with the same name."""
    return docs.drop(*(name for name in annotations.columns if name != "doc_id")).join(
        annotations, "doc_id", "left"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]
