"""Limit broadcast join sizes to protect driver memory.

Spark estimates a Parquet table's size from its compressed size after column pruning. A million keys
can then fall below the broadcast threshold even though their hash table takes about 70 MB to build.
A job that runs dozens of such joins concurrently has to hold many of these tables in memory at once.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"

BROADCAST_BYTES = 256 * 1024

# Per-session stack of the thresholds saved by active contexts. The first entry is the session's original value.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_saved_settings_lock = Lock()


@contextmanager
def limited_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast threshold at BROADCAST_BYTES, so joins shuffle larger tables.

    A lower session threshold is preserved. Contexts may overlap across threads; the last one to exit
    restores the original value.
    """
    with _saved_settings_lock:
        threshold = spark.conf.get(BROADCAST_THRESHOLD_CONF)
        spark.conf.set(
            BROADCAST_THRESHOLD_CONF, min(_parse_byte_size(threshold), BROADCAST_BYTES)
        )
        _saved_settings.setdefault(spark, []).append(threshold)
    try:
        yield
    finally:
        with _saved_settings_lock:
            spark.conf.set(BROADCAST_THRESHOLD_CONF, _saved_settings[spark].pop())


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
