"""Link each corpus window to the first occurrence of its signature.

Windows are numerous, small and mostly unique, so they are packed by signature bucket for the shuffle
instead of sent as individual rows. For a signature that is hot within a batch, only the earliest window
goes to the bucket. The others remain rows and get their source through a join, which Spark can split on
skew, so a passage found in a third of all documents adds only a few windows per batch to its bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quayline.llm.arrays import differs_from_previous, iter_slices, to_utf8_bytes
from quayline.llm.corpus import estimate_num_partitions, settle

WINDOW_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("stop", "<i4"),
        ("end", "<i4"),
    ]
)

# Yields about 12 MB of windows at the default density.
TEXT_BYTES_PER_BUCKET = 16 << 20

_HOT_SIGNATURE_THRESHOLD = 8
_COLUMN_TYPES = {
    name: pa.from_numpy_dtype(WINDOW_DTYPE[name]) for name in WINDOW_DTYPE.names
}
_SOURCE_TYPE = pa.struct(
    {name: _COLUMN_TYPES[name] for name in ("doc_id", "start", "end")}
)
_BUCKETED_SCHEMA = pa.schema(
    _COLUMN_TYPES
    | {"bucket": pa.int64(), "windows": pa.binary(), "leads_crowd": pa.binary()}
)
_LINKS_SCHEMA = pa.schema(
    _COLUMN_TYPES | {"source": _SOURCE_TYPE, "answers_crowd": pa.bool_()}
)

WindowGenerator = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


def link_windows(
    texts: DataFrame, windows_of: WindowGenerator, density: float = 1
) -> DataFrame:
    """Return windows with a repeated signature and their `source`: the first occurrence's doc_id, start and end.

    `windows_of` converts rows of `texts` to WINDOW_DTYPE arrays. `density` is the number of windows it
    produces relative to the default.
    """
    bucket_bytes = int(TEXT_BYTES_PER_BUCKET / density)
    bucket_fn = partial(
        _bucket_windows,
        windows_of,
        estimate_num_partitions(texts, bucket_bytes),
        bucket_bytes,
    )
    bucketed = settle(texts.mapInArrow(bucket_fn, from_arrow_schema(_BUCKETED_SCHEMA)))
    packed = bucketed.where("bucket IS NOT NULL").select(
        "bucket", "windows", "leads_crowd"
    )
    links = settle(
        packed.groupBy("bucket").applyInArrow(
            _link_bucket, from_arrow_schema(_LINKS_SCHEMA)
        )
    )
    hot_links = bucketed.select(*WINDOW_DTYPE.names).join(
        links.where("answers_crowd").select("signature", "source"), "signature"
    )
    return links.drop("answers_crowd").unionByName(hot_links)


def _bucket_windows(
    windows_of: WindowGenerator,
    buckets: int,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        rows for batch in batches for rows in iter_slices(batch, "text", size=size)
    ):
        windows = np.concatenate(
            [
                chunk_windows
                for chunk in iter_slices(rows, "text")
                for chunk_windows in windows_of(chunk)
            ]
        )
        first_indices, counts = _find_first_occurrences(windows)
        is_hot = counts >= _HOT_SIGNATURE_THRESHOLD
        should_pack = ~is_hot | (first_indices == np.arange(len(windows)))
        bucket_ids = windows["signature"] % buckets
        order = np.flatnonzero(should_pack)[np.argsort(bucket_ids[should_pack])]
        groups = np.split(
            order, np.flatnonzero(differs_from_previous(bucket_ids[order]))
        )[1:]
        packed = {
            "bucket": [bucket_ids[group[0]] for group in groups],
            "windows": [windows.take(group).tobytes() for group in groups],
            "leads_crowd": [is_hot[group].tobytes() for group in groups],
        }
        tables = [
            _BUCKETED_SCHEMA.empty_table(),
            pa.table(packed),
            pa.table(_extract_fields(windows[~should_pack], WINDOW_DTYPE.names)),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _link_bucket(bucket: pa.Table) -> pa.Table:
    windows = to_utf8_bytes(bucket["windows"]).values.view(WINDOW_DTYPE)
    is_hot = to_utf8_bytes(bucket["leads_crowd"]).values.view(bool)
    first_indices, _ = _find_first_occurrences(windows)
    is_hot_source, is_repeated = np.zeros((2, len(windows)), bool)
    is_hot_source[first_indices[is_hot]] = True
    is_repeated[
        first_indices[is_hot | (windows["doc_id"] != windows["doc_id"][first_indices])]
    ] = True
    linked_indices = np.flatnonzero(is_repeated[first_indices])
    source = pa.table(
        _extract_fields(windows.take(first_indices[linked_indices]), _SOURCE_TYPE.names)
    ).to_struct_array()
    columns = _extract_fields(windows.take(linked_indices), WINDOW_DTYPE.names) | {
        "source": source,
        "answers_crowd": is_hot_source[linked_indices],
    }
    return pa.table(columns, _LINKS_SCHEMA)


def _find_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per window, the index of its signature's first occurrence (by doc_id, start) and the occurrence count."""
    order = np.argsort(windows["signature"])
    group_starts = np.flatnonzero(differs_from_previous(windows["signature"][order]))
    group_sizes = np.diff(group_starts, append=len(order))
    is_duplicate = np.repeat(group_sizes > 1, group_sizes)
    duplicates = windows.take(order[is_duplicate])
    order[is_duplicate] = order[is_duplicate][
        np.lexsort((duplicates["start"], duplicates["doc_id"], duplicates["signature"]))
    ]
    first_indices, counts = np.empty((2, len(order)), np.int64)
    first_indices[order], counts[order] = np.repeat(
        order[group_starts], group_sizes
    ), np.repeat(group_sizes, group_sizes)
    return first_indices, counts


def _extract_fields(windows: np.ndarray, names: list[str]) -> dict[str, np.ndarray]:
    return {name: np.ascontiguousarray(windows[name]) for name in names}
