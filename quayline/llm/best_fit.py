"""Sequence packing by bounded-space online best fit, which never splits a document that fits in one sequence.

Pieces are streamed through a fixed number of open sequences (bins), and each goes to the bin it fits most
tightly. If it fits in none, a new bin is opened and the fullest is closed to stay within the limit (Csirik and
Johnson, "Bounded space on-line bin packing: best is better than first", 2001). Each task packs its own
partition, so no shuffle is needed.
"""

import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from quayline.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    to_utf8_bytes,
)
from quayline.llm.corpus import settle, select_texts
from quayline.llm.tokens import Encoder

# Every partition ends with partly filled sequences, so small partitions are coalesced to about this many pieces.
PIECES_PER_LANE = 4096

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class OpenBins:
    """Tracks up to `limit` open bins of equal `capacity`.

    Free space is indexed by a bitmask in which bit f is set if some bin has exactly f free slots. The best
    fit for a piece is the lowest set bit at or above its length, and the fullest bin is the lowest set bit
    overall. Ties between equally full bins are broken in FIFO order.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._vacancies = capacity, limit
        self._free_spaces = 0
        self._by_free_space = defaultdict(deque)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and offset. Bins are numbered in the order they are opened."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._free_spaces))
            self._keep(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        self._free_spaces ^= (len(bins) == 1) << free_space
        self._vacancies += 1
        return bins.popleft()

    def _keep(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._vacancies -= 1


def pack_best_fit(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 4096,
    end_id: int = 1,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences using best fit.

    Returns one row per piece: doc_id, piece (0-based), start, length, ids, sequence_id and offset.

    A document is encoded as its token ids followed by `end_id`; a null or empty text is just `end_id`. Only
    documents longer than a sequence are split, into full sequences plus a remainder, and none is truncated.
    `start` is the piece's token offset within its document, and `ids` are little-endian uint32. The pieces of a
    sequence are contiguous from offset 0; `packing.assemble_sequences` concatenates them. Sequence ids are not
    consecutive.

    Every row is packed, even with a null or duplicate doc_id. Other columns are ignored.
    `tokenizer_file` is a driver-local path to a `tokenizers` JSON file.
    """
    if sequence_length < 1 or open_bins < 1:
        raise ValueError("sequence_length and open_bins must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    split_fn = partial(
        _split_into_pieces,
        docs.sparkSession.sparkContext.broadcast({"definition": definition}),
        sequence_length,
        end_id,
    )
    # Materialize the pieces so that a retried task reads them in the same order and packs them identically.
    pieces_df = settle(
        select_texts(docs).mapInArrow(split_fn, _PIECES_SCHEMA), codec="zstd"
    )
    coalesced_df = pieces_df.coalesce(max(ceil(pieces_df.count() / PIECES_PER_LANE), 1))
    pack_fn = partial(_place, sequence_length, open_bins)
    return coalesced_df.mapInArrow(
        pack_fn, f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_into_pieces(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    # Python workers reuse broadcast values across tasks, so an encoder stored here keeps its word cache.
    worker_cache = tokenizer.value
    for rows in (rows for batch in batches for rows in iter_slices(batch, "text")):
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        encoded = worker_cache["encoder"].encode(to_utf8_bytes(rows["text"]))
        documents = Ragged(
            np.insert(encoded.values, encoded.bounds[1:], end_id),
            sizes_to_offsets(encoded.sizes + 1),
        )
        piece_counts = -(-documents.sizes // capacity)
        row_idx = np.repeat(np.arange(len(rows)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ids = Ragged(
            documents.values,
            np.append(
                documents.bounds[row_idx] + piece_idx * capacity, len(documents.values)
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": ids.sizes,
                "ids": ids.to_binary(),
            }
        )


def _place(
    capacity: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, limit)
    base_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        placements = np.array(
            [bins.place(length) for length in batch["length"].to_numpy().tolist()],
            np.int64,
        )
        bin_ids, offsets = placements.reshape(-1, 2).T
        yield batch.append_column(
            "sequence_id", pa.array(base_id + bin_ids)
        ).append_column("offset", pa.array(offsets))
