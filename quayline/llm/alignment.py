"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

A shared boundary is a byte offset at which both tokenizers, A and B, end a token. Each text is split
recursively at a shared boundary near its midpoint, found by binary search, until no interval contains one.
The remaining intervals are the *groups*: the shortest runs of A and B tokens that decode to the same bytes.
The last A token and the last B token of a group form a *link*.

Texts and tokens are never shuffled. The recursion is breadth-first and vectorized over all intervals in a batch.
"""

import os
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quayline.llm.arrays import Ragged, sizes_to_offsets, iter_slices, to_utf8_bytes
from quayline.llm.corpus import settle, select_texts
from quayline.llm.tokens import ID_TYPE, Encoder, SentencePieceEncoder
from quayline.operators.relational import aggregate_by

_ALIGNED_SCHEMA = (
    "doc_id bigint, a_ids binary, a_closes binary, b_ids binary, b_closes binary"
)
_GROUPS_SCHEMA = "doc_id bigint, group bigint, a_ids array<int>, b_ids array<int>"
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SUMMARY_SCHEMA = (
    f"doc_id bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint, groups_sha256 string"
)

# Pre-aggregate links over this many bytes of ids at a time so that each task emits few partial counts.
_COUNT_SLICE_BYTES = 16 << 20


class _Tokenization(NamedTuple):
    """One tokenizer's `ids` per text, with a `closes` mask that marks the last token of each group."""

    ids: Ragged
    closes: np.ndarray

    @property
    def groups(self) -> Ragged:
        """The token ids of each group."""
        return Ragged(self.ids.values, np.append(0, np.flatnonzero(self.closes) + 1))


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Tokenize each text, prefixed with a space, using both tokenizers and align the results.

    Returns doc_id, a_ids, a_closes, b_ids and b_closes. Ids are little-endian uint32, and the `*_closes`
    columns hold one byte per id, set to 1 for the last token of a group. Each file is a driver-local path to a
    byte-level `tokenizers` definition (.json) or a `sentencepiece` model. No special tokens are added, and
    special token strings in the input are treated as plain text.

    A text has no tokens if it is null or empty, or if either tokenization does not round-trip exactly. Texts
    are never truncated. Every input row produces an output row, even with a null or duplicate doc_id. Other
    columns are ignored.
    """
    files = [
        (path.endswith(".json"), Path(path).read_bytes()) for path in (a_file, b_file)
    ]
    tokenizers = docs.sparkSession.sparkContext.broadcast({"files": files})
    prefixed_df = select_texts(docs).selectExpr(
        "doc_id", "if(text = '', text, ' ' || text) AS text"
    )
    return settle(
        prefixed_df.mapInArrow(partial(_align_batches, tokenizers), _ALIGNED_SCHEMA),
        codec="zstd",
    )


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Explode `align_tokens` output to one row per group: doc_id, group (0-based), and a_ids and b_ids as arrays."""
    return aligned.mapInArrow(_list_groups, _GROUPS_SCHEMA)


def count_token_links(aligned: DataFrame) -> DataFrame:
    """Return the link `count` per (a_id, b_id) pair, with `best` marking the most frequent pairs for each b_id.

    One of two linked tokens is always a suffix of the other, so the output is bounded regardless of corpus
    size: each byte in either vocabulary contributes at most as many pairs as the other vocabulary has ids for
    the same byte string.
    """
    partial_counts = aligned.mapInArrow(
        _count_links, "a_id bigint, b_id bigint, count bigint"
    )
    counts = aggregate_by(partial_counts, ["a_id", "b_id"], count="sum(count)")
    return counts.selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS best")


def summarize_alignments(aligned: DataFrame) -> DataFrame:
    """Summarize each `align_tokens` row as doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    `n_best` is the number of links marked `best` by `count_token_links`, and `count_sum` is the sum of the
    corpus-wide counts of all the row's links. The digest covers the groups serialized as `a1,a2|b1;a3|b2,b3`.
    A row without tokens gets an empty digest and zero counts.
    """
    # Safe to collect: vocabularies of 50,000 and 32,000 tokens bound this table to under a million rows.
    link_counts = (
        count_token_links(aligned)
        .toArrow()
        .sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    )
    a_ids, b_ids, counts, is_best = (
        column.to_numpy() for column in link_counts.columns
    )
    link_lookup = aligned.sparkSession.sparkContext.broadcast(
        (_pack_pair_keys(a_ids, b_ids), counts, is_best.astype(np.int64))
    )
    return aligned.mapInArrow(partial(_summarize_batches, link_lookup), _SUMMARY_SCHEMA)


def find_shared_boundaries(
    a_sizes: Ragged, b_sizes: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the A and B tokens that end a group.

    The inputs are token sizes in bytes, which must be positive and have the same sum per text on both sides.
    """
    a_ends = np.cumsum(a_sizes.values)
    b_ends = np.cumsum(b_sizes.values)
    a_closes = np.zeros(len(a_ends), bool)
    b_closes = np.zeros(len(b_ends), bool)
    non_empty = a_sizes.sizes > 0
    a_closes[a_sizes.bounds[1:][non_empty] - 1] = b_closes[
        b_sizes.bounds[1:][non_empty] - 1
    ] = True

    # The candidate split points follow the A tokens in [low, high). An interval with no candidates is a group.
    low = a_sizes.bounds[:-1]
    high = a_sizes.bounds[1:] - 1
    while len(active := np.flatnonzero(low < high)):
        low, high = low[active], high[active]
        middle = (low + high) >> 1
        a_split, b_split = _next_common_end(a_ends, b_ends, middle, high)
        found = np.flatnonzero(a_split < high)
        a_closes[a_split[found]] = b_closes[b_split[found]] = True
        low = _interleave(low, a_split + 1)
        high = _interleave(middle, high)
    return a_closes, b_closes


def _next_common_end(
    a_ends: np.ndarray, b_ends: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple:
    """Return the indices of the first A and B tokens that share an end offset, searching A from `start`.

    The A index is at least `stop` if there is no match before it.
    """
    a_idx = start.copy()
    b_idx = np.searchsorted(b_ends, a_ends[start])
    unmatched = np.flatnonzero(a_ends[a_idx] != b_ends[b_idx])
    while len(unmatched):
        a_idx[unmatched] = next_a_idx = np.searchsorted(
            a_ends, b_ends[b_idx[unmatched]]
        )
        unmatched = unmatched[next_a_idx < stop[unmatched]]
        b_idx[unmatched] = np.searchsorted(b_ends, a_ends[a_idx[unmatched]])
        unmatched = unmatched[a_ends[a_idx[unmatched]] != b_ends[b_idx[unmatched]]]
    return a_idx, b_idx


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.stack([first, second], axis=1).ravel()


def _align_batches(
    tokenizers: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    # Python workers reuse broadcast values across tasks, so encoders stored here keep their word caches.
    worker_cache = tokenizers.value
    for rows in (rows for batch in batches for rows in iter_slices(batch, "text")):
        if "encoders" not in worker_cache:
            encoders = [
                (
                    Encoder(content.decode(), specials_as_text=True)
                    if is_json
                    else SentencePieceEncoder(content)
                )
                for is_json, content in worker_cache["files"]
            ]
            worker_cache["encoders"] = [
                (encoder, encoder.token_bytes().to_binary()) for encoder in encoders
            ]
        texts = to_utf8_bytes(rows["text"])
        a, b = (
            _tokenize_with_sizes(texts, *encoder_and_vocab)
            for encoder_and_vocab in worker_cache["encoders"]
        )
        a_ids, a_sizes, b_ids, b_sizes = (
            _clear_rows(array, ~(a.exact & b.exact)) for array in (*a[:2], *b[:2])
        )
        a_closes, b_closes = find_shared_boundaries(a_sizes, b_sizes)
        columns = {
            "a_ids": a_ids,
            "a_closes": Ragged(a_closes, a_ids.bounds),
            "b_ids": b_ids,
            "b_closes": Ragged(b_closes, b_ids.bounds),
        }
        yield pa.record_batch(
            {"doc_id": rows["doc_id"]}
            | {name: array.to_binary() for name, array in columns.items()}
        )


class _TokenizedTexts(NamedTuple):
    ids: Ragged
    sizes: Ragged
    exact: np.ndarray


def _tokenize_with_sizes(
    texts: Ragged, encoder: Encoder | SentencePieceEncoder, vocabulary: pa.BinaryArray
) -> _TokenizedTexts:
    """Return each text's token ids, their sizes in bytes, and whether they decode to exactly that text."""
    ids = encoder.encode(texts)
    tokens = to_utf8_bytes(vocabulary.take(ids.values))
    decoded = Ragged(tokens.values, tokens.bounds[ids.bounds])
    is_exact = pc.equal(decoded.to_binary(), texts.to_binary()).to_numpy(
        zero_copy_only=False
    )
    return _TokenizedTexts(ids, Ragged(tokens.sizes, ids.bounds), is_exact)


def _clear_rows(rows: Ragged, mask: np.ndarray) -> Ragged:
    return (
        Ragged(rows.values[~mask[rows.owners]], sizes_to_offsets(rows.sizes * ~mask))
        if mask.any()
        else rows
    )


def _read_tokenizations(rows: pa.RecordBatch) -> Iterator[_Tokenization]:
    for side in "ab":
        yield _Tokenization(
            Ragged.from_binary(rows[f"{side}_ids"], ID_TYPE),
            to_utf8_bytes(rows[f"{side}_closes"]).values.view(bool),
        )


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _compute_links(a: _Tokenization, b: _Tokenization) -> Ragged:
    """Return each text's links as packed (a_id, b_id) keys."""
    a_last = np.flatnonzero(a.closes)
    b_last = np.flatnonzero(b.closes)
    return Ragged(
        _pack_pair_keys(a.ids.values[a_last], b.ids.values[b_last]),
        np.searchsorted(a_last, a.ids.bounds),
    )


def _list_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in iter_slices(batch, "a_ids")):
        a, b = _read_tokenizations(rows)
        links = _compute_links(a, b)
        id_columns = {
            name: pa.ListArray.from_arrays(
                groups.bounds.astype(np.int32), groups.values.astype(np.int32)
            )
            for name, groups in (("a_ids", a.groups), ("b_ids", b.groups))
        }
        yield pa.record_batch(
            {"doc_id": rows["doc_id"].take(links.owners), "group": links.places}
            | id_columns
        )


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        rows
        for batch in batches
        for rows in iter_slices(batch, "a_ids", "b_ids", size=_COUNT_SLICE_BYTES)
    ):
        keys, counts = np.unique(
            _compute_links(*_read_tokenizations(rows)).values, return_counts=True
        )
        yield pa.record_batch(
            {"a_id": keys >> 32, "b_id": keys & 0xFFFFFFFF, "count": counts}
        )


def _summarize_batches(
    known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts, is_best = known.value
    formatter = _IdFormatter()
    for rows in (rows for batch in batches for rows in iter_slices(batch, "a_ids")):
        a, b = _read_tokenizations(rows)
        links = _compute_links(a, b)
        encoded_links = pa.array(links.values).dictionary_encode()
        pair_idx = np.searchsorted(keys, encoded_links.dictionary.to_numpy())[
            encoded_links.indices.to_numpy()
        ]
        n_best, count_sum = (
            Ragged(values[pair_idx], links.bounds).sums()
            for values in (is_best, counts)
        )
        digests = [
            sha256(text).hexdigest() if text else ""
            for text in _serialize_groups(a, b, formatter)
        ]
        columns = [
            rows["doc_id"],
            a.ids.sizes,
            b.ids.sizes,
            links.sizes,
            links.sizes,
            n_best,
            count_sum,
            digests,
        ]
        yield pa.record_batch(columns, ["doc_id", *_COUNT_COLUMNS, "groups_sha256"])


class _IdFormatter:
    """Formats ids of up to seven digits as eight-byte fields: the digits, NUL padding and a separator."""

    def __init__(self):
        self._digits = np.zeros(0, "<u8")

    def write(self, side: _Tokenization, terminator: str) -> np.ndarray:
        """Format each id followed by a comma, or by `terminator` at the end of a group."""
        if (max_id := int(side.ids.values.max(initial=0))) >= len(self._digits):
            self._digits = np.arange(1 << max_id.bit_length()).astype("S8").view("<u8")
        fields = self._digits.take(side.ids.values)
        fields.view(np.uint8)[7::8] = ord(",") + side.closes.view(np.uint8) * (
            ord(terminator) - ord(",")
        )
        return fields


def _serialize_groups(
    a: _Tokenization, b: _Tokenization, formatter: _IdFormatter
) -> Iterator[bytes]:
    a_groups, b_groups = a.groups, b.groups
    fields = np.empty(len(a.closes) + len(b.closes), "<u8")
    # Offset each id by the number of ids from the other side that precede it in the output.
    fields[
        np.arange(len(a.closes)) + b_groups.bounds[sizes_to_offsets(a.closes)[:-1]]
    ] = formatter.write(a, "|")
    fields[
        np.arange(len(b.closes)) + a_groups.bounds[sizes_to_offsets(b.closes)[:-1] + 1]
    ] = formatter.write(b, ";")
    for start, end in pairwise((a.ids.bounds + b.ids.bounds).tolist()):
        yield fields[start:end].tobytes().translate(None, b"\0")[:-1]
