"""Byte-level prediction by partial matching (PPM), with the context trie stored as a DataFrame.

A byte is encoded in the longest context in which it has been observed. Each longer context first emits an
escape, whose count is the number of distinct candidate bytes in that context (Moffat's method C), and the
bytes it rules out are excluded from shorter contexts. Below the empty context, the model falls back to a
uniform distribution over all bytes not yet excluded.

An n-gram is a byte and its context, packed into an integer with the last byte least significant. A trie key
is an n-gram with a leading 1 bit to mark its length, so `key >> 8` is the key of its context.
"""

import numpy as np
from pyspark.sql import DataFrame

from quayline.llm.arrays import Ragged, sizes_to_offsets
from quayline.llm.corpus import settle
from quayline.operators.relational import join_aggregate, aggregate_by

MAX_ORDER = 6

# These two bytes never occur in UTF-8, so they are safe to use as start and end markers.
_START, _END = 0xFF, 0xFE


def extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return one n-gram for each byte of each text and one for its end marker, with `order` bytes of context."""
    separator = np.array([_END, *[_START] * order], np.uint8)
    delimited = np.insert(
        texts.values,
        np.repeat(texts.bounds[1:], len(separator)),
        np.tile(separator, len(texts.sizes)),
    )
    padded = np.concatenate([np.full(7, _START, np.uint8), delimited])
    packed = np.ndarray(len(delimited), ">i8", padded, strides=(1,)) & (
        256 ** (order + 1) - 1
    )
    padding_idx = sizes_to_offsets(texts.sizes + len(separator))[1:, None] - np.arange(
        1, order + 1
    )
    return Ragged(
        np.delete(packed, padding_idx.ravel()), sizes_to_offsets(texts.sizes + 1)
    )


def compute_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute the base-10 `log_probability` of each distinct n-gram from its training count (gram, n).

    N-grams that occur only outside the training texts have n = 0. The trie is never collected or broadcast.
    """
    paths = counts.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).selectExpr("*", f"{_trie_key('gram', 'depth')} AS edge")
    edges = settle(aggregate_by(paths, ["edge", "depth"], n="sum(n)"))
    suffix_counts = edges.selectExpr("edge AS suffix", "n AS suffix_n")
    observed_edges = edges.where("n > 0").selectExpr(
        "*", f"{_trie_key('edge', 'depth - 1')} AS suffix"
    )
    observed_edges = observed_edges.join(suffix_counts, "suffix", "left")
    # `shadow` is the total count of a context's bytes in the next shorter context, where they are excluded.
    nodes = aggregate_by(
        observed_edges,
        ["shiftright(edge, 8) AS node"],
        total="sum(n)",
        kinds="count(*)",
        shadow="sum(suffix_n)",
    )
    edge_stats = join_aggregate(
        edges.selectExpr("edge", "n", "shiftright(edge, 8) AS node"), nodes, ["node"]
    ).fillna(0)

    # An n-gram observed at full order is encoded directly; only unseen ones back off to shorter contexts.
    backoff_paths = (
        paths.where(f"n = 0 OR depth = {order}").drop("n").join(edge_stats, "edge")
    )
    backoff_window = "OVER (PARTITION BY gram ORDER BY depth DESC)"
    backoff_steps = backoff_paths.selectExpr(
        "*",
        f"lag(n, 1, 0) {backoff_window} > 0 AS coded",
        f"kinds - lag(kinds, 1, 0) {backoff_window} AS escapes",
        f"total - lag(shadow, 1, 0) {backoff_window} AS remaining",
    )
    step_probability = (
        "if(escapes > 0, if(n > 0, n, escapes) / (remaining + escapes), 1)"
    )
    uniform_divisor = "if(depth = 0 AND n = 0, 256 - kinds, 1)"
    return aggregate_by(
        backoff_steps.where("NOT coded"),
        ["gram"],
        log_probability=f"sum(log10({step_probability} / {uniform_divisor}))",
    )


def _trie_key(gram: str, depth: str) -> str:
    """Return a SQL expression for the trie key of the last byte of `gram` with `depth` bytes of context."""
    length_marker = f"shiftleft(1L, 8 * ({depth} + 1))"
    return f"({gram} & ({length_marker} - 1)) | {length_marker}"
