"""Score documents with a byte-level PPM model and an add-one smoothed unigram model, both trained on the corpus.

Neither model has to fit on a single machine. Documents are hash-partitioned into blocks of bounded size, and
each block emits its distinct n-grams and words with their counts in its training texts. These partial counts
are summed to build the models, then joined to the models so that each block receives only the entries it
needs. Even the most frequent word therefore costs only one row per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit

from quayline.llm.arrays import (
    Ragged,
    Words,
    sizes_to_offsets,
    differs_from_previous,
    iter_slices,
    to_utf8_bytes,
)
from quayline.llm.corpus import estimate_num_partitions, settle
from quayline.llm.ppm import MAX_ORDER, compute_log_probabilities, extract_ngrams
from quayline.operators.relational import aggregate_by

BLOCK_BYTES = 24 << 20

_SLICE_BYTES = 1 << 20

# N-grams and words share one key space: word hashes have the sign bit set, and n-grams are never negative.
_WORD_KEY_FLAG = np.uint64(1 << 63)

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long"


def score_documents(docs: DataFrame, held_out: Column, order: int = 4) -> DataFrame:
    """Score every text, with A-Z lowercased, using models trained on the rows that are not `held_out`.

    Returns doc_id and held_out, followed by
    - for the unigram model, whose tokens are a text's words plus an end token: n_tokens, n_known (seen in
      training), train_tokens and base_score, the sum of log10((count + 1) / (train_tokens + vocabulary + 1));
    - for the PPM model with `order` bytes of context: score, the log10 probability of the text and its end
      marker, and bits_per_byte, the code length per encoded byte.

    A null text is treated as empty, and a null `held_out` as false. Every row is counted and scored, even if
    its doc_id is null or duplicated. Other columns are ignored. Words are identified by 63-bit hashes.
    Texts are never truncated for counting or scoring.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), held_out
    )
    n_blocks = estimate_num_partitions(texts, BLOCK_BYTES)

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group with one partition per block; hash partitioning would give some tasks several blocks and others none."""
        return df.repartitionById(n_blocks, "block").groupBy("block")

    blocks = group_by_block(
        texts.selectExpr("*", f"int(pmod(xxhash64(doc_id, text), {n_blocks})) AS block")
    )
    block_counts = settle(
        blocks.applyInArrow(
            lambda block: _count_keys(block, order), "block int, key bigint, n int"
        )
    )
    counts = settle(aggregate_by(block_counts, ["key"], n="sum(n)"))
    word_counts = counts.where("key < 0")
    ngram_log_probs = compute_log_probabilities(
        counts.where("key >= 0").withColumnRenamed("key", "gram"), order
    )
    model_entries = settle(
        ngram_log_probs.toDF("key", "value").union(
            word_counts.selectExpr("key", "double(n)")
        )
    )
    block_lookups = settle(
        block_counts.join(model_entries, "key").select("block", "key", "value")
    )

    train_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    scores = blocks.cogroup(group_by_block(block_lookups)).applyInArrow(
        lambda block, lookup: _score_block(block, lookup, order), _SCORES_SCHEMA
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_keys(
    block: pa.Table, order: int
) -> Iterator[tuple[pa.Table, Ragged, Ragged]]:
    """Yield each slice of a block with the n-grams and word tokens of its texts. The end token uses hash 0."""
    for rows in iter_slices(block, "text", size=_SLICE_BYTES):
        texts = to_utf8_bytes(rows["text"], lower=True)
        words = Words(texts).shingles(1)
        tokens = (np.insert(words.values, words.bounds[1:], 0) | _WORD_KEY_FLAG).view(
            np.int64
        )
        yield rows, extract_ngrams(texts, order), Ragged(
            tokens, sizes_to_offsets(words.sizes + 1)
        )


def _count_keys(block: pa.Table, order: int) -> pa.Table:
    """Return each distinct key in a block with its count in the block's training texts."""
    keys, counts = [], []
    for is_training in (True, False):
        for _, *key_arrays in _extract_keys(
            block.filter(block["held_out"].to_numpy() != is_training), order
        ):
            sorted_keys = np.sort(
                np.concatenate([key_array.values for key_array in key_arrays])
            )
            starts = np.flatnonzero(differs_from_previous(sorted_keys))
            keys.append(sorted_keys[starts])
            counts.append(
                np.diff(starts, append=len(sorted_keys)).astype(np.int32) * is_training
            )
    codes, distinct_keys = pd.factorize(np.concatenate(keys))
    totals = np.bincount(codes, np.concatenate(counts)).astype(np.int32)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(distinct_keys)),
            "key": distinct_keys,
            "n": totals,
        }
    )


def _score_block(block: pa.Table, lookup: pa.Table, order: int) -> pa.Table:
    index = pd.Index(lookup["key"].to_numpy())
    values = lookup["value"].to_numpy()
    scored_slices = []
    for rows, ngrams, tokens in _extract_keys(block, order):
        counts = values[index.get_indexer(tokens.values)]
        columns = {
            "n_tokens": tokens.sizes,
            "n_known": Ragged((counts > 0).astype(np.int64), tokens.bounds).sums(),
            "log_counts": Ragged(np.log10(counts + 1), tokens.bounds).sums(),
            "score": Ragged(
                values[index.get_indexer(ngrams.values)], ngrams.bounds
            ).sums(),
            "n_bytes": ngrams.sizes,
        }
        scored_slices.append(
            pa.table(
                {"doc_id": rows["doc_id"], "held_out": rows["held_out"], **columns}
            )
        )
    return pa.concat_tables(scored_slices)
