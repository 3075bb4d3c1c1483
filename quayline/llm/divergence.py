"""Auditing how far the vocabulary of each source lies from that of the other sources of its language.

1. Identical texts of a language collapse into one row, with their number of copies in each source.
2. Each is split into terms once, and its document frequencies and counts are weighted by those copies.
3. Pairs of sources are evaluated sparsely. All terms that a source lacks have the same share there, so
   only the terms that both sources use are compared one by one.

Shares are whole billionths and all arithmetic is exact, so the result does not depend on partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    differs_from_previous,
    concat_ranges,
    iter_slices,
    to_utf8_bytes,
)
from quayline.llm.corpus import distil, settle
from quayline.operators.relational import aggregate_by, union_all

SCALE = 1_000_000_000

_GROUP_KEY = ["lang", "source"]
_TERM_KEY = ["term", "lang"]
_TERM_COUNTS_SCHEMA = "term string, lang string, documents bigint, total bigint, sources array<string>, counts array<bigint>"

# Terms are added up over this much text before they leave Python.
_COUNT_SLICE_BYTES = 8 << 20


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Two rankings per lang and source: lang, source, part, item, value and rank (by falling value, then item).

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language keeps the V
    terms that `min_documents` of its documents have. In a source, or in the whole language, a kept term has
    the share 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)), where N counts all kept terms there.

    - Part 'pair' lists each other source of the language. The value adds up, over all kept terms, how much
      the two shares differ, and is 0 if the language keeps none.
    - Part 'term' lists, of the terms that the source uses, the `top_terms` whose share exceeds that in the
      language most. The value is the excess.

    A null text, lang or source is read as ''. Every row counts with its whole text, copies included, and a
    source without terms still has its pairs. No other column is read, and no rows give no result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    docs = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in (*_GROUP_KEY, "text"))
    )
    counts = distil(
        docs.sparkSession, lambda: _count_frequent_terms(docs, min_documents)
    )
    groups = settle(_compute_group_stats(docs, counts, smoothing))
    shares = counts.join(groups, _GROUP_KEY).selectExpr(
        *_GROUP_KEY,
        "term",
        "unused",
        f"{_smoothed_share('count', 'mass', smoothing)} AS share",
        f"{_smoothed_share('lang_count', 'lang_mass', smoothing)} AS lang_share",
    )
    shares = settle(shares)
    excess = shares.where("share > lang_share").selectExpr(
        *_GROUP_KEY, "term AS item", "share - lang_share AS value"
    )
    return _rank_items(_compute_source_distances(groups, shares), "pair").union(
        _rank_items(excess, "term").where(f"rank <= {top_terms}")
    )


def aggregate_duplicate_texts(docs: DataFrame) -> DataFrame:
    """One row per lang and distinct text, with its `holders`: each source and its number of `copies`.

    Copies are reduced before the shuffle, and texts are told apart by their SHA-256. No column may be null.
    """
    keyed = docs.selectExpr(*_GROUP_KEY, "text", "unhex(sha2(text, 256)) AS digest")
    key = ["digest", "lang"]
    copies = aggregate_by(keyed, [*key, "source"], copies="count(*)")
    holders = aggregate_by(copies, key, holders="collect_list(struct(source, copies))")
    return (
        aggregate_by(keyed, key, text="any_value(text)")
        .join(holders.hint("merge"), key)
        .drop("digest")
    )


def _count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Each kept term's `count` in the sources that use it, and its `lang_count` in all of them."""
    # Settling frees the shuffled texts before the terms are shuffled.
    uses = settle(
        aggregate_duplicate_texts(docs).mapInArrow(
            _count_weighted_terms, _TERM_COUNTS_SCHEMA
        ),
        codec="zstd",
    )
    # However frequent a term is, its window holds one row per batch of texts.
    by_term = "OVER (PARTITION BY term, lang)"
    totals = uses.selectExpr(
        "*",
        f"sum(documents) {by_term} AS frequency",
        f"sum(total) {by_term} AS lang_count",
    )
    kept = totals.where(f"frequency >= {min_documents}").selectExpr(
        "*", "posexplode(sources) AS (place, source)"
    )
    return aggregate_by(
        kept, [*_TERM_KEY, "lang_count", "source"], count="sum(counts[place])"
    )


def _compute_group_stats(
    docs: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Per lang and source: the kept `terms`, the divisors of its and the language's shares, and the `unused` share."""
    sizes = aggregate_by(
        union_all([docs.select(*_GROUP_KEY), counts]),
        _GROUP_KEY,
        size="coalesce(sum(count), 0)",
    )
    languages = aggregate_by(
        counts, ["lang"], terms="count(DISTINCT term)", lang_size="sum(count)"
    )
    return (
        sizes.join(languages, "lang", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"size + {smoothing} * terms AS mass",
            f"lang_size + {smoothing} * terms AS lang_mass",
        )
        .selectExpr(
            *_GROUP_KEY,
            "terms",
            "mass",
            "lang_mass",
            f"{_smoothed_share('0', 'greatest(mass, 1)', smoothing)} AS unused",
        )
    )


def _smoothed_share(count: str, mass: str, smoothing: int) -> str:
    return f"1 + CAST({count} + {smoothing} AS decimal(19,0)) * {SCALE} DIV {mass}"


def _compute_source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Per source and other source (`item`), the sum of the differences of their shares (`value`).

    It starts as if neither used any term. It is corrected for the terms of each as if the other lacked them,
    for which terms of equal share are taken together, and then once more for the terms that both use.
    """
    others = groups.selectExpr("lang", "source AS item", "unused AS item_unused")
    neither = "abs(unused - item_unused)"
    base = (
        groups.join(others, "lang")
        .where("source < item")
        .selectExpr("*", f"terms * {neither} AS value")
    )

    levels = aggregate_by(
        shares, [*_GROUP_KEY, "unused", "share"], terms="count(*)"
    ).join(others, "lang")
    one = levels.where("source != item").selectExpr(
        "*", f"terms * (abs(share - item_unused) - {neither}) AS value"
    )

    rivals = shares.selectExpr(
        *_TERM_KEY, "source AS item", "unused AS item_unused", "share AS item_share"
    )
    overlap = f"abs(share - item_share) - abs(share - item_unused) - abs(item_share - unused) + {neither} AS value"
    both = (
        shares.join(rivals.hint("merge"), _TERM_KEY)
        .where("source < item")
        .selectExpr("*", overlap)
    )

    pair = ["lang", "least(source, item) AS low", "greatest(source, item) AS high"]
    sums = aggregate_by(union_all([base, one, both]), pair, value="sum(value)")
    return sums.selectExpr(
        "lang", "stack(2, low, high, high, low) AS (source, item)", "value"
    )


def _rank_items(values: DataFrame, part: str) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return values.selectExpr(*_GROUP_KEY, f"'{part}' AS part", "item", "value", rank)


def _count_weighted_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per term and lang: its `documents`, its `total` count and its `counts` by source, counting every copy."""
    for rows in (
        rows
        for batch in batches
        for rows in iter_slices(batch, "text", size=_COUNT_SLICE_BYTES)
    ):
        terms, owners = _extract_terms(to_utf8_bytes(rows["text"], lower=True))
        numbered = terms.dictionary_encode()
        bags, occurrences = np.unique(
            owners << 32 | numbered.indices.to_numpy(), return_counts=True
        )
        bounds = np.searchsorted(bags, np.arange(len(rows) + 1) << 32)

        text = rows["holders"].value_parent_indices().to_numpy()
        sources, copies = rows["holders"].flatten().flatten()
        langs, sources = (
            rows["lang"].take(text).dictionary_encode(),
            sources.dictionary_encode(),
        )
        sizes = np.diff(bounds)[text]
        entry = concat_ranges(bounds[text], sizes)
        holder = np.repeat(np.arange(len(text)), sizes)
        keys = [
            bags[entry] & 0xFFFFFFFF,
            langs.indices.to_numpy()[holder],
            sources.indices.to_numpy()[holder],
        ]
        shape = [max(len(coded.dictionary), 1) for coded in (numbered, langs, sources)]
        cells = np.ravel_multi_index(keys, shape)
        order = np.argsort(cells)
        by_cell = _run_offsets(cells[order])
        weights = copies.to_numpy()[holder[order]]
        documents = Ragged(weights, by_cell).sums()
        counts = Ragged(weights * occurrences[entry[order]], by_cell).sums()

        cells = cells[order[by_cell[:-1]]]
        (term, lang, source), by_term = np.unravel_index(cells, shape), _run_offsets(
            cells // shape[-1]
        )
        yield pa.record_batch(
            {
                "term": numbered.dictionary.take(term[by_term[:-1]]),
                "lang": langs.dictionary.take(lang[by_term[:-1]]),
                "documents": Ragged(documents, by_term).sums(),
                "total": Ragged(counts, by_term).sums(),
                "sources": pa.ListArray.from_arrays(
                    by_term, sources.dictionary.take(source)
                ),
                "counts": pa.ListArray.from_arrays(by_term, counts),
            }
        )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(differs_from_previous(values)), len(values)).astype(
        np.int32
    )


def _extract_terms(texts: Ragged) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of some lower-cased texts, and the text that each lies in."""
    inside = (texts.values - ord("a") < 26) | (texts.values >= 0x80)
    broken = np.ones(len(inside) + 1, bool)
    broken[1:-1] = ~(inside[1:] & inside[:-1])
    broken[texts.bounds] = True
    starts = np.flatnonzero(inside & broken[:-1])
    ends = np.flatnonzero(inside & broken[1:]) + 1
    terms = (
        Ragged(texts.values[inside], sizes_to_offsets(ends - starts))
        .to_binary()
        .view(pa.string())
    )
    return terms, Ragged(starts, np.searchsorted(starts, texts.bounds)).owners
