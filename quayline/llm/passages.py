"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, compact windows group a text's subsequences by their min-hash.
2. Each window is linked to the earliest window with the same signature, so a passage that appears in a third
   of all documents costs only one link per copy.
3. An interval join finds the subsequences for which enough hashes point to the same earlier document,
   and these candidates are verified against the texts.
4. The earliest document with a signature is not always the one that shares the passage. So the unmatched
   windows, and all other windows with their signatures, are extracted as regions and matched exactly.
5. Compact windows are computed for the regions with many more hashes, and intersected pairwise into *bands*.
   Texts with the same band signature share much of a passage rather than one phrase, so bands distinguish the
   variants of a passage. Each remaining unmatched region is verified once against the earliest region for each
   of its signatures. The number of comparisons therefore depends on its length, not on how many texts resemble it.

Offsets are zero-based UTF-8 byte offsets, and ranges are half-open.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    substr,
    when,
    zip_with,
)

from quayline.llm.arrays import (
    Ragged,
    Words,
    differs_from_previous,
    mix64,
    concat_ranges,
    generate_seeds,
    iter_slices,
    to_utf8_bytes,
)
from quayline.llm.compact_windows import (
    build_cartesian_nodes,
    filter_candidate_rows,
    find_similar_spans,
    sliding_minima,
)
from quayline.llm.corpus import (
    join_annotations,
    bind_once,
    distil,
    deduplicate_by_id,
    settle,
    select_texts,
)
from quayline.llm.window_links import WINDOW_DTYPE, link_windows
from quayline.operators.relational import join_aggregate, aggregate_by

_RUNS_SCHEMA = "anchor bigint, doc_id bigint, covered boolean, run array<bigint>, start array<int>, end array<int>"
_PASSAGES_SCHEMA = (
    "doc_id bigint, start int, end int, source_id bigint, similarity double"
)
_REGION_KEY = ["doc_id", "start"]


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for detecting repeated passages.

    A repeat is a span of at least `min_words` words whose shingles have a Jaccard similarity of at least
    `threshold` with an earlier span. It becomes a candidate when `votes` of the `hashes` min-hashes agree.
    This happens 97% of the time for a single subsequence exactly at the default threshold, and always for
    exact repeats. If older texts mask the true source, each of the `bands` gives another chance to find it.
    A-Z are lowercased before matching.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2
    bands: int = 16

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and votes must lie between 1 and hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove repeated passages from `text`, and add the `removed_chars` and `passages` columns.

    `passages` lists the removed spans as (start, end, source_id, similarity), with overlaps merged. The copy
    with the lowest doc_id is kept, and repeats within a single document are not removed. Rows with a null text
    or doc_id pass through unchanged. Rows are deduplicated by doc_id, keeping the greatest text. Other columns
    are preserved unless their names collide with the added ones. Texts are never truncated for the search.
    """
    docs = deduplicate_by_id(docs)
    passages = col("passages")

    def strip_passages(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), passages["end"])
        ends = concat(passages["start"], array(length(text_bytes)))
        retained_parts = zip_with(
            starts,
            ends,
            lambda start, end: substr(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(retained_parts, "")

    cleaned_text = when(passages.isNull(), col("text")).otherwise(
        bind_once(col("text").cast("binary"), strip_passages)
    )
    removed_chars = (
        when(passages.isNull(), 0)
        .otherwise(length("text") - length(cleaned_text))
        .cast("bigint")
    )
    annotated_docs = join_annotations(
        docs, _merge_passages_by_document(find_repeated_passages(docs, rule))
    )
    return annotated_docs.withColumns(
        {
            "text": cleaned_text,
            "removed_chars": removed_chars,
            "passages": coalesce(passages, array()),
        }
    )


def find_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return all detected repeats as (doc_id, start, end, source_id, similarity), without merging overlaps.

    Document ids must be unique.
    """
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    return distil(docs.sparkSession, lambda: _search_passages(texts, rule))


def _search_passages(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    spark = texts.sparkSession
    links = distil(
        spark, lambda: link_windows(texts, partial(_generate_compact_windows, rule))
    )
    verified_matches = distil(
        spark,
        lambda: _verify_candidates(
            texts, settle(_find_candidate_ranges(links, rule)), rule
        ),
    )
    regions = settle(_find_unmatched_regions(texts, links, verified_matches, rule))
    matches = verified_matches.union(
        distil(spark, lambda: _find_exact_repeats(regions, verified_matches, rule))
    )
    return matches.union(_find_near_repeats(regions, matches, rule))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Compare each candidate range with its source text and return the confirmed matches."""
    # The number of candidates grows with the corpus, so they are never broadcast.
    candidate_ids = candidates.selectExpr(
        "explode(array(doc_id, source_id)) AS doc_id"
    ).distinct()
    candidate_texts = texts.join(candidate_ids.hint("merge"), "doc_id", "left_semi")
    candidate_texts = settle(
        candidate_texts.selectExpr("doc_id", "binary(text) AS content")
    )
    excerpts = candidates.join(candidate_texts, "doc_id")
    excerpts = settle(
        excerpts.selectExpr(
            "* EXCEPT (content)", "substr(content, start + 1, end - start) AS text"
        )
    )
    pairs = excerpts.join(
        candidate_texts.withColumnRenamed("doc_id", "source_id"), "source_id"
    ).selectExpr(
        "doc_id",
        "start",
        "source_id",
        "text",
        "substr(content, source_start + 1, source_end - source_start) AS source",
    )
    return pairs.mapInArrow(partial(_verify_batches, rule), _PASSAGES_SCHEMA)


def _find_unmatched_regions(
    texts: DataFrame,
    links: DataFrame,
    verified_matches: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Merge unmatched windows, and earlier windows with their signatures, into (doc_id, start, windows, text) regions."""
    repeated_windows = join_annotations(
        links.where("doc_id > source.doc_id"),
        _merge_passages_by_document(verified_matches),
    )
    unmatched_windows = repeated_windows.where(
        "passages IS NULL OR NOT exists(passages, cut -> cut.start <= start AND end <= cut.end)"
    )
    unmatched_signatures = aggregate_by(
        unmatched_windows, ["signature"], last="max(doc_id)"
    )
    candidate_windows = join_aggregate(
        links, unmatched_signatures, ["signature"], "inner"
    ).where("doc_id <= last")
    regions = aggregate_by(
        _assign_island_ids(
            candidate_windows, "PARTITION BY doc_id ORDER BY start, end", "start"
        ),
        ["doc_id", "island"],
        start="min(start)",
        end="max(end)",
        windows="count(*)",
    )
    regions = settle(regions.where(f"windows >= {rule.votes}"))
    return texts.join(regions.hint("merge"), "doc_id").selectExpr(
        *_REGION_KEY, "windows", "substr(binary(text), start + 1, end - start) AS text"
    )


def _find_exact_repeats(
    regions: DataFrame, verified_matches: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find runs of `min_words` words that occur in an earlier document and are not covered by a verified match.

    The earlier occurrence counts even if it is itself removed.
    """
    candidate_regions = join_annotations(
        regions.where(f"windows >= {rule.hashes}"),
        _merge_passages_by_document(verified_matches),
    )
    run_groups = _filter_repeated_keys(
        settle(
            candidate_regions.mapInArrow(partial(_hash_word_runs, rule), _RUNS_SCHEMA)
        ),
        "anchor",
    )
    runs = settle(
        run_groups.selectExpr(
            "doc_id", "covered", "inline(arrays_zip(run, start, end))"
        )
    )
    exact_matches = _filter_repeated_keys(runs, "run").where(
        "doc_id > source_id AND NOT covered"
    )
    return exact_matches.selectExpr(
        "doc_id", "start", "end", "source_id", "1D AS similarity"
    )


def _filter_repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows that repeat `key` and are not `covered`, along with the earlier rows for that key.

    Adds `source_id`, the lowest doc_id for the key.
    """
    doc_id_bounds = aggregate_by(
        rows,
        [key],
        source_id="min(doc_id)",
        last="max(doc_id) FILTER (WHERE NOT covered)",
    )
    return join_aggregate(
        rows, doc_id_bounds.where("last > source_id"), [key], "inner"
    ).where("doc_id <= last")


def _find_near_repeats(
    regions: DataFrame, matches: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find spans that are similar to an earlier region but not yet covered by `matches`."""
    regions = settle(
        join_annotations(regions, _merge_passages_by_document(matches)), codec="zstd"
    )

    def find_candidate_pairs() -> DataFrame:
        links = link_windows(
            regions,
            partial(_generate_band_windows, rule),
            density=rule.bands * 2 / rule.hashes,
        )
        unmatched_links = links.where("doc_id > source.doc_id AND start < stop")
        return unmatched_links.selectExpr(
            *_REGION_KEY, "source.doc_id AS source_id", "source.start AS source_start"
        ).distinct()

    sources = regions.selectExpr(
        "doc_id AS source_id", "start AS source_start", "text AS source"
    )
    pairs = (
        distil(regions.sparkSession, find_candidate_pairs)
        .join(regions, _REGION_KEY)
        .join(sources, ["source_id", "source_start"])
    )
    return pairs.mapInArrow(
        lambda rows: _verify_batches(rule, _filter_candidate_pairs(rule, rows)),
        _PASSAGES_SCHEMA,
    )


def _find_candidate_ranges(links: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Use an interval join to find the ranges where enough hashes point to the same source_id.

    The windows of one hash cover disjoint ranges of subsequence starts, so the overlap depth in a sweep
    over their endpoints equals the number of hashes that agree.
    """
    votes = links.where("doc_id > source.doc_id").selectExpr(
        "* EXCEPT (signature)", "source.doc_id AS source_id"
    )
    window_spec = "PARTITION BY doc_id, source_id ORDER BY at, step, end, source"
    events = votes.repartition("doc_id", "source_id").selectExpr(
        "*", "stack(2, start, 1, stop, -1) AS (at, step)"
    )
    depths = events.selectExpr(
        "*",
        f"sum(step) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - least(step, 0) AS depth",
    )
    candidate_events = depths.where(f"depth >= {rule.votes}")
    return aggregate_by(
        _assign_island_ids(candidate_events, window_spec, "at"),
        ["doc_id", "source_id", "island"],
        start="min(at)",
        end="max(end)",
        source_start="min(source.start)",
        source_end="max(source.end)",
    ).drop("island")


def _assign_island_ids(intervals: DataFrame, window_spec: str, start: str) -> DataFrame:
    """Add a gaps-and-islands id, `island`, that increments when an interval starts after all preceding ones end."""
    previous_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = intervals.selectExpr("*", f"{start} > {previous_max_end} AS apart")
    return with_gap_flag.selectExpr(
        "*", f"count_if(apart) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS island"
    )


def _merge_passages_by_document(passages: DataFrame) -> DataFrame:
    """Collect sorted `passages` per doc_id, merging overlaps and keeping their minimum source_id and similarity."""
    merged = aggregate_by(
        _assign_island_ids(
            passages, "PARTITION BY doc_id ORDER BY start, end", "start"
        ),
        ["doc_id", "island"],
        start="min(start)",
        end="max(end)",
        source_id="min(source_id)",
        similarity="min(similarity)",
    )
    return aggregate_by(
        merged,
        ["doc_id"],
        passages="sort_array(collect_list(struct(start, end, source_id, similarity)))",
    )


def _generate_compact_windows(
    rule: PassageMatchConfig, rows: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the compact windows for each hash function.

    The minimum-length passages that begin in a window's [start, stop) share a min-hash and extend up to `end`.
    """
    words = Words(to_utf8_bytes(rows["text"], lower=True))
    tokens = words.shingles(rule.shingle_words)
    for seed in generate_seeds(rule.hashes):
        hashes = Ragged(mix64(tokens.values ^ seed), tokens.bounds)
        row_idx, left, centre, right = build_cartesian_nodes(hashes, rule.width)
        signature = hashes.values[hashes.bounds[row_idx] + centre].view(np.int64)
        first = np.maximum(left, centre - rule.width + 1)
        last = np.minimum(centre, right - rule.width + 1)
        # A repeated token produces a chain of nodes, which can be collapsed into one window.
        is_window_start = differs_from_previous(signature) | differs_from_previous(
            row_idx
        )
        row_idx = row_idx[is_window_start]
        first = first[is_window_start]
        last = last[np.roll(is_window_start, -1)]
        offsets = (
            words.start(row_idx, first),
            words.start(row_idx, last + 1),
            words.end(row_idx, last + rule.min_words - 1),
        )
        yield np.rec.fromarrays(
            [signature[is_window_start], rows["doc_id"].to_numpy()[row_idx], *offsets],
            dtype=WINDOW_DTYPE,
        )


def _verify_batches(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        rows for batch in batches for rows in iter_slices(batch, "text", "source")
    ):
        words = Words(to_utf8_bytes(rows["text"], lower=True))
        tokens = words.shingles(rule.shingle_words)
        source_tokens = Words(to_utf8_bytes(rows["source"], lower=True)).shingles(
            rule.shingle_words
        )
        matches = [
            (row_idx, *span)
            for row_idx in range(len(rows))
            for span in find_similar_spans(
                tokens.row(row_idx),
                source_tokens.row(row_idx),
                rule.width,
                rule.threshold,
            )
        ]
        if matches:
            row_idx, first, last, similarity = map(np.array, zip(*matches))
            base_offset = rows["start"].to_numpy()[row_idx]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "start": base_offset + words.start(row_idx, first),
                    "end": base_offset
                    + words.end(row_idx, last + rule.shingle_words - 1),
                    "source_id": rows["source_id"].take(row_idx),
                    "similarity": similarity,
                }
            )


def _generate_band_windows(
    rule: PassageMatchConfig, rows: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield a record for each overlap of two hashes' compact windows, with the range of its whole region.

    An overlap already covered by `passages` needs no source lookup and has `stop` = `start`. Overlaps inside an
    exact repeat are omitted, because an earlier text has the same signature.
    """
    words = Words(to_utf8_bytes(rows["text"], lower=True))
    tokens = words.shingles(rule.shingle_words)
    counts = np.maximum(tokens.sizes - rule.width + 1, 0)
    row_idx = np.repeat(np.arange(len(rows)), counts)
    first = concat_ranges(np.zeros_like(counts), counts)
    doc_ids = rows["doc_id"].to_numpy()
    base_offsets = rows["start"].to_numpy()
    start = base_offsets[row_idx] + words.start(row_idx, first)
    end = base_offsets[row_idx] + words.end(row_idx, first + rule.min_words - 1)
    similarity = _get_enclosing_similarity(rows, row_idx, start, end)
    non_exact_idx = np.flatnonzero(similarity < 1)
    row_idx = row_idx[non_exact_idx]
    is_unmatched = similarity[non_exact_idx] == 0
    is_boundary = differs_from_previous(row_idx) | differs_from_previous(is_unmatched)
    for seed in generate_seeds(rule.hashes + rule.bands)[rule.hashes :]:
        hash_pairs = Ragged(
            mix64(tokens.values ^ seed).view(np.uint32).reshape(-1, 2), tokens.bounds
        )
        signature = (
            sliding_minima(hash_pairs, rule.width).view(np.int64).ravel()[non_exact_idx]
        )
        window_starts = np.flatnonzero(is_boundary | differs_from_previous(signature))
        window_rows = row_idx[window_starts]
        base_offset = base_offsets[window_rows]
        size = words.texts.sizes[window_rows]
        columns = [
            signature[window_starts],
            doc_ids[window_rows],
            base_offset,
            base_offset + size * is_unmatched[window_starts],
            base_offset + size,
        ]
        yield np.rec.fromarrays(columns, dtype=WINDOW_DTYPE)


def _filter_candidate_pairs(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose source could match text that is not yet covered by `passages`."""
    for rows in (
        rows for batch in batches for rows in iter_slices(batch, "text", "source")
    ):
        tokens, is_uncovered = _get_uncovered_tokens(rule, rows)
        source_tokens = Words(to_utf8_bytes(rows["source"], lower=True)).shingles(
            rule.shingle_words
        )
        yield rows.take(
            filter_candidate_rows(
                tokens, source_tokens, is_uncovered.values, rule.width, rule.threshold
            )
        )


def _get_uncovered_tokens(
    rule: PassageMatchConfig, rows: pa.RecordBatch
) -> tuple[Ragged, Ragged]:
    """Return each region's shingles, and a mask of those that contain a word outside its `passages`."""
    words = Words(to_utf8_bytes(rows["text"], lower=True))
    word_starts = Ragged(words.starts, words.bounds)
    row_idx = word_starts.owners
    word_idx = word_starts.places
    base_offset = rows["start"].to_numpy()[row_idx]
    is_covered = (
        _get_enclosing_similarity(
            rows,
            row_idx,
            base_offset + words.start(row_idx, word_idx),
            base_offset + words.end(row_idx, word_idx),
        )
        > 0
    )
    tokens = words.shingles(rule.shingle_words)
    return tokens, Ragged(
        ~sliding_minima(Ragged(is_covered, words.bounds), rule.shingle_words),
        tokens.bounds,
    )


def _get_enclosing_similarity(
    rows: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """For each range, return the similarity of the enclosing entry in its row's `passages`, or 0 if there is none."""
    # Packing the row index into the upper bits puts the passages of all rows in one sorted array.
    passages = rows["passages"].flatten()
    row_prefix = rows["passages"].value_parent_indices().to_numpy() << 32
    passage_starts, passage_ends = (
        np.append(-1, row_prefix + passages.field(name).to_numpy())
        for name in ("start", "end")
    )
    passage_idx = (
        np.searchsorted(passage_starts, (row_idx << 32) + start, side="right") - 1
    )
    return np.append(0, passages.field("similarity").to_numpy())[passage_idx] * (
        passage_ends[passage_idx] >= (row_idx << 32) + end
    )


def _hash_word_runs(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and range of every run of `min_words` words, grouped by min-hash and the `covered` flag."""
    for rows in (rows for batch in batches for rows in iter_slices(batch, "text")):
        words = Words(to_utf8_bytes(rows["text"], lower=True))
        runs = words.shingles(rule.min_words)
        row_idx, first = runs.owners, runs.places
        base_offset = rows["start"].to_numpy()[row_idx]
        start = base_offset + words.start(row_idx, first)
        end = base_offset + words.end(row_idx, first + rule.min_words - 1)

        is_covered = _get_enclosing_similarity(rows, row_idx, start, end) > 0
        anchor = sliding_minima(words.shingles(rule.shingle_words), rule.width).view(
            np.int64
        )
        is_group_start = (
            differs_from_previous(anchor)
            | differs_from_previous(row_idx)
            | differs_from_previous(is_covered)
        )
        bounds = np.append(np.flatnonzero(is_group_start), len(row_idx)).astype(
            np.int32
        )
        run_columns = {"run": runs.values.view(np.int64), "start": start, "end": end}
        list_columns = {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in run_columns.items()
        }
        key_columns = {
            "anchor": anchor[is_group_start],
            "doc_id": rows["doc_id"].take(row_idx[is_group_start]),
            "covered": is_covered[is_group_start],
        }
        yield pa.record_batch(key_columns | list_columns)
