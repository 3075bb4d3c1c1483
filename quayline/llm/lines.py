"""Deduplicate runs of lines across a corpus using winnowing.

Each window of `min_lines` lines selects its minimum line hash as a fingerprint, so two identical runs of
that length are guaranteed to share one (Schleimer, Wilkerson and Aiken, 2003). Positions that share a
fingerprint are extended in both directions. The extensions are grouped by content rather than compared
pairwise, so even a run found in a third of all documents costs only one row per occurrence. Overlapping
matches are merged into maximal runs. Only the lines outside these runs are then grouped by hash to find
duplicates shorter than a window. The implementation uses only DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    element_at,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quayline.llm.corpus import (
    join_annotations,
    bind_once,
    deduplicate_by_id,
    settle,
    select_texts,
)
from quayline.operators.relational import join_aggregate, aggregate_by, union_all

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def deduplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Keep only the first occurrence of each non-blank line, and add `removed_lines` and `runs` columns.

    A repeated run of `window_size` or more lines is removed entirely, including blank lines inside it. Shorter
    duplicates are removed line by line and are not listed in `runs`. See `remove_repeated_lines` for how lines
    are compared and how nulls and duplicate IDs are handled.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")
    docs = deduplicate_by_id(docs)
    runs = settle(find_repeated_runs(docs, window_size))
    return _remove_line_runs(docs, union_all([runs, find_duplicate_lines(docs, runs)]))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Remove duplicate runs of `min_lines` or more lines, and add `removed_lines` and `runs` columns.

    The first occurrence, by doc_id and then position, is kept, including for duplicates within one document.
    Lines are compared after trimming whitespace. Blank lines neither count toward a run nor break it, and are
    removed if they fall inside one. A document with all its lines removed is kept with blank text. `runs`
    lists the document's results from `find_repeated_runs`. Texts are searched in full, regardless of length.

    Rows with a null text or doc_id pass through unchanged. Rows that share a doc_id are deduplicated, keeping
    the greatest text. Other columns pass through unless their names conflict with the added columns.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    docs = deduplicate_by_id(docs)
    return _remove_line_runs(docs, find_repeated_runs(docs, min_lines))


def _remove_line_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove lines `first_line` through `last_line` of each run from `docs`, and list the runs that have a source_id."""
    removals = aggregate_by(
        runs,
        ["doc_id"],
        removed_lines="flatten(collect_list(sequence(first_line, last_line)))",
        runs="sort_array(collect_list(if(source_id IS NULL, NULL, struct(first_line, last_line, source_id))))",
    )
    removed_lines = col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    cleaned_text = when(removed_lines.isNull(), col("text")).otherwise(
        bind_once(split("text", "\n"), join_remaining_lines)
    )
    removed_count = coalesce(array_size(removed_lines), lit(0))
    removed_runs = coalesce("runs", array())
    return join_annotations(docs, removals).withColumns(
        {"text": cleaned_text, "removed_lines": removed_count, "runs": removed_runs}
    )


def find_repeated_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    """Find maximal repeated runs, returning doc_id, first_line, last_line (zero-based) and the lowest source_id.

    A run is a maximal sequence of overlapping windows of `min_lines` lines, each of which occurs earlier in
    the corpus. Document IDs must be unique.
    """
    positions = settle(winnow_lines(docs, min_lines))
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    candidate_windows = join_aggregate(
        positions, duplicate_fingerprints, ["fingerprint"], "left_semi"
    ).selectExpr(
        "doc_id",
        f"""inline(transform(sequence(0, size(hashes) - {min_lines}), at -> struct(
            xxhash64(fingerprint, slice(hashes, at + 1, {min_lines})) AS run,
            numbers[at] AS first_line,
            numbers[at + {min_lines - 1}] AS last_line)))""",
    )
    candidate_windows = settle(candidate_windows)
    first_occurrences = aggregate_by(
        candidate_windows,
        ["run"],
        source="min(struct(doc_id, last_line))",
        copies="count(*)",
    )
    matches = join_aggregate(
        candidate_windows, first_occurrences.where("copies > 1"), ["run"], "inner"
    )
    duplicates = matches.where(
        "doc_id > source.doc_id OR first_line > source.last_line"
    )
    doc_window = "OVER (PARTITION BY doc_id ORDER BY first_line)"
    with_gap_flags = duplicates.selectExpr(
        "*", f"first_line > lag(last_line) {doc_window} AS apart"
    )
    return aggregate_by(
        with_gap_flags.selectExpr("*", f"count_if(apart) {doc_window} AS chain"),
        ["doc_id", "chain"],
        first_line="min(first_line)",
        last_line="max(last_line)",
        source_id="min(source.doc_id)",
    ).drop("chain")


def find_duplicate_lines(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return duplicate non-blank lines outside `runs` as single-line runs. Assumes `runs` has no first occurrences."""
    lines = (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .select("doc_id", inline(_hash_non_blank_lines()))
    )
    lines_in_runs = runs.selectExpr(
        "doc_id", "explode(sequence(first_line, last_line)) AS number"
    ).hint("merge")
    lines = settle(lines.join(lines_in_runs, ["doc_id", "number"], "left_anti"))
    first_occurrences = aggregate_by(
        lines, ["hash"], source="min(struct(doc_id, number))", copies="count(*)"
    )
    duplicates = join_aggregate(
        lines, first_occurrences.where("copies > 1"), ["hash"], "inner"
    ).where("struct(doc_id, number) > source")
    return duplicates.selectExpr(
        "doc_id", "number AS first_line", "number AS last_line"
    )


def winnow_lines(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per selected line: doc_id, its `fingerprint`, and the `hashes` and `numbers` of its context.

    The context is every non-blank line that shares a window with the selected line. Ties select the earliest line.
    """

    def select_fingerprints(lines: Column) -> Column:
        def find_min_hash_position(start: Column) -> Column:
            hashes = F.slice(lines, start, window_size)["hash"]
            return (
                start
                - 1
                + bind_once(
                    hashes, lambda arr: array_position(arr, array_min(arr))
                ).cast("int")
            )

        def build_context(position: Column) -> Column:
            context_start = greatest(position - window_size + 1, lit(1))
            context = F.slice(
                lines, context_start, position + window_size - context_start
            )
            fingerprint = element_at(lines, position)["hash"].alias("fingerprint")
            return struct(
                fingerprint,
                context["hash"].alias("hashes"),
                context["number"].alias("numbers"),
            )

        positions = array_distinct(
            transform(
                sequence(lit(1), size(lines) - window_size + 1), find_min_hash_position
            )
        )
        return when(size(lines) >= window_size, transform(positions, build_context))

    return (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .select(
            "doc_id", inline(bind_once(_hash_non_blank_lines(), select_fingerprints))
        )
    )


def _hash_non_blank_lines() -> Column:
    """Return an array with the `hash` and line `number` of each non-blank line in `text`."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_WHITESPACE_CHARS))
        return when(
            trimmed != "",
            struct(xxhash64(trimmed).alias("hash"), line_number.alias("number")),
        )

    return array_compact(transform(split("text", "\n"), hash_line))
