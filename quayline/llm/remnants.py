"""Drop near-duplicate documents from a corpus after line deduplication.

Line deduplication reduces a near duplicate to just its edited lines, so it no longer resembles the document
it was copied from. Documents are therefore compared twice, using their current and their original texts, and
a match in either comparison puts them in the same group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, size, split, transform, xxhash64

from quayline.llm.corpus import (
    WORD_PATTERN,
    distil,
    deduplicate_by_id,
    settle,
    select_texts,
)
from quayline.llm.minhash import MinHasher
from quayline.llm.near_duplicates import group_near_duplicates
from quayline.operators.components import connected_components
from quayline.operators.relational import join_aggregate, aggregate_by


def drop_duplicates_using_originals(
    docs: DataFrame, originals: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Keep the row with the lowest doc_id in each group of near duplicates, matching on current or original text.

    That row is returned unchanged, and is the one in which line deduplication keeps the shared lines. Only rows
    of `docs` are linked, so an original that was filtered out never causes another document to be dropped. Texts
    are never truncated for the comparison. Rows with a null or blank text or a null doc_id are kept. Rows are
    deduplicated by doc_id, keeping the greatest text, and other columns are preserved.
    """
    spark, docs = docs.sparkSession, deduplicate_by_id(docs)

    def find_duplicate_edges(texts: DataFrame) -> DataFrame:
        return (
            group_near_duplicates(texts, hasher)
            .where("NOT kept")
            .selectExpr("component_id AS a", "doc_id AS b")
        )

    current_edges = distil(spark, lambda: find_duplicate_edges(docs))
    original_edges = distil(
        spark, lambda: find_duplicate_edges(settle(get_original_texts(docs, originals)))
    )
    components = settle(connected_components(current_edges.unionByName(original_edges)))
    min_ids = aggregate_by(components, ["component"], lowest="min(node)")
    duplicate_ids = (
        join_aggregate(components, min_ids, ["component"])
        .where("node > lowest")
        .selectExpr("node AS doc_id")
    )
    return docs.limit(0).unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return (doc_id, text) for each original that contains every line of the non-blank document with the same id.

    For `docs`, only line hashes are shuffled, and ids must be unique.
    """
    hashed_docs = (
        select_texts(docs)
        .where(col("text").rlike(WORD_PATTERN))
        .select("doc_id", _line_hashes().alias("lines"))
    )
    joined = deduplicate_by_id(select_texts(originals)).join(
        hashed_docs.hint("merge"), "doc_id"
    )
    return joined.where(size(array_except("lines", _line_hashes())) == 0).drop("lines")


def _line_hashes() -> Column:
    return transform(split("text", "\n"), lambda line: xxhash64(line))
