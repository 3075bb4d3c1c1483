from collections import Counter

from quayline.llm.corpus import settle
from quayline.llm.lines import deduplicate_lines
from quayline.llm.remnants import drop_duplicates_using_originals, get_original_texts
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    edge_case_rows,
    random_text,
    collect_rows,
)


def make_page(seed, edited=()):
    return "\n".join(
        random_text(f"{seed} {line}", 40) + " edited" * (line in edited)
        for line in range(10)
    )


def test_clusters_merge_across_line_deduplicated_and_original_texts(spark):
    body = random_text("body", 90)
    rows = [
        (1, make_page("article")),
        (2, make_page("article", edited=[2])),
        (3, make_page("article", edited=[4, 7])),
        (4, make_page("menu")),
        (5, make_page("footer")),
        # Documents 6 and 7 are near-duplicates only after boilerplate removal, and 7 and 8 only before it.
        (6, f"{make_page('menu')}\n{body} {random_text('more', 90)}"),
        (7, f"{make_page('footer')}\n{body}\n{random_text('more', 90)}"),
        (8, f"{make_page('footer', edited=[0])}\n{body}\n{random_text('more', 90)}"),
        (10, make_page("rejected", edited=[1])),
    ]
    originals_df = make_docs_df(spark, [*rows, (9, make_page("rejected"))])
    line_deduped_df = settle(deduplicate_lines(make_docs_df(spark, rows)))
    input_rows = collect_by_id(line_deduped_df)
    assert collect_by_id(
        drop_duplicates_using_originals(line_deduped_df, originals_df)
    ) == {doc_id: input_rows[doc_id] for doc_id in (1, 4, 5, 6, 10)}


def test_original_is_used_only_if_document_was_derived_by_removing_lines(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "b"),
            (2, "b\nrewritten"),
            (3, ""),
            (4, None),
            (5, "b"),
            (6, "b"),
            (None, "b"),
        ],
    )
    originals_df = make_docs_df(
        spark, [*((doc_id, "a\n\nb") for doc_id in (1, 1, 2, 3, 4, None)), (5, None)]
    )
    assert collect_rows(get_original_texts(docs, originals_df)) == [
        {"doc_id": 1, "text": "a\n\nb"}
    ]


def test_handles_edge_case_rows(spark):
    docs = make_docs_df(spark, edge_case_rows(), "lines", "node", "component")
    deduped_df = drop_duplicates_using_originals(docs, docs)
    assert deduped_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduped_df)
    ) == Counter(set(edge_case_rows()))
