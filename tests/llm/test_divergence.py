import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, sort_array

from quayline.llm import divergence, jobs
from quayline.llm.corpus import read_table
from quayline.llm.divergence import audit_sources, aggregate_duplicate_texts
from tests.compare import assert_same_rows
from tests.llm.corpora import lower, edge_case_rows

TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string"


def reference_audit(rows, min_documents=30, top_terms=50):
    """Tokenize every row, duplicates included, and compare each pair of sources over the full vocabulary."""
    corpus = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        corpus[lang or ""][source or ""].append(TERM_PATTERN.findall(lower(text)))

    def smoothed_shares(texts, vocab):
        counts = Counter(term for terms in texts for term in terms if term in vocab)
        total = counts.total() + 5 * len(vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    def rank_by_value(values):
        return enumerate(
            sorted(values.items(), key=lambda entry: (-entry[1], entry[0].encode())),
            start=1,
        )

    for lang, sources in corpus.items():
        texts = [terms for source_texts in sources.values() for terms in source_texts]
        doc_frequencies = Counter(term for terms in texts for term in set(terms))
        vocab = {
            term
            for term, doc_count in doc_frequencies.items()
            if doc_count >= min_documents
        }
        overall, by_source = smoothed_shares(texts, vocab), {
            source: smoothed_shares(source_texts, vocab)
            for source, source_texts in sources.items()
        }
        for source, p in by_source.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, q in by_source.items()
                if other != source
            }
            excess = {
                t: p[t] - overall[t]
                for terms in sources[source]
                for t in terms
                if t in p and p[t] > overall[t]
            }
            yield from (
                (lang, source, "pair", *entry, rank)
                for rank, entry in rank_by_value(distances)
            )
            yield from (
                (lang, source, "term", *entry, rank)
                for rank, entry in rank_by_value(excess)
                if rank <= top_terms
            )


def test_audit_matches_hand_computed_example(spark):
    docs = spark.createDataFrame(
        [("en", "x", "a A-a rare"), ("en", "y", "b,b"), ("en", "y", "b a")], SCHEMA
    )
    # Smoothed shares of (a, b): (8/13, 5/13) for x, (6/14, 8/14) for y and (9/17, 8/17) for the language.
    distance = (615384615 - 428571428) + (571428571 - 384615384)
    expected = [
        ("en", "x", "pair", "y", distance, 1),
        ("en", "y", "pair", "x", distance, 1),
        ("en", "x", "term", "a", 615384615 - 529411764, 1),
        ("en", "y", "term", "b", 571428571 - 470588235, 1),
    ]
    assert_same_rows(audit_sources(docs, min_documents=2), expected)


def test_aggregates_duplicate_texts_per_language(spark):
    rows = [("en", "x", "a")] * 500 + [
        ("en", "y", "a"),
        ("de", "x", "a"),
        ("en", "x", "A"),
    ]
    aggregated_df = aggregate_duplicate_texts(
        spark.createDataFrame(rows, SCHEMA)
    ).select("lang", "text", sort_array("holders"))
    assert_same_rows(
        aggregated_df,
        [
            ("en", "a", [("x", 500), ("y", 1)]),
            ("de", "a", [("x", 1)]),
            ("en", "A", [("x", 1)]),
        ],
    )


def test_audit_matches_reference_with_many_duplicates(spark):
    rng = random.Random(3)
    words = [
        prefix + suffix
        for prefix in "abcZÉé😀￮"
        for suffix in ["", "x", "Y", "_", "1", "'s"]
    ]
    texts = [
        " ".join(rng.choices(words, range(len(words)), k=rng.randint(0, 6)))
        for _ in range(60)
    ]
    sources = ["big"] * 9 + ["b", "B", "é", "", None]
    rows = [
        (rng.choice(["en", "en", "fr", None]), rng.choice(sources), rng.choice(texts))
        for _ in range(400)
    ]
    result = audit_sources(
        spark.createDataFrame(rows, SCHEMA), min_documents=6, top_terms=7
    )
    assert_same_rows(result, reference_audit(rows, min_documents=6, top_terms=7))


def test_job_matches_reference(spark, larger_sample):
    rows = (
        read_table(spark, larger_sample, "documents")
        .select("lang", "source", "text")
        .collect()
    )
    assert_same_rows(
        jobs.source_divergence(spark, larger_sample), reference_audit(rows)
    )


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    count, total = 10**15 + 1, 3 * 10**15 + 7
    assert (
        spark.sql(f"SELECT {divergence._smoothed_share(count, total, 5)}").first()[0]
        == 1 + 10**9 * (count + 5) // total
    )


def test_handles_edge_case_rows(spark):
    rows = [
        ("en", f"source {i % 3}", text) for i, (_, text) in enumerate(edge_case_rows())
    ]
    rows += [
        ("en", "mute", "123"),
        ("none kept", "x", "once"),
        ("none kept", "y", None),
        (None, None, "alone"),
    ]
    conflicting_columns = dict.fromkeys(
        ["count", "term", "digest", "rank"], lit("extra")
    )
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    assert_same_rows(
        audit_sources(docs, min_documents=2), reference_audit(rows, min_documents=2)
    )
    assert audit_sources(docs.limit(0)).count() == 0
