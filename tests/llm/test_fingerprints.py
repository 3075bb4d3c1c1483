import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quayline.llm import iblt
from quayline.llm.arrays import Ragged, sizes_to_offsets
from quayline.llm.fingerprints import (
    compare_versions,
    compute_fingerprint,
    paragraph_digests,
    subtract_fingerprints,
)
from tests.llm.corpora import make_docs_df, edge_case_rows, random_text, collect_rows

KEYS = st.sets(st.integers(0, 80) | st.integers(0, 2**64 - 1), max_size=60)


@given(st.lists(st.tuples(KEYS, KEYS), max_size=5))
def test_reconcile_sets_returns_exact_differences(pairs):
    def to_ragged(side):
        sets = [pair[side] for pair in pairs]
        return Ragged(
            np.array([key for keys in sets for key in keys], np.uint64),
            sizes_to_offsets([*map(len, sets)]),
        )

    (removed, added, _), _ = iblt.reconcile_sets(to_ragged(0), to_ragged(1), cells=3)
    for i, (old, new) in enumerate(pairs):
        assert (removed.row(i).tolist(), added.row(i).tolist()) == (
            sorted(old - new),
            sorted(new - old),
        )


def compare_version_pairs(spark, pairs):
    old, new = col("text"), col("compared")
    columns = {
        "subtracted": subtract_fingerprints(
            compute_fingerprint(old), compute_fingerprint(new)
        ),
        "old": paragraph_digests(old),
        "new": paragraph_digests(new),
    }
    docs = spark.createDataFrame(pairs, "text string, compared string").withColumns(
        columns
    )
    return collect_rows(
        compare_versions(docs, ["compared"]).withColumn(
            "compared", new.dropFields("fingerprint")
        )
    )


def test_small_edits_decode_from_stored_fingerprints_and_large_edits_retry(spark):
    lines = [f"paragraph {i}" for i in range(1000)]
    small, large = compare_version_pairs(
        spark,
        [
            ("\n".join(lines), "\n".join([*lines[num_removed:], "new"]))
            for num_removed in (2, 500)
        ],
    )
    for row in (small, large):
        assert set(row["compared"]["removed"]) == set(row["old"]) - set(row["new"])
        assert set(row["compared"]["added"]) == set(row["new"]) - set(row["old"])
    assert (small["compared"].pop("cells"), large["compared"].pop("cells")) == (12, 768)
    assert [row["subtracted"] for row in (small, large)] == [
        small["compared"],
        large["compared"],
    ]
    assert small["compared"]["likeness"] == pytest.approx(998 / 1001)


def test_paragraph_splitting_and_normalization(spark):
    expected = {
        ("a b\nc", " c\r\n\na b\nc"): 1,
        **{
            (f"{'x' * length}. Two.", f"{'x' * length}. Six."): 1 / 5
            for length in (3, 250, 251, 5000)
        },
        (None, " "): 1,
        ("", "a"): 0,
    }
    assert [
        row["compared"]["likeness"]
        for row in compare_version_pairs(spark, list(expected))
    ] == pytest.approx(list(expected.values()))


def test_fingerprint_similarity_matches_brute_force_jaccard(spark):
    rng = random.Random(4)

    def split_segments(text):
        lines = [line.strip() for line in text.split("\n")]
        return {
            segment
            for line in lines
            for segment in [line, *re.split(r"(?<=[.!?]) +", line)]
            if segment
        }

    def random_document():
        separators = rng.choices([". ", "? ", " ", "\n"], k=rng.randrange(99))
        return "".join(
            random_text(rng.randrange(60), 3) + separator for separator in separators
        )

    pairs = [(random_document(), random_document()) for _ in range(150)]
    expected = [
        len(split_segments(a) & split_segments(b))
        / len(split_segments(a) | split_segments(b))
        for a, b in pairs
    ]
    result = compare_version_pairs(spark, pairs)
    assert [row["subtracted"]["likeness"] for row in result] == pytest.approx(expected)
    assert [row["compared"]["likeness"] for row in result] == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    fingerprint = compute_fingerprint(col("text"))
    columns = {
        "same": col("text"),
        "alone": fingerprint,
        "unknown": subtract_fingerprints(fingerprint, lit(None)),
    }
    result = collect_rows(
        compare_versions(
            make_docs_df(spark, edge_case_rows(), "fingerprint", "text_0").withColumns(
                columns
            ),
            ["same"],
        )
    )
    assert {(row["same"]["likeness"], row["unknown"]) for row in result} == {(1, None)}
    assert all(
        row["fingerprint"] == row["alone"] == row["same"]["fingerprint"]
        for row in result
    )
    assert len({row["fingerprint"] for row in result}) == len(
        {(text or "").strip() for _, text in edge_case_rows()}
    )
    assert (
        collect_rows(
            compare_versions(make_docs_df(spark, []).withColumns(columns), ["same"])
        )
        == []
    )
