import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, expr

from quayline.llm.mixing import mix_documents, plan_mix
from tests.llm.corpora import (
    WORD_PATTERN,
    assert_no_python_udfs,
    collect_by_id,
    make_docs_df,
    edge_case_rows,
    collect_rows,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_rows_with_sources():
    rng = random.Random(3)
    sources = (
        ["hot"] * 3000
        + ["Zed"] * 400
        + ["émigré"] * 5
        + ["a"] * 150
        + ["😀"] * 900
        + [None] * 600
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes, weights, max_repeats=3):
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / uncapped_weight
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in sizes
            if s not in capped and size_per_weight * weights[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, size_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


def test_sources_meet_target_sizes(spark, settled_plans):
    rows = make_rows_with_sources()
    docs = spark.createDataFrame(rows, SCHEMA)
    plan_df = plan_mix(docs, (1, 2, 3))
    plan = collect_by_id(plan_df)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        assert plan[doc_id]["size"] == len(WORD_PATTERN.findall(text))
        sizes[source] += plan[doc_id]["size"]
        rows_by_source[source].append(plan[doc_id])

    targets = reference_targets(
        sizes, {"Zed": 1, "a": 2, "hot": 3, "émigré": 1, "😀": 2, None: 3}
    )
    assert (
        targets["a"] == 3 * sizes["a"]
        and targets["hot"] < sizes["hot"] < targets["hot"] * 3
    )
    for source, source_rows in rows_by_source.items():
        full_epochs = targets[source] // sizes[source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        assert {row["copies"] for row in source_rows if row["size"]} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }
        assert sum(
            (full_epochs + row["inclusion"]) * row["size"] for row in source_rows
        ) == pytest.approx(targets[source])

    repartitioned_plan = collect_by_id(plan_mix(docs.repartition(5), (1, 2, 3)))
    assert all(
        row["taken"] == repartitioned_plan[doc_id]["taken"]
        for doc_id, row in plan.items()
    )
    assert_no_python_udfs(
        [*settled_plans, plan_df._jdf.queryExecution().executedPlan().toString()]
    )


def test_sampling_rate_matches_inclusion_probability(spark):
    rows = [
        (doc_id, "w " * (1, 2, 4, 40)[doc_id % 4], "one") for doc_id in range(12_000)
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SCHEMA), {"one": 1}, share=0.92, length_bias=1
    )
    rates = collect_by_id(
        plan_df.groupBy("size").agg(
            avg("copies").alias("drawn"), avg("inclusion").alias("meant")
        ),
        "size",
    )
    assert rates[40]["drawn"] == rates[40]["meant"] == 1
    for size in (1, 2, 4):
        assert rates[size]["meant"] == pytest.approx(size * (0.92 * 47 - 40) / 21)
        assert rates[size]["drawn"] == pytest.approx(rates[size]["meant"], abs=0.03)


def test_sample_matches_reference_pareto_sampling(spark):
    docs = spark.createDataFrame(make_rows_with_sources(), SCHEMA)
    hashes = collect_by_id(
        docs.selectExpr(
            "doc_id", "xxhash64(0L, struct(doc_id, source, xxhash64(text))) AS hash"
        )
    )

    def pareto_rank(row):
        uniform = ((hashes[row["doc_id"]]["hash"] % 2**64 >> 12) + 0.5) / 2**52
        return uniform / (1 - uniform) * (1 - row["inclusion"]) / row["inclusion"]

    plan = collect_rows(plan_mix(docs, (1, 2, 3)))
    cumulative_sizes = Counter()
    sampled_ids = set()
    for row in sorted((row for row in plan if row["inclusion"]), key=pareto_rank):
        if (
            cumulative_sizes[row["source"]] + row["size"] / 2
            <= row["target"] % row["source_size"]
        ):
            sampled_ids.add(row["doc_id"])
        cumulative_sizes[row["source"]] += row["size"]
    assert 0 < len(sampled_ids) < len(plan)
    assert {
        row["doc_id"]
        for row in plan
        if row["copies"] > row["target"] // row["source_size"]
    } == sampled_ids


def test_mix_repeats_whole_rows_and_drops_unweighted_sources(spark):
    rows = [(1, "a b", "x"), (2, "c d e f", "y"), (None, "g h", None), (4, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "7 AS copies", "8 AS identity"
    )
    row_counts = Counter(map(tuple, mix_documents(docs, {"x": 3, None: 1}).collect()))
    assert row_counts == {(*rows[0], 7, 8): 3, (*rows[2], 7, 8): 1}


def test_handles_edge_case_rows(spark):
    docs = make_docs_df(spark, edge_case_rows(), "size", "target").withColumn(
        "source", expr("if(doc_id = 9002, 'empty', NULL)")
    )
    actual = Counter(
        (row["doc_id"], row["size"], row["taken"])
        for row in collect_rows(plan_mix(docs, (1, 2)))
    )
    assert actual == Counter(
        (doc_id, *[len(WORD_PATTERN.findall(text or ""))] * 2)
        for doc_id, text in edge_case_rows()
    )
    assert plan_mix(docs.limit(0), (1,)).count() == 0
