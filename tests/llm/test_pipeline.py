from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from quayline.llm import jobs
from quayline.llm.arrays import to_utf8_bytes
from quayline.llm.convnet import split_into_chunks
from quayline.llm.corpus import read_table, settle
from quayline.llm.near_duplicates import group_near_duplicates
from tests.llm.corpora import make_docs_df, edge_case_rows, collect_rows


@pytest.fixture(scope="module")
def stages(spark, sample):
    """Return the sample's input rows and each stage's output rows, keyed by stage name."""
    docs = read_table(spark, sample, "documents")
    results = {"input": collect_rows(docs)}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result = settle(stage(spark, docs, sample))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, results[name] = result, collect_rows(result)
    return results


def test_each_stage_consumes_previous_stage_output(stages):
    id_counts = {
        name: Counter(row["doc_id"] for row in rows if not row.get("start"))
        for name, rows in stages.items()
    }
    assert (
        id_counts["input"]
        > id_counts["quality"]
        > id_counts["line_dedup"]
        >= id_counts["near_dedup"]
    )
    assert (
        id_counts["mixing"].keys() < id_counts["near_dedup"].keys()
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert id_counts["packing"] == id_counts["mixing"]
    assert all(row["n_chars"] == len(row["text"]) for row in stages["line_dedup"])
    assert len({row["text"] for row in stages["near_dedup"]}) == len(
        stages["near_dedup"]
    )


def test_near_dedup_removes_documents_with_near_duplicate_original_texts(spark, stages):
    def count_near_duplicates(stage_name):
        ids = {row["doc_id"] for row in stages[stage_name]}
        originals_df = make_docs_df(
            spark,
            [
                (row["doc_id"], row["text"])
                for row in stages["input"]
                if row["doc_id"] in ids
            ],
        )
        return group_near_duplicates(originals_df).where("NOT kept").count()

    assert (
        count_near_duplicates("line_dedup") > 0
        and count_near_duplicates("near_dedup") == 0
    )


def test_run_applies_all_stages(spark, sample, stages):
    def count_documents(segments):
        return Counter(
            (segment["doc_id"], segment["doc_tokens"])
            for segment in segments
            if segment["start"] == 0
        )

    assert count_documents(
        collect_rows(corpus_pipeline.run(spark, sample))
    ) == count_documents(stages["packing"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample, name, stage):
    docs = make_docs_df(
        spark, edge_case_rows(), "score", "removed_lines", "kept", "copies", "ids"
    )
    null_column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    docs = docs.withColumns(
        {column: lit(None).cast(dtype) for column, dtype in null_column_types.items()}
    )
    result = stage(spark, docs, sample)
    assert name == "packing" or result.columns == corpus_pipeline.COLUMNS
    output_ids = Counter(
        row["doc_id"] for row in collect_rows(result) if not row.get("start")
    )
    input_ids = Counter(doc_id for doc_id, _ in edge_case_rows())
    if name == "quality":
        scores = jobs.train_quality_model(spark, sample).probabilities(
            split_into_chunks(
                to_utf8_bytes(pa.array([row[1] for row in edge_case_rows()]))
            )
        )
        assert output_ids == Counter(
            doc_id
            for (doc_id, _), score in zip(edge_case_rows(), scores)
            if score >= 0.7
        )
    elif name == "packing":
        assert output_ids == input_ids
    elif name == "mixing":
        assert (
            set(output_ids) >= {-(2**63), 2**63 - 1, 9004, 9005, 9006, 9007}
            and output_ids <= input_ids
        )
    else:
        assert output_ids == input_ids - Counter([9006])
    assert stage(spark, docs.limit(0), sample).count() == 0
