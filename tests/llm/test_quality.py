import numpy as np
import pyarrow as pa
import pytest

from quayline.llm import jobs, quality
from quayline.llm.arrays import to_utf8_bytes
from quayline.llm.convnet import ConvNet, split_into_chunks
from quayline.llm.corpus import read_table
from quayline.llm.quality import fit_quality_model, score_quality
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    edge_case_rows,
    random_text,
    collect_rows,
)


@pytest.fixture(scope="module")
def model(spark, larger_sample):
    return jobs.train_quality_model(spark, larger_sample)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_byte_window(length):
    text = np.random.default_rng(length).integers(1, 128, length, np.uint8).tobytes()
    chunks = [
        chunk.tobytes()
        for chunk in split_into_chunks(
            to_utf8_bytes(pa.array([b"\0" * 9, text, b"\0" * 200]))
        ).row(1)
    ]
    assert chunks and not any(b"\0" in chunk for chunk in chunks)
    assert all(any(text[i : i + 8] in chunk for chunk in chunks) for i in range(length))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = ConvNet(
        {
            name: w + rng.normal(0, 0.1, w.shape)
            for name, w in ConvNet.untrained(rng).weights.items()
        }
    )
    chunks = split_into_chunks(
        to_utf8_bytes(pa.array([random_text(1, 60), "", random_text(2, 9)]))
    )
    labels = np.array([1.0, 0.0, 0.0])

    def loss(name, delta):
        probs = ConvNet({**net.weights, name: net.weights[name] + delta}).probabilities(
            chunks
        )
        return -np.log(np.where(labels == 1, probs, 1 - probs)).mean()

    for name, gradient in net.gradients(chunks, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_probabilities_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    w = {
        name: initial + rng.normal(0, 0.1, initial.shape)
        for name, initial in ConvNet.untrained(rng).weights.items()
    }

    def reference_forward(text: bytes) -> float:
        text, activations = text.ljust(128, b"\xff"), []
        for start in [*range(0, len(text) - 128, 120), len(text) - 128]:
            patches = [
                w["embedding"][list(text[i : i + 4])].ravel()
                for i in range(start, start + 125)
            ]
            features = (
                np.max([patch @ w["filters"] for patch in patches], axis=0)
                + w["filter_bias"]
            )
            activations.append(np.maximum(features @ w["hidden"] + w["hidden_bias"], 0))
        logit = (
            np.append(np.mean(activations, axis=0), np.max(activations, axis=0))
            @ w["output"]
            + w["output_bias"][0]
        )
        return 1 / (1 + np.exp(-logit))

    texts = [random_text(1, 900).encode(), b"", random_text(2, 9).encode(), b"x" * 248]
    assert ConvNet(w).probabilities(
        split_into_chunks(to_utf8_bytes(pa.array(texts)))
    ) == pytest.approx(list(map(reference_forward, texts)))


def test_training_uses_every_chunk_of_sampled_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda chunks, *_, **__: chunks)
    text = random_text("long", 20_000)
    labels = spark.sql("SELECT 1L AS doc_id, 1 AS quality")
    chunks = fit_quality_model(make_docs_df(spark, [(1, text)]), labels)
    assert np.array_equal(
        chunks.values, split_into_chunks(to_utf8_bytes(pa.array([text]))).values
    )


def test_accuracy_on_held_out_labels(spark, larger_sample, model):
    scored_df = score_quality(
        read_table(spark, larger_sample, "documents").where(jobs.held_out(4)), model
    )
    labelled_df = scored_df.join(read_table(spark, larger_sample, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.15


def test_end_of_long_text_affects_prediction(spark, larger_sample, model):
    positive_labels = read_table(spark, larger_sample, "labels").where("quality = 1")
    text = (
        read_table(spark, larger_sample, "documents")
        .join(positive_labels, "doc_id")
        .orderBy("n_chars")
        .tail(1)[0]["text"]
    )
    # The low-quality suffix is synthetic.
    scores = collect_by_id(
        score_quality(
            make_docs_df(spark, [(1, text), (2, text + " the$$$ of%%% and&&&" * 1500)]),
            model,
        )
    )
    assert (scores[1]["predicted"], scores[2]["predicted"]) == (1, 0)


def test_handles_edge_case_rows(spark, model):
    result = collect_rows(
        score_quality(make_docs_df(spark, edge_case_rows(), "score", "label"), model)
    )
    assert len(result) == len(edge_case_rows())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result
    )
    assert len({round(row["score"], 6) for row in result if not row["text"]}) == 1
    assert score_quality(make_docs_df(spark, []), model).count() == 0


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs = make_docs_df(spark, edge_case_rows(), "label", "quality")
    labels = spark.createDataFrame(
        [(None, 1), (9006, None), (123, 0)], "doc_id bigint, quality int"
    )
    assert {
        row["score"]
        for row in collect_rows(score_quality(docs, fit_quality_model(docs, labels)))
    } == {0.5}


def test_trains_on_edge_case_rows(spark):
    docs = make_docs_df(spark, edge_case_rows())
    labels = spark.createDataFrame(
        [(9001, 0), (9005, 0), (9004, 1), (9006, 1), (9006, 1)],
        "doc_id long, quality int",
    )
    scores = collect_by_id(score_quality(docs, fit_quality_model(docs, labels)))
    assert [scores[doc_id]["predicted"] for doc_id in (9001, 9005, 9004, 9006)] == [
        0,
        0,
        1,
        1,
    ]
