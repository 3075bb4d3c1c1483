"""Classify document quality from raw bytes, using a convolutional network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from quayline.llm.arrays import iter_slices, to_utf8_bytes
from quayline.llm.convnet import ConvNet, split_into_chunks, train
from quayline.llm.corpus import select_texts


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 8000, seed: int = 0
) -> ConvNet:
    """Train a classifier to predict `labels` (doc_id, quality 0 or 1) from the texts of `docs`.

    Training uses at most `sample_size` labelled documents, sampled by a hash of their ids. Texts are never
    truncated. Labels with a null id, a null value or no matching document are ignored, and multiple labels
    for the same id are averaged. If there are no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(sample_size)
    labelled_texts = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    sample = (
        labelled_texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(
        split_into_chunks(to_utf8_bytes(sample["text"])),
        sample["label"].to_numpy(),
        seed=seed,
    )


def score_quality(docs: DataFrame, model: ConvNet, threshold: float = 0.7) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`, 1 if score >= `threshold`.

    Only `text` is read, and null is scored as empty text. Each row is scored independently, regardless of its
    doc_id. Other columns are preserved unless their names collide with the added ones.
    """

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        slices = iter_slices(pa.record_batch({"text": texts}), "text")
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(split_into_chunks(to_utf8_bytes(rows["text"])))
                    for rows in slices
                ]
            )
        )

    # Mark the UDF nondeterministic, or a filter on the score would be pushed down and run inference twice.
    scored_docs = docs.withColumn(
        "score", predict_probability.asNondeterministic()(col("text").cast("string"))
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))
