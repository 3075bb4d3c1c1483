"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory.
All but the last return the columns of `documents`: doc_id, text, lang, source and n_chars. Any other
column is dropped. See each operator for how it handles null texts, null and duplicate ids and empty tables.
No stage truncates its input texts, regardless of length.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quayline.llm import jobs
from quayline.llm.corpus import WORD_PATTERN, distil, read_table
from quayline.llm.lines import deduplicate_lines
from quayline.llm.mixing import mix_documents
from quayline.llm.packing import pack_documents
from quayline.llm.quality import score_quality
from quayline.llm.remnants import drop_duplicates_using_originals

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the labelled documents in `sf_dir`."""
    return (
        score_quality(docs.select(COLUMNS), jobs.train_quality_model(spark, sf_dir))
        .where("predicted = 1")
        .select(COLUMNS)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and recompute n_chars. Drop documents that this leaves without words."""
    deduplicated_df = deduplicate_lines(docs.select(COLUMNS))
    filtered_df = deduplicated_df.where(
        (col("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles.

    The original texts in `sf_dir` are compared too, to catch near-duplicates altered by line deduplication.
    """
    return drop_duplicates_using_originals(
        docs.select(COLUMNS), read_table(spark, sf_dir, "documents")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights; repeated documents keep their doc_id."""
    return mix_documents(docs.select(COLUMNS), jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, returning one row per segment with its ids."""
    return pack_documents(docs, jobs.resolve_tokenizer_file())


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read back for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = distil(spark, partial(stage, spark, docs, sf_dir))
    return docs
