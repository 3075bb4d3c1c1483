"""Jobs that run each operator with production settings on the tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from quayline.llm.alignment import align_tokens, summarize_alignments
from quayline.llm.best_fit import pack_best_fit
from quayline.llm.chat import format_conversations
from quayline.llm.convnet import ConvNet
from quayline.llm.corpus import read_table
from quayline.llm.divergence import audit_sources
from quayline.llm.fingerprints import compute_fingerprint
from quayline.llm.lines import deduplicate_lines
from quayline.llm.minhash import MinHasher
from quayline.llm.mixing import plan_mix
from quayline.llm.near_duplicates import group_near_duplicates
from quayline.llm.neighbours import PermutationIndex
from quayline.llm.packing import pack_documents
from quayline.llm.passages import remove_repeated_passages
from quayline.llm.quality import fit_quality_model, score_quality
from quayline.llm.scoring import score_documents

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def held_out(num_folds: int) -> Column:
    """Return whether doc_id hashes to the one fold out of `num_folds` that is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 2, lit(False))


def resolve_tokenizer_file(
    tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json"
) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(spark: SparkSession, folder: str) -> ConvNet:
    """Train the quality classifier on the labeled documents in `folder`, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~held_out(4))
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as a single training text, with the spans to train on."""
    return format_conversations(read_table(spark, folder, "conversations"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's fingerprint for comparison with later versions."""
    return read_table(spark, folder, "documents").select(
        "doc_id", compute_fingerprint(col("text")).alias("fingerprint")
    )


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "removed_chars", "passages", "text")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove individual lines and runs of lines that occur earlier in the corpus."""
    cleaned = deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "removed_lines", "runs", "text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under byte- and word-level language models trained on 6/7 of the corpus."""
    return score_documents(read_table(spark, folder, "documents"), held_out(7))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier trained on 75% of the labels."""
    scored = score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a 0.85 similarity threshold."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"),
        MinHasher(shingle_words=3, threshold=0.85),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix weighted by `SOURCE_WEIGHTS`."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each piece's position and token ID checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), resolve_tokenizer_file(tokenizer_dir)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbors of each embedding whose vec_id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return PermutationIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"))


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and summarize how common those alignments are."""
    byte_bpe_path = resolve_tokenizer_file(tokenizer_dir)
    sentencepiece_path = resolve_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    return summarize_alignments(
        align_tokens(
            read_table(spark, folder, "documents"), byte_bpe_path, sentencepiece_path
        )
    )


def best_fit_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens, splitting only those that do not fit in one.

    Returns each piece's position and token ID checksum.
    """
    pieces = pack_best_fit(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_file(tokenizer_dir, "word_bpe_49k.json"),
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vocabulary divergence between same-language sources, and each source's 50 most overrepresented terms."""
    return audit_sources(read_table(spark, folder, "documents"))
