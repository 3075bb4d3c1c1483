"""Pack documents into training sequences by concatenating them and splitting into fixed-length windows.

The first pass tokenizes each document and records its offset within its partition. A prefix sum over
the partition totals converts these to global offsets, and the second pass splits at every multiple of
the sequence length. No text or tokens are shuffled, and only the last sequence can be short.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, expr, lit, rpad, when

from quayline.llm.arrays import sizes_to_offsets, iter_slices, to_utf8_bytes
from quayline.llm.corpus import settle, select_texts
from quayline.llm.tokens import ID_TYPE, Encoder

_TOKENIZED_SCHEMA = (
    "doc_id bigint, part int, local_offset bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment (the part of a document within one sequence).

    Columns: doc_id, start (token offset within the document), length, doc_tokens, sequence_id, offset
    (within the sequence) and ids (little-endian uint32). Each document is encoded as its token ids followed
    by `end_id`; a null or empty text yields only `end_id`. Documents are concatenated in the partition and
    row order of `docs`, so sort or shuffle it first. Every row is packed, even with a null or duplicate
    doc_id, and other columns are ignored. `tokenizer_file` is a `tokenizers` JSON file on the driver.
    Long texts span as many sequences as needed.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    # Materialize so that the local offsets stay valid even if a retried task would read its rows in a different order.
    tokenized = settle(
        select_texts(docs).mapInArrow(
            partial(_tokenize, tokenizer, end_id), _TOKENIZED_SCHEMA
        ),
        codec="zstd",
    )

    # Collects only one row per partition, regardless of the number of documents.
    partition_totals = (
        tokenized.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": partition_totals["part"],
            "base": sizes_to_offsets(partition_totals["total"].to_numpy())[:-1],
        }
    )
    with_offsets = tokenized.join(
        broadcast(spark.createDataFrame(partition_offsets)), "part"
    )

    windows = with_offsets.selectExpr("*", "base + local_offset AS first").selectExpr(
        "*",
        f"explode(sequence(first DIV {sequence_length}, (first + doc_tokens - 1) DIV {sequence_length})) AS window",
    )
    return windows.selectExpr(
        "doc_id",
        f"greatest(window * {sequence_length} - first, 0) AS start",
        f"least((window + 1) * {sequence_length} - first, doc_tokens) - start AS length",
        "doc_tokens",
        "window AS sequence_id",
        f"(first + start) % {sequence_length} AS offset",
        f"substring(ids, start * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize}) AS ids",
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from `pack_documents` into one row per sequence: sequence_id, n_tokens, boundaries and ids.

    `boundaries` lists (offset, doc_id, start, length) in order, for building attention masks. A short
    sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr(
            "sort_array(collect_list(struct(offset, doc_id, start, length))) AS boundaries"
        ),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_ids = rpad(
        "ids",
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_cache, offset = tokenizer.value, 0
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch, "text")):
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        encoded = worker_cache["encoder"].encode(to_utf8_bytes(chunk["text"]))
        token_ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        doc_offsets = sizes_to_offsets(encoded.sizes + 1)
        buffers = [
            None,
            pa.py_buffer(doc_offsets * ID_TYPE.itemsize),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(chunk), TaskContext.get().partitionId(), np.int32),
                "local_offset": offset + doc_offsets[:-1],
                "doc_tokens": np.diff(doc_offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(chunk), buffers
                ).cast(pa.binary()),
            }
        )
        offset += doc_offsets[-1]
