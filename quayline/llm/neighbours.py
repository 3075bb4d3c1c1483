"""Approximate nearest neighbour search using a permutation index (Amato and Savino's metric inverted file).

Each vector is represented by its nearest pivots, in order, and added to each pivot's posting list with
that rank. Nearby vectors rank the pivots in a similar order, so a query reads only the posting lists of
its own pivots, ranks the vectors by Spearman's footrule, and reranks the top candidates by exact distance.

The index is hash-partitioned by vector id into evenly sized shards, each with its own inverted index, so
popular pivots and heavily duplicated vectors do not cause skew. Queries are sent to the shards in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from quayline.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from quayline.llm.corpus import settle

# A task holds one shard and one block of queries in memory, each with about this many vectors.
VECTORS_PER_SHARD = 16_384

_VECTOR_BATCH_SIZE = 1024
_INDEX_SCHEMA = "vec_id bigint, embedding array<double>, permutation array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose `entries` store each vector with its permutation: its `depth` nearest `pivots`, in order."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 1024, depth: int = 96, seed: int = 0
    ) -> "PermutationIndex":
        """Build an index from (vec_id, embedding) rows, sampling at most `pivots` distinct vectors as pivots.

        Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or
        non-finite component. Vectors of different lengths are compared as if zero-padded. Other columns are ignored.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        hashed = valid_vectors.select(
            "embedding", xxhash64(lit(seed), "embedding").alias("draw")
        )
        lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(pivots)
        sample = (
            hashed.join(broadcast(lowest_hashes), "draw")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
        pivot_matrix = _to_matrix(sample["embedding"])
        depth = min(depth, len(pivot_matrix))
        return cls(
            pivot_matrix,
            depth,
            settle(
                valid_vectors.mapInArrow(
                    partial(_compute_permutations, pivot_matrix, depth), _INDEX_SCHEMA
                )
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_share: float = 0.1,
        min_rerank: int = 200,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query (vec_id, embedding): query_id, rank, vec_id and `score`.

        The score is the exact Euclidean distance, with ties broken by lowest vec_id. Each shard reranks the
        top `rerank_share` of its vectors, and at least `min_rerank`; a share of 1 makes the search exact.
        A query's own id is excluded from its results, a duplicate id in the index is scored by its nearest
        vector, and invalid queries (see `build`) return no rows.
        """
        query_entries = settle(
            _filter_valid_vectors(queries).mapInArrow(
                partial(_compute_permutations, self.pivots, self.depth), _INDEX_SCHEMA
            )
        )
        num_shards, num_blocks = (
            max(math.ceil(df.count() / VECTORS_PER_SHARD), 1)
            for df in (self.entries, query_entries)
        )
        index_entries = self.entries.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
        )
        query_entries = query_entries.selectExpr(
            "*",
            f"explode(sequence(0, {num_shards - 1})) AS shard",
            f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
        )
        search_fn = partial(
            _search_shard, len(self.pivots), k, rerank_share, min_rerank
        )
        tiles = index_entries.groupBy("shard", "block").cogroup(
            query_entries.groupBy("shard", "block")
        )
        candidates = tiles.applyInArrow(
            lambda shard, block: search_fn(shard, block),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        # Spark also applies the rank limit before the shuffle, so a task emits k rows per query however many shards it processed.
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    return typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    lists = Ragged.from_arrow(column)
    mask = np.arange(lists.sizes.max(initial=0)) < lists.sizes[:, None]
    matrix = np.zeros(mask.shape, lists.values.dtype)
    matrix[mask] = lists.values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def _compute_permutations(
    pivots: np.ndarray, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            vectors, padded_pivots = _pad_to_same_width(
                _to_matrix(chunk["embedding"]), pivots
            )
            nearest_pivots = np.argsort(
                (padded_pivots**2).sum(axis=1) - 2 * vectors @ padded_pivots.T, axis=1
            )[:, :depth]
            yield chunk.append_column(
                "permutation",
                Ragged.from_matrix(nearest_pivots)
                .to_arrow()
                .cast(pa.list_(pa.int32())),
            )


class _InvertedIndex:
    """Maps each pivot to a posting list of the rows whose permutation contains it, with its rank in each."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._depth = permutations.shape
        self._rows, self._ranks = np.divmod(
            np.argsort(permutations.ravel()).astype(np.int32), self._depth
        )
        self._bounds = sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=pivots)
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to `permutation`, ranking missing pivots just after the last."""
        starts = self._bounds[permutation]
        sizes = self._bounds[permutation + 1] - starts
        postings = concat_ranges(starts, sizes)
        overlap_scores = self._depth - np.maximum(
            self._ranks[postings], np.repeat(np.arange(self._depth), sizes)
        )
        return self._depth * (self._depth + 1) - 2 * np.bincount(
            self._rows[postings], overlap_scores, self._size
        )


def _search_shard(
    pivots: int, k: int, share: float, least: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    inverted_index = _InvertedIndex(_to_matrix(shard["permutation"]), pivots)
    vectors, query_vectors = _pad_to_same_width(
        _to_matrix(shard["embedding"]), _to_matrix(queries["embedding"])
    )
    cutoff_rank = min(max(math.ceil(share * len(ids)), least, k + 1), len(ids)) - 1
    results = []
    for query_id, query_vector, permutation in zip(
        queries["vec_id"].to_numpy(), query_vectors, _to_matrix(queries["permutation"])
    ):
        footrule = inverted_index.footrule(permutation)
        candidates = np.flatnonzero(
            (footrule <= np.partition(footrule, cutoff_rank)[cutoff_rank])
            & (ids != query_id)
        )
        distances = np.sqrt(((vectors[candidates] - query_vector) ** 2).sum(axis=1))
        order = np.lexsort((ids[candidates], distances))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    # Shards and blocks are partitioned by id, so all duplicates of a (query_id, vec_id) pair are in this tile.
    pairs = pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
    min_scores = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "min")]
    )
    return min_scores.rename_columns({"score_min": "score"}).select(
        _RESULT_SCHEMA.names
    )
