"""Group near-duplicate documents without materializing all pairs in a group.

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Bucket the rest by MinHash band. The lowest id in a bucket is its leader, and all documents that share
   a bucket with a leader form its star. Compare each member with the leader only: first by odd sketch,
   then on the full sets. This connects most groups with one comparison per member.
3. Two members of a star may match only each other. So when a star spans several groups, compare the
   members outside its largest group with all other members, in tiles of bounded size.
4. Shared boilerplate can inflate a star with documents that are similar but below the threshold. Before
   tiling such a star, prune those pairs by counting the shingles unique to each group. No matches are lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr, lit

from quayline.llm.arrays import Ragged, mix64, iter_slices
from quayline.llm.corpus import (
    join_annotations,
    deduplicate_by_id,
    settle,
    select_texts,
)
from quayline.llm.minhash import MinHasher, hamming_distances, build_odd_sketches
from quayline.operators.components import connected_components
from quayline.operators.relational import join_aggregate, aggregate_by

# A tile holds two slices of about this weight: at most a million shingles or a thousand documents each.
SLICE_WEIGHT = 1_000_000
_DOCUMENT_WEIGHT = 1000

# Each shingle set is replicated once per outer slice. Above this many slices, pruning by shingle counts is cheaper.
_LARGE_STAR_SLICES = 4

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest array<bigint>, bands array<bigint>, sketch array<bigint>"
_PROFILE_SCHEMA = "doc_id bigint, sketch array<bigint>, set array<bigint>"


def group_near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest doc_id in the connected component) and `kept` per document.

    A text shorter than one shingle counts as a single shingle. Null and blank texts have no shingles and
    never match. Rows with the same doc_id are deduplicated, keeping the greatest text. Rows with a null
    doc_id are kept, with a null component_id. Texts are never truncated. Other columns are ignored.
    """
    texts = deduplicate_by_id(select_texts(docs))
    sketches = settle(
        texts.mapInArrow(partial(_compute_sketches, hasher), _SKETCH_SCHEMA)
    )
    valid_docs = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_digests = aggregate_by(
        valid_docs, ["digest"], original="min(doc_id)", copies="count(*)"
    ).where("copies > 1")
    exact_duplicates = join_aggregate(
        valid_docs, duplicate_digests, ["digest"], "inner"
    ).where("doc_id > original")
    exact_duplicates = settle(exact_duplicates.select("doc_id", "original"))
    components = _find_components(
        texts, valid_docs.join(exact_duplicates, "doc_id", "left_anti"), hasher
    )

    resolved = sketches.join(exact_duplicates, "doc_id", "left").selectExpr(
        "*", "coalesce(original, doc_id) AS node"
    )
    return resolved.join(components, "node", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks as kept, unchanged: one per group."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        group_near_duplicates(docs, hasher).where("NOT kept").select("doc_id")
    )
    return docs.limit(0).unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def _find_components(
    texts: DataFrame, distinct_docs: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return (node, component) for each document in `distinct_docs` that has a near-duplicate."""
    buckets = distinct_docs.selectExpr("doc_id", "explode(bands) AS bucket")
    leaders = aggregate_by(
        buckets, ["bucket"], leader="min(doc_id)", size="count(*)"
    ).where("size > 1")
    stars = join_aggregate(buckets, leaders, ["bucket"], "inner").where(
        "doc_id > leader"
    )
    stars = settle(stars.select("leader", "doc_id").distinct())

    # Materialize full shingle sets only for documents in a candidate pair.
    candidates = distinct_docs.join(
        stars.selectExpr("explode(array(leader, doc_id)) AS doc_id").distinct(),
        "doc_id",
    )
    profiles = texts.join(settle(candidates.select("doc_id", "sketch")), "doc_id")
    profiles = settle(
        profiles.mapInArrow(partial(_compute_shingle_sets, hasher), _PROFILE_SCHEMA)
    )

    groups = settle(connected_components(_find_leader_links(stars, profiles, hasher)))
    edges = groups.toDF("a", "b").union(
        _find_member_links(stars, groups, profiles, hasher)
    )
    components = settle(connected_components(edges))
    min_ids = aggregate_by(components, ["component"], lowest="min(node)")
    return join_aggregate(components, min_ids, ["component"]).selectExpr(
        "node", "lowest AS component"
    )


def _find_leader_links(
    stars: DataFrame, profiles: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the leader-member edges (a, b) that pass the sketch filter and then the exact Jaccard check."""

    def join_profiles(pairs: DataFrame, column: str) -> DataFrame:
        with_member = pairs.select("leader", "doc_id").join(
            profiles.select("doc_id", column), "doc_id"
        )
        return with_member.join(
            profiles.selectExpr("doc_id AS leader", f"{column} AS other"), "leader"
        )

    hamming_distance = expr(
        "aggregate(zip_with(sketch, other, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    )
    candidates = join_profiles(stars, "sketch").where(
        hamming_distance <= hasher.most_differing_bits
    )
    sizes = (
        F.size(values).cast("bigint")
        for values in (array_intersect("set", "other"), "set", "other")
    )
    return settle(
        join_profiles(candidates, "set")
        .where(hasher.links(*sizes))
        .selectExpr("leader AS a", "doc_id AS b")
    )


def _find_member_links(
    stars: DataFrame, groups: DataFrame, profiles: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return enough edges (a, b) between groups to connect all groups that have matching members in the same star."""
    members = join_annotations(stars, groups.toDF("doc_id", "group")).join(
        profiles, "doc_id"
    )
    members = settle(
        members.selectExpr(
            "leader",
            "doc_id",
            "coalesce(group, doc_id) AS group",
            f"size(set) + {_DOCUMENT_WEIGHT} AS weight",
        )
    )
    tiles = _seats(_prune_large_stars(members, profiles, hasher), profiles).groupBy(
        "leader", "low", "high"
    )
    return settle(
        tiles.applyInArrow(
            lambda tile: _find_tile_links(hasher, tile), "a bigint, b bigint"
        )
    )


def _prune_large_stars(
    members: DataFrame, profiles: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the members that may still match another group. Two members flagged `remote` never match across groups.

    Only a set's `common` shingles, those that also occur in another group, can be in a cross-group intersection.
    A set is pruned if it would miss the threshold even against a set of just those shingles. It is flagged remote
    if it would miss the threshold against a set with the same fraction of unique shingles, because it then
    accounts for more than half of the allowed distance.
    """
    unpruned = members.withColumn("remote", lit(False))
    large_stars = (
        _plan_tile_layouts(unpruned)
        .where(f"outer_slices > {_LARGE_STAR_SLICES}")
        .select("leader")
    )
    if large_stars.isEmpty():
        return unpruned
    large_star_members = settle(
        join_aggregate(members, large_stars, ["leader"], "left_semi")
    )
    shingle_sets = (
        large_star_members.select("doc_id", "group").distinct().join(profiles, "doc_id")
    )
    shingles = shingle_sets.selectExpr("doc_id", "group", "explode(set) AS shingle")
    common_shingles = aggregate_by(
        shingles, ["shingle"], common="min(group) < max(group)"
    ).where("common")
    counts = aggregate_by(
        join_aggregate(shingles, common_shingles, ["shingle"]),
        ["doc_id"],
        size="count(*)",
        common="count(common)",
    )
    size, num_common = col("size"), col("common")
    candidates = counts.where(hasher.links(num_common, size, num_common))
    remaining = large_star_members.join(
        candidates.select(
            "doc_id", (~hasher.links(num_common, size, size)).alias("remote")
        ),
        "doc_id",
    )
    return settle(
        remaining.unionByName(
            join_aggregate(unpruned, large_stars, ["leader"], "left_anti")
        )
    )


def _plan_tile_layouts(members: DataFrame) -> DataFrame:
    """Return each star's highest-weight bloc (`main`) and the slice counts for the members inside and outside it.

    A bloc is a set of members that need no comparison with each other. Each group is a bloc, and the remote
    members form the null bloc.
    """
    blocs = members.selectExpr(
        "leader",
        "weight",
        "explode(if(remote, array(group, NULL), array(group))) AS bloc",
    )
    return aggregate_by(
        aggregate_by(blocs, ["leader", "bloc"], weight="sum(weight)"),
        ["leader"],
        main="max_by(bloc, struct(weight, bloc))",
        inner_slices=f"ceil(max(weight) / {SLICE_WEIGHT})",
        outer_slices=f"ceil((sum(if(bloc IS NULL, 0, weight)) - max(weight)) / {SLICE_WEIGHT})",
    )


def _seats(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replicate each member's profile to every tile (leader, low, high) that includes its slice."""
    # Outer slices are numbered first and paired with every slice. Slices of the main bloc need not be paired with each other.
    assigned = join_aggregate(
        members,
        _plan_tile_layouts(members).where("outer_slices > 0"),
        ["leader"],
        "inner",
    ).selectExpr(
        "*",
        "coalesce(group != main, NOT remote) AS outside",
        "if(outside, 0, outer_slices) + pmod(xxhash64(doc_id), if(outside, outer_slices, inner_slices)) AS slice",
        "outer_slices + if(outside, inner_slices, 0) AS partners",
    )
    slice_pairs_expr = "transform(sequence(0, partners - 1), p -> struct(least(slice, p) AS low, greatest(slice, p) AS high))"
    return assigned.join(profiles, "doc_id").selectExpr(
        "leader",
        "group",
        "outside",
        "slice",
        "sketch",
        "set",
        f"inline({slice_pairs_expr})",
    )


def _compute_sketches(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch, "text")):
        shingle_sets = hasher.sets(chunk["text"])
        signatures = hasher.sample(shingle_sets)
        digest = np.stack(
            [
                shingle_sets.sums(),
                Ragged(mix64(shingle_sets.values), shingle_sets.bounds).sums(),
            ],
            axis=1,
        )
        matrices = {
            "digest": digest,
            "bands": hasher.bands(signatures),
            "sketch": build_odd_sketches(signatures),
        }
        list_columns = {
            name: Ragged.from_matrix(matrix).to_arrow()
            for name, matrix in matrices.items()
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                **list_columns,
            }
        )


def _compute_shingle_sets(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch, "text")):
        yield chunk.select(["doc_id", "sketch"]).append_column(
            "set", hasher.sets(chunk["text"]).to_arrow()
        )


def _find_tile_links(hasher: MinHasher, tile: pa.Table) -> pa.Table:
    """Compare the low slice's `outside` members with the high slice, skipping pairs that are already connected."""
    shingle_sets = Ragged.from_arrow(tile["set"])
    encoded = pa.array(shingle_sets.values).dictionary_encode()
    shingle_sets = Ragged(encoded.indices.to_numpy(), shingle_sets.bounds)
    shingle_mask = np.zeros(len(encoded.dictionary), np.int64)
    sketches = (
        Ragged.from_arrow(tile["sketch"]).values.view(np.uint64).reshape(len(tile), -1)
    )
    group_ids = tile["group"].to_numpy().copy()
    slice_ids = tile["slice"].to_numpy()
    sizes = shingle_sets.sizes
    high_rows = np.flatnonzero(slice_ids == tile["high"][0].as_py())
    edges = []
    for row in np.flatnonzero(
        tile["outside"].to_numpy() & (slice_ids == tile["low"][0].as_py())
    ):
        candidates = high_rows[group_ids[high_rows] != group_ids[row]]
        candidates = candidates[
            hamming_distances(sketches[candidates], sketches[row])
            <= hasher.most_differing_bits
        ]
        if len(candidates):
            shingle_mask[shingle_sets.row(row)] = 1
            candidate_sets = shingle_sets.take(candidates)
            intersection_sizes = Ragged(
                shingle_mask[candidate_sets.values], candidate_sets.bounds
            ).sums()
            shingle_mask[shingle_sets.row(row)] = 0
            matched_groups = np.unique(
                group_ids[
                    candidates[
                        hasher.links(intersection_sizes, sizes[row], sizes[candidates])
                    ]
                ]
            )
            edges += [(group_ids[row], other_group) for other_group in matched_groups]
            group_ids[np.isin(group_ids, matched_groups)] = group_ids[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"]
    )
