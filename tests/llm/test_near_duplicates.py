import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayline.llm import near_duplicates
from quayline.llm.minhash import (
    MinHasher,
    hamming_distances,
    estimate_similarity,
    build_odd_sketches,
)
from quayline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    WORD_PATTERN,
    collect_by_id,
    make_docs_df,
    random_words,
    lower,
    edge_case_rows,
    random_text,
    collect_rows,
)


def brute_force_clusters(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            clusters[a] != clusters[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in clusters.items()
    }


def make_near_duplicate_families():
    """Generate families of texts by editing earlier members, so that many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = ["One Two", "one\ttwo", "two one", "É a", "é a", "", "", None]
    for family in range(8):
        members = [random_words(family, 30 + 15 * family)]
        for _ in range(60):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = str(rng.random())
            members.append(words)
        texts += map(" ".join, members)
    return list(enumerate(rng.sample(texts, len(texts)), start=-50))


@pytest.mark.parametrize(
    "width, percent, slice_weight", [(3, 85, 1_000_000), (5, 80, 6000)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, slice_weight):
    monkeypatch.setattr(near_duplicates, "SLICE_WEIGHT", slice_weight)
    result = group_near_duplicates(
        make_docs_df(spark, make_near_duplicate_families()),
        MinHasher(width, percent / 100),
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in result} == brute_force_clusters(
        make_near_duplicate_families(), width, percent
    )


def test_links_similar_members_not_connected_through_a_leader(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_WEIGHT", 9000)
    rows = make_near_duplicate_families()
    stars = spark.createDataFrame(
        [(-999, doc_id) for doc_id, text in rows[:120] if text],
        "leader long, doc_id long",
    )
    hasher = MinHasher(3, 0.85)
    shingle_sets = hasher.sets(pa.array([text for _, text in rows]))
    sketches = build_odd_sketches(hasher.sample(shingle_sets)).view(np.int64).tolist()
    profiles = pa.table(
        {
            "doc_id": [doc_id for doc_id, _ in rows],
            "sketch": sketches,
            "set": shingle_sets.to_arrow(),
        }
    )
    links = near_duplicates._find_member_links(
        stars, stars.limit(0), spark.createDataFrame(profiles), hasher
    )

    clusters = {doc_id: doc_id for doc_id, _ in rows[:120]}
    for a, b in links.collect():
        low, high = sorted((clusters[a], clusters[b]))
        clusters = {
            doc_id: low if cluster_id == high else cluster_id
            for doc_id, cluster_id in clusters.items()
        }
    assert clusters == {
        doc_id: cluster_id
        for doc_id, (_, cluster_id, _) in brute_force_clusters(
            rows[:120], 3, 85
        ).items()
    }


def make_shared_prefix_texts(suffix_lengths):
    """Generate texts that share their first 100 shingles and end with the given numbers of unique words."""
    prefix = [f"form{i}" for i in range(102)]
    suffixes = (
        [f"{doc_id}.{i}" for i in range(length)]
        for doc_id, length in enumerate(suffix_lengths)
    )
    return list(enumerate(" ".join(prefix + suffix) for suffix in suffixes))


def make_two_similar_clusters(cluster_size):
    """Generate two large near-duplicate clusters that are similar to each other but below the threshold."""
    return [
        (doc_id, f"{random_text('both', 100)} {random_text(doc_id % 2, 14)} {doc_id}")
        for doc_id in range(2 * cluster_size)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_shared_prefix_texts([9, 12, 17, 18, 25] * 80),
        make_shared_prefix_texts([9, 17, 18] * 130 + [8, 0]),
        make_two_similar_clusters(200),
    ],
    ids=["unlinked", "linked through late members", "two groups"],
)
def test_large_star_finds_all_links_without_full_tiling(spark, monkeypatch, rows):
    tile_assignments = []
    assign_tiles = near_duplicates._seats

    def assign_tiles_spy(*dfs):
        tile_assignments.append(assign_tiles(*dfs))
        return tile_assignments[-1]

    # A slice holds ten documents, so fully tiling a star would replicate each member across dozens of tiles.
    monkeypatch.setattr(near_duplicates, "SLICE_WEIGHT", 11_000)
    monkeypatch.setattr(near_duplicates, "_seats", assign_tiles_spy)
    result = group_near_duplicates(
        make_docs_df(spark, rows), MinHasher(3, 0.85)
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in result} == brute_force_clusters(
        rows, 3, 85
    )
    assert (
        tile_assignments[0]
        .where(f"low >= {near_duplicates._LARGE_STAR_SLICES}")
        .isEmpty()
    )


def test_similarity_threshold_is_inclusive(spark):
    first = random_words("first", 22)
    second = random_words("second", 22)
    rows = list(enumerate(map(" ".join, [first, first[:19], second, second[:18]])))
    clusters = collect_by_id(
        group_near_duplicates(make_docs_df(spark, rows), MinHasher(3, 0.85))
    )
    assert [clusters[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 2, 3]


@pytest.mark.parametrize("shared", [85, 95])
def test_odd_sketches_estimate_similarity_without_false_negatives(shared):
    hasher = MinHasher(1, 0.85)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(3000)
        for size in (100, shared)
    ]
    signatures = hasher.sample(hasher.sets(pa.array(texts)))
    sketches = build_odd_sketches(signatures)
    bands = hasher.bands(signatures)
    distances = hamming_distances(sketches[::2], sketches[1::2])
    estimates = estimate_similarity(distances, hasher.samples)
    assert (
        estimates.mean() == pytest.approx(shared / 100, abs=0.005)
        and estimates.std() < 0.03
    )
    assert (
        distances.max()
        <= hasher.most_differing_bits
        < hamming_distances(sketches[2::2], sketches[:-2:2]).min()
    )
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_large_cluster_is_deduplicated_to_one_document(spark):
    base_text = random_text("base", 150)
    rows = [(doc_id, f"{base_text} {doc_id % 2000}") for doc_id in range(3000)] + [
        (5000, random_text("other", 150))
    ]
    assert sorted(collect_by_id(drop_near_duplicates(make_docs_df(spark, rows)))) == [
        0,
        5000,
    ]


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (None, random_text("nameless", 70))]
    result = collect_rows(
        drop_near_duplicates(make_docs_df(spark, rows, "kept", "set", "component_id"))
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        [*set(edge_case_rows()), rows[-1]]
    )
    assert {row["kept"] for row in result} == {"extra"}
    assert group_near_duplicates(make_docs_df(spark, [])).count() == 0
