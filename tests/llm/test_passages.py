import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quayline.llm import passages
from quayline.llm.arrays import Ragged, sizes_to_offsets
from quayline.llm.compact_windows import build_cartesian_nodes
from quayline.llm.corpus import distil
from quayline.llm.passages import PassageMatchConfig, remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    random_words,
    edge_case_rows,
    random_text,
    collect_rows,
)


def recursive_tree(values, left, right, min_width):
    if right - left + 1 < min_width:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    subtrees = recursive_tree(values, left, root - 1, min_width), recursive_tree(
        values, root + 1, right, min_width
    )
    return [*subtrees[0], (left, root, right), *subtrees[1]]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 9)
)
def test_nodes_match_recursive_cartesian_tree(texts, min_width):
    hashes = np.array([value for text in texts for value in text], np.uint64) << 32
    nodes = build_cartesian_nodes(
        Ragged(hashes, sizes_to_offsets([len(text) for text in texts])), min_width
    )
    trees = [recursive_tree(text, 0, len(text) - 1, min_width) for text in texts]
    assert list(zip(*nodes)) == [
        (row, *node) for row, tree in enumerate(trees) for node in tree
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    shared = random_words("shared", 300)
    edited = [
        f"edit{i}" if i % 49 == 48 and i < 290 else word
        for i, word in enumerate(shared)
    ]
    garbled = [f"noise{i}" if i % 10 == 0 else word for i, word in enumerate(shared)]
    recased = [word.replace("ka", "KA") for word in shared[20:70]]
    passage_words = {
        1: shared,
        2: shared,
        3: edited,
        4: recased,
        5: shared[100:149],
        6: garbled,
    }
    passage_words[7] = random_words("own", 60) * 2
    texts = {
        n: f"{random_text(n, 80)} in{n} {' '.join(words)} out{n} {random_text(-n - 99, 80)}"
        for n, words in passage_words.items()
    }
    result = collect_by_id(
        remove_repeated_passages(make_docs_df(spark, list(texts.items())))
    )
    for doc_id in (1, 5, 6, 7):
        assert (result[doc_id]["text"], result[doc_id]["passages"]) == (
            texts[doc_id],
            [],
        )
    for doc_id in (2, 3, 4):
        passage, [match] = " ".join(passage_words[doc_id]), result[doc_id]["passages"]
        assert texts[doc_id].encode()[match["start"] : match["end"]].decode() == passage
        assert (match["source_id"], match["similarity"] == 1) == (1, doc_id != 3)
        assert result[doc_id]["text"] == texts[doc_id].replace(passage, "")
        assert result[doc_id]["removed_chars"] == len(passage)


def test_finds_duplicate_when_all_shingles_first_appear_elsewhere(spark):
    passage = random_words("passage", 55)
    distractors = [
        (i, f"{' '.join(passage[i : i + 5])} {'filler ' * 60}") for i in range(51)
    ]
    rows = [
        *distractors,
        (100, " ".join(passage)),
        (101, f"before {' '.join(passage)} after"),
    ]
    result = collect_by_id(remove_repeated_passages(make_docs_df(spark, rows)))
    assert (result[100]["removed_chars"], result[101]["text"]) == (0, "before  after")


def modify_words(words, *positions):
    return [
        f"{word}-changed" if i in positions else word for i, word in enumerate(words)
    ]


def assert_near_copies_equal_brute_force(spark, texts, copies):
    shingles = [set(zip(*(words[i:] for i in range(5)))) for words in texts]
    expected_ids = {
        n
        for n, current in enumerate(shingles)
        if any(
            len(current & earlier) >= 0.8 * len(current | earlier)
            for earlier in shingles[:n]
        )
    }
    result = collect_by_id(
        remove_repeated_passages(
            make_docs_df(spark, list(enumerate(map(" ".join, texts))))
        )
    )
    assert len(expected_ids) == copies
    assert {
        n: row["text"] for n, row in result.items() if row["passages"]
    } == dict.fromkeys(expected_ids, "")


def test_finds_near_duplicate_when_many_earlier_documents_share_its_shingles(spark):
    passage = random_words("passage", 55)
    distractors = [
        passage[i % 51 : i % 51 + 5] + [f"filler{i}"] * 60 for i in range(51 * 20)
    ]
    assert_near_copies_equal_brute_force(
        spark, [*distractors, passage, modify_words(passage, 27)], copies=1
    )


def test_finds_near_duplicates_of_variants(spark):
    originals = [random_words(f"original {n}", 60) for n in range(30)]
    texts = [
        modify_words(words, *positions)
        for words in originals
        for positions in ([], [15, 45], [15, 30, 45])
    ]
    assert_near_copies_equal_brute_force(spark, texts, copies=30)


def test_recall_of_near_duplicate_passages_in_longer_texts(spark):
    rng, texts = random.Random(6), []
    for family in range(25):
        passage = random_words(f"family {family}", rng.randint(55, 110))
        for member in range(5):
            passage = modify_words(
                passage,
                *rng.sample(range(5, len(passage) - 5), rng.choice([1, 1, 2, 9])),
            )
            texts.append(
                random_words(f"{family} {member}", 40)
                + passage
                + random_words(f"{member}/{family}", 40)
            )
    shingles = [list(zip(*(words[i:] for i in range(5)))) for words in texts]

    def has_similar_window(current, earlier):
        windows = (
            (current[i : i + 46], earlier[i : i + 46]) for i in range(len(current) - 45)
        )
        anchored_windows = (
            (set(a), set(b)) for a, b in windows if (a[0], a[-1]) == (b[0], b[-1])
        )
        return any(len(a & b) >= 0.8 * len(a | b) for a, b in anchored_windows)

    expected_ids = {
        n
        for n, current in enumerate(shingles)
        if any(
            has_similar_window(current, earlier) for earlier in shingles[n - n % 5 : n]
        )
    }
    result = collect_by_id(
        remove_repeated_passages(
            make_docs_df(spark, list(enumerate(map(" ".join, texts))))
        )
    )
    matched_ids = {n for n, row in result.items() if row["passages"]}
    assert (
        len(expected_ids) > 50
        and len(expected_ids & matched_ids) >= 0.95 * len(expected_ids)
        and not any(n % 5 == 0 for n in matched_ids)
    )


def test_candidate_count_scales_linearly_for_templated_documents(spark, monkeypatch):
    rng = random.Random(8)
    template = random_words("form", 120)
    candidate_counts = []

    def distil_spy(session, build):
        df = distil(session, build)
        candidate_counts.extend([df.count()] if "source_start" in df.columns else [])
        return df

    monkeypatch.setattr(passages, "distil", distil_spy)
    texts = [
        [
            f"slot{rng.random()}" if i % 9 == 8 else word
            for i, word in enumerate(template)
        ]
        for _ in range(800)
    ]
    for size in (400, 800):
        assert passages.find_repeated_passages(
            make_docs_df(spark, list(enumerate(map(" ".join, texts[:size]))))
        ).isEmpty()
    assert (
        candidate_counts[1] < 2.4 * candidate_counts[0]
        and candidate_counts[1] < 30 * 800
    )


def test_exact_excerpt_of_near_duplicate_is_attributed_to_that_duplicate(spark):
    texts = []
    for original in (random_words(f"quoted {n}", 400) for n in range(30)):
        variant = modify_words(original, *range(175, 230, 10))
        texts += [original, variant, variant[170:230], variant[170:230]]
    result = collect_by_id(
        remove_repeated_passages(
            make_docs_df(spark, list(enumerate(map(" ".join, texts))))
        )
    )
    for doc_id in (n for n in result if n % 4 >= 2):
        [match] = result[doc_id]["passages"]
        assert (result[doc_id]["text"], match["source_id"], match["similarity"]) == (
            "",
            doc_id // 4 * 4 + 1,
            1,
        )


def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(spark):
    rows = [
        (doc_id, f"in{doc_id} {random_text('everywhere', 60)} out{doc_id}")
        for doc_id in range(-5, 600)
    ]
    result = collect_by_id(remove_repeated_passages(make_docs_df(spark, rows)))
    assert result.pop(-5)["passages"] == []
    assert all(
        row["text"] == f"in{doc_id}  out{doc_id}" for doc_id, row in result.items()
    )
    assert {
        passage["source_id"] for row in result.values() for passage in row["passages"]
    } == {-5}


def test_exact_deduplication_matches_brute_force(spark):
    rng = random.Random(2)
    blocks = [[f"{block}.{i}" for i in range(rng.randint(3, 9))] for block in range(25)]
    texts = [
        [word for block in rng.sample(blocks, rng.randint(1, 8)) for word in block]
        for _ in range(150)
    ]
    config = PassageMatchConfig(min_words=10, shingle_words=3, threshold=1.0)
    result = collect_by_id(
        remove_repeated_passages(
            make_docs_df(spark, list(enumerate(map(" ".join, texts)))), config
        )
    )
    seen = set()
    for doc_id, words in enumerate(texts):
        ngrams = {i: tuple(words[i : i + 10]) for i in range(len(words) - 9)}
        removed_positions = {
            position
            for i, ngram in ngrams.items()
            if ngram in seen
            for position in range(i, i + 10)
        }
        assert result[doc_id]["text"].split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen |= set(ngrams.values())


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9100, dict(edge_case_rows())[9004])]
    result = collect_rows(
        remove_repeated_passages(
            make_docs_df(spark, rows, "passages", "start", "source")
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        [*set(edge_case_rows()), (9100, "")]
    )
    assert {(row["start"], row["source"]) for row in result} == {("extra", "extra")}
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0
