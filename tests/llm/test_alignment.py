from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayline.llm import jobs
from quayline.llm.alignment import (
    align_tokens,
    count_token_links,
    find_shared_boundaries,
    summarize_alignments,
    explode_token_groups,
)
from quayline.llm.arrays import Ragged, sizes_to_offsets, to_utf8_bytes
from quayline.llm.corpus import read_table
from quayline.llm.tokens import SentencePieceEncoder
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, edge_case_rows

TEXT_FRAGMENTS = [
    *"aZs7.,;'   \n\t\r\x00 ▁сé€😀",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def files():
    return jobs.resolve_tokenizer_file(), jobs.resolve_tokenizer_file(
        name="piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def pieces(files):
    return SentencePieceProcessor(model_file=files[1])


@pytest.fixture(scope="module")
def piece_encoder(files):
    return SentencePieceEncoder(Path(files[1]).read_bytes())


@pytest.fixture(scope="module")
def plain_groups(files, pieces):
    """Return a reference function that groups a text's tokens by intersecting both tokenizers' end offsets."""
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = pieces.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if pieces.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def split_at_boundaries(ids, ends, boundaries):
        stops = [
            position for position, end in enumerate(ends, start=1) if end in boundaries
        ]
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    def group_tokens(text):
        b_ids = pieces.encode(text or "")
        if not text or b"".join(map(token_to_bytes, b_ids)) != f" {text}".encode():
            return []
        a = tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends = list(accumulate(map(len, a.tokens)))
        b_ends = list(accumulate(len(token_to_bytes(token_id)) for token_id in b_ids))
        boundaries = set(a_ends) & set(b_ends)
        return list(
            zip(
                split_at_boundaries(a.ids, a_ends, boundaries),
                split_at_boundaries(b_ids, b_ends, boundaries),
                strict=True,
            )
        )

    return group_tokens


def reference_summaries(rows, group_tokens):
    aligned = [(doc_id, group_tokens(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            sha256(serialized.encode()).hexdigest() if groups else "",
        )


@given(
    st.lists(
        st.lists(st.sampled_from(["", "a", "a", "b", "b", "ab"]), max_size=60),
        max_size=4,
    )
)
def test_shared_boundaries_match_common_end_offsets(texts):
    texts = [markers and [*markers, "ab"] for markers in texts]

    def get_token_sizes(side):
        rows = [
            np.diff(
                [
                    0,
                    *(
                        offset
                        for offset, marker in enumerate(markers, start=1)
                        if side in marker
                    ),
                ]
            )
            for markers in texts
        ]
        return Ragged(
            np.array([size for row in rows for size in row], np.int64),
            sizes_to_offsets(list(map(len, rows))),
        )

    for side, is_boundary in zip(
        "ab", find_shared_boundaries(get_token_sizes("a"), get_token_sizes("b"))
    ):
        assert is_boundary.tolist() == [
            marker == "ab" for markers in texts for marker in markers if side in marker
        ]


@settings(max_examples=800)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=25).map("".join),
        max_size=4,
    )
)
def test_cached_encoder_matches_sentencepiece_ids(piece_encoder, pieces, texts):
    encoded = piece_encoder.encode(
        to_utf8_bytes(pa.array([f" {text}" for text in texts], pa.string()))
    )
    assert [encoded.row(row).tolist() for row in range(len(texts))] == [
        pieces.encode(text) for text in texts
    ]


def test_job_matches_reference(spark, sample, plain_groups):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        jobs.token_alignments(spark, sample), reference_summaries(rows, plain_groups)
    )


def test_groups_and_link_counts(spark, files, plain_groups):
    rows = [
        (1, "Unbelievably, 12345 naïve 😀s"),
        (2, "a <|endoftext|> and <s>"),
        (3, None),
        (4, "15 25"),
    ]
    aligned = align_tokens(make_docs_df(spark, rows), *files)
    groups = [
        (doc_id, position, *group)
        for doc_id, text in rows
        for position, group in enumerate(plain_groups(text))
    ]
    assert_same_rows(explode_token_groups(aligned), groups)
    counts = Counter((a[-1], b[-1]) for _, _, a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    top_link_b_ids = [b for (_, b), count in counts.items() if count == max_counts[b]]
    assert len(top_link_b_ids) > len(set(top_link_b_ids))
    assert_same_rows(
        count_token_links(aligned),
        [(a, b, count, count == max_counts[b]) for (a, b), count in counts.items()],
    )


def test_handles_edge_case_rows(spark, files, plain_groups):
    rows = [
        *edge_case_rows(),
        (1, "a mark ▁ that the pieces spell as a space"),
        (2, " "),
        (3, "  two  spaces  "),
    ]
    result = summarize_alignments(
        align_tokens(make_docs_df(spark, rows, "a_ids", "n_a", "count"), *files)
    )
    assert_same_rows(result, reference_summaries(rows, plain_groups))
    assert_same_rows(
        result.where("n_a = 0"),
        [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (None, 1, 9001, 9002)],
    )
    for minimal_rows in ([], [(1, None)]):
        assert summarize_alignments(
            align_tokens(make_docs_df(spark, minimal_rows), *files)
        ).count() == len(minimal_rows)
