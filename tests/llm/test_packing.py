import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayline.llm import tokens
from quayline.llm.arrays import to_utf8_bytes
from quayline.llm.jobs import resolve_tokenizer_file
from quayline.llm.packing import assemble_sequences, pack_documents
from quayline.llm.tokens import Encoder
from tests.llm.corpora import make_docs_df, edge_case_rows, random_text, collect_rows

TEXT_FRAGMENTS = [
    *"aZs7.,!'  \n\n\t\r\x1c\x7f\x85\u00a0\u2003\u3000\u1680é€я😀",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    encoded = encoder.encode(to_utf8_bytes(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        assert (
            encoded.row(i).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoder_is_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokens, "SLOTS", 64)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 2000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    encoder = Encoder(tokenizer.to_str())
    for text in (
        random_text(seed % 7, seed * 37 % 300) + " q" + "z" * 900 * (seed % 2)
        for seed in range(60)
    ):
        assert (
            encoder.encode(to_utf8_bytes(pa.array([text]))).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_packing_is_contiguous_and_round_trips_every_row(spark):
    rows = [
        *edge_case_rows(),
        *((doc_id, random_text(doc_id, doc_id * 3)) for doc_id in range(40)),
    ]
    segments_df = pack_documents(
        make_docs_df(spark, rows, "ids", "start", "part"), resolve_tokenizer_file(), 64
    )
    position, unpacked = 0, []
    for segment in collect_rows(segments_df.orderBy("sequence_id", "offset")):
        assert divmod(position, 64) == (segment["sequence_id"], segment["offset"])
        assert (
            0 < segment["length"] == len(segment["ids"]) // 4 <= 64 - segment["offset"]
        )
        if segment["start"] == 0:
            unpacked.append((segment["doc_id"], segment["doc_tokens"], []))
        assert (segment["doc_id"], segment["start"]) == (
            unpacked[-1][0],
            len(unpacked[-1][2]),
        )
        unpacked[-1][2].extend(np.frombuffer(segment["ids"], "<u4").tolist())
        position += segment["length"]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in rows
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in unpacked) == Counter(
        expected
    )
    assert all(count == len(ids) for _, count, ids in unpacked)


@pytest.mark.parametrize("documents, last", [(11, [5] * 3 + [9] * 5), (12, [5] * 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    segments_df = pack_documents(
        make_docs_df(spark, [(doc_id, "") for doc_id in range(documents)]),
        resolve_tokenizer_file(),
        8,
        end_id=5,
    )
    sequences = collect_rows(
        assemble_sequences(segments_df, 8, pad_id=9).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences] == [
        [5] * 8,
        last,
    ]
    assert [segment["offset"] for segment in sequences[0]["boundaries"]] == list(
        range(8)
    )


def test_empty_table(spark):
    assert (
        pack_documents(make_docs_df(spark, []), resolve_tokenizer_file()).count() == 0
    )
