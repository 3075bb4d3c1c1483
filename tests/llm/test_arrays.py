import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quayline.llm.arrays import Words, iter_slices, to_utf8_bytes
from tests.llm.corpora import WORD_PATTERN, lower

TEXTS = st.lists(
    st.none() | st.text("abAZ[@é海\x00 \n\t\x0b\u00a0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    shingles = Words(
        to_utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    ).shingles(width)
    pairs = set()
    for row, text in enumerate(texts):
        words = WORD_PATTERN.findall(lower(text))
        expected = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(expected, shingles.row(row).tolist(), strict=True))
        assert shingles.distinct().sizes[row] == len(set(expected))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({shingle_hash for _, shingle_hash in pairs})
    )


@given(TEXTS)
def test_slices_contain_each_row_exactly_once(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for batch_slice in iter_slices(batch, "text", size=100)
        for text in batch_slice["text"].to_pylist()
    ] == texts
