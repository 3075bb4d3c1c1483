import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod

from quayline.llm import scoring
from quayline.llm.ppm import compute_log_probabilities
from tests.llm.corpora import (
    WORD_PATTERN,
    collect_by_id,
    make_docs_df,
    lower,
    edge_case_rows,
    random_text,
    collect_rows,
)


class ReferencePPMModel:
    """Byte-level reference implementation of PPM (escape method C, with exclusion)."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for (context, byte), count in self.events(text).items():
                for start in range(order + 1):
                    self.trie[context[start:]][byte] += count

    def events(self, text):
        padded = b"\xff" * self.order + lower(text).encode() + b"\xfe"
        return Counter(
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        )

    def probability(self, context, byte):
        prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.trie[context[start:]].items()
                if symbol not in excluded
            }
            if counts:
                prob *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return prob
            excluded |= counts.keys()
        return prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in self.events(text).items()
        )


@pytest.mark.parametrize("order", [0, 4, 6])
def test_unigram_and_ppm_scores_match_reference_models(spark, monkeypatch, order):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 40_000)
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, random_text(doc_id, doc_id) + " Quiz?" * (doc_id % 5))
            for doc_id in range(40)
        ),
    ]
    docs_df = make_docs_df(spark, rows, "block", "score", "held_out")
    result = collect_rows(
        scoring.score_documents(docs_df, pmod("doc_id", lit(3)) == 1, order)
    )

    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3 != 1]
    model = ReferencePPMModel(train_texts, order)
    counts = Counter(
        token
        for text in train_texts
        for token in [*WORD_PATTERN.findall(lower(text)), None]
    )
    expected = []
    for doc_id, text in rows:
        token_freqs = [
            counts[token] for token in [*WORD_PATTERN.findall(lower(text)), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_freqs
        )
        expected.append(
            (
                doc_id or 0,
                len(token_freqs),
                sum(map(bool, token_freqs)),
                counts.total(),
                base_score,
                model.score(text),
            )
        )
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    actual = sorted(
        (row["doc_id"] or 0, *(row[name] for name in columns)) for row in result
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]


def test_each_block_is_shuffled_once_into_its_own_partition(spark):
    scores_df = scoring.score_documents(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), lit(False)
    )
    plan = scores_df._jdf.queryExecution().executedPlan().toString().lower()
    assert (
        plan.count("exchange ")
        == plan.count("exchange shufflepartitionidpassthrough")
        == 2
    )


def test_byte_probabilities_sum_to_one_per_context(spark):
    counts = {
        context + bytes([byte]): 0
        for context in (b"ab", b"zb", b"zz")
        for byte in range(256)
    }
    counts |= {b"abc": 3, b"abd": 1, b"bbe": 2, b"ccf": 5}
    ngrams_df = spark.createDataFrame(
        [(int.from_bytes(gram), n) for gram, n in counts.items()],
        "gram bigint, n bigint",
    )
    totals = Counter()
    for gram, log_probability in compute_log_probabilities(ngrams_df, 2).collect():
        totals[gram.to_bytes(3)[:2]] += 10**log_probability
    assert [totals[context] for context in (b"ab", b"zb", b"zz")] == pytest.approx(
        [1, 1, 1]
    )


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    row = collect_by_id(
        scoring.score_documents(make_docs_df(spark, [(1, "a b")]), lit(True))
    )[1]
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["bits_per_byte"] == pytest.approx(8)
    assert scoring.score_documents(make_docs_df(spark, []), lit(False)).count() == 0
