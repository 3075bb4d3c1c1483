"""All turns in these tests are synthetic, and many are deliberately adversarial."""

import random

import pytest
from pyspark.sql.functions import col, lit

from quayline.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_turns,
    extract_loss_text,
)
from tests.llm.corpora import assert_no_python_udfs, collect_by_id

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_and_collect(turns_df, template=ChatTemplate()):
    text = col("formatted")
    columns = {
        "turns": template.parse(text),
        "learned": extract_loss_text(text, col("loss_spans"), template),
    }
    return collect_by_id(
        format_conversations(turns_df, template).withColumns(columns), "conv_id"
    )


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "\n", "<|end|>\n"),
        ChatTemplate("[[", "]]", "\n\n"),
    ],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opener,
        template.separator,
        template.closer,
        *"\\#<:[] \n😀",
        "\\{23}",
        "\\{5c}",
        "{3c}",
        "ok",
    ]

    def random_string(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows = [
        (
            *divmod(i, 3),
            rng.choice(["user", "assistant", random_string(3)]),
            random_string(7),
        )
        for i in range(900)
    ]
    result = format_and_collect(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA), template
    )
    for conv_id in range(300):
        turns = [
            {"role": role, "text": text}
            for _, _, role, text in rows[3 * conv_id : 3 * conv_id + 3]
        ]
        assert result[conv_id]["turns"] == turns
        assert result[conv_id]["learned"] == "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )


def test_content_is_minimally_escaped(spark):
    expected = {
        r"C:\dir #1 <b>: fine": (0, r"C:\dir #1 <b>: fine"),
        r"C:\dir </turn>": (1, r"C:\dir \{3c}/turn>"),
        r"\{23} #1": (2, r"\{5c}{23} #1"),
    }
    formatted = collect_by_id(
        format_turns(
            spark.createDataFrame([(1, 0, "user", text) for text in expected], SCHEMA)
        ),
        "text",
    )
    assert {
        text: (row["escapes"], row["body"]) for text, row in formatted.items()
    } == expected


def test_parser_returns_null_for_malformed_turns(spark):
    text = "### user: a</turn>stray</turn>### user: b ### assistant: c</turn>### user: open"
    turns = spark.range(1).select(ChatTemplate().parse(lit(text))).first()[0]
    assert [turn and tuple(turn) for turn in turns] == [("user", "a"), None, None, None]


def test_handles_edge_case_rows(spark):
    long_text = "</turn> é" * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    tied_rows = [(1, 1, "user", text) for text in "baa"]
    turns_df = spark.createDataFrame(rows + tied_rows, SCHEMA).selectExpr(
        "*", "1 AS head", "2 AS formatted"
    )
    result = format_and_collect(turns_df)
    assert result[1]["formatted"] == "### : </turn>" + "".join(
        f"### user: {t}</turn>" for t in ("a", "a", "b", "last")
    )
    assert (result[1]["learned"], result[None]["learned"]) == ("", long_text)
    assert format_and_collect(turns_df.limit(0)) == {}
    assert_no_python_udfs(
        [format_conversations(turns_df)._jdf.queryExecution().executedPlan().toString()]
    )


def test_template_rejects_delimiter_that_conflicts_with_escape_syntax():
    with pytest.raises(ValueError):
        ChatTemplate(closer="\\end")
