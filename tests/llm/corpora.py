"""Small synthetic test corpora, with helpers to build DataFrames and collect results."""

import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_ASCII_LOWERCASE_MAP = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
_SYLLABLES = ["ka", "Ro", "mi", "tö", "лу", "ße", "na", "vi", "do", "se", "海", "pu"]


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def edge_case_rows():
    """Return rows with null, empty, blank and very long texts, and null, extreme and duplicate ids."""
    return [
        (-(2**63), random_text("lowest", 70)),
        (2**63 - 1, random_text("highest", 70)),
        (None, random_text("nameless", 70)),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "\n".join(random_text(f"long {line}", 10) for line in range(6000))),
        (9005, "x" * 100_000),
        (9006, random_text("twice", 70)),
        (9006, random_text("twice", 70)),
        (9007, "\x00 \u00a0 😀\x0bend\u2028"),
    ]


def make_docs_df(spark, rows, *extra_columns):
    """Build a three-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns | extra)).repartition(3)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_rows(df)}


def assert_no_python_udfs(plans):
    assert plans and not [
        plan for plan in plans if re.search("Python|Pandas|Arrow", plan)
    ]
