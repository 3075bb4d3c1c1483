"""Chat formatting for training text, with round-trip validation against the source turns.

    conversation = { opener role separator text closer }

Each turn is rendered, parsed back and compared with its source. On a mismatch it is retried at a stricter
escape level, so ordinary text stays verbatim and content cannot inject a fake turn.
Everything here is implemented as column expressions.
"""

from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    inline,
    instr,
    left,
    lit,
    octet_length,
    raise_error,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from quayline.llm.corpus import bind_once

_TURNS_TYPE = "array<struct<role: string, text: string>>"


def _escape(character: str) -> str:
    return f"\\{{{ord(character):x}}}"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


@dataclass(frozen=True)
class ChatTemplate:
    r"""The three delimiters (control strings) of the chat grammar. Content characters are escaped as `\{hex}`."""

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"

    def __post_init__(self):
        if any(
            not delimiter or delimiter[0] in "\\{}0123456789abcdef"
            for delimiter in astuple(self)
        ):
            raise ValueError(
                "a control string must start with a character that escapes do not use"
            )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) turns, with null for each malformed segment."""
        closer_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.closer
        )

        def parse_segments(segments: Column) -> Column:
            closed_turns = transform(
                F.slice(segments, 1, size(segments) - 1), self._parse_turn
            )
            return concat(
                closed_turns,
                array_repeat(lit(None), (element_at(segments, -1) != "").cast("int")),
            )

        return bind_once(split(formatted, closer_pattern), parse_segments).cast(
            _TURNS_TYPE
        )

    def unescape(self, content: Column) -> Column:
        """Decode the escape sequences in formatted content."""
        return _replace_all(
            content,
            [
                (_escape(character), character)
                for character in reversed(self._reserved())
            ],
        )

    def spell(self, role: Column, text: Column) -> Column:
        """Render a turn as (head, body, escapes), where `escapes` is the lowest escape level that round-trips."""
        expected = array(struct(role.alias("role"), text.alias("text")))

        def keep_if_round_trips(candidate: Column) -> Column:
            return when(
                self.parse(
                    concat(candidate["head"], candidate["body"], lit(self.closer))
                )
                == expected,
                candidate,
            )

        escape_levels = zip(
            self._levels(*astuple(self)), self._levels(self.opener, self.closer)
        )
        candidates = [
            struct(
                concat(
                    lit(self.opener),
                    _replace_all(role, role_escapes),
                    lit(self.separator),
                ).alias("head"),
                _replace_all(text, text_escapes).alias("body"),
                lit(level).alias("escapes"),
            )
            for level, (role_escapes, text_escapes) in enumerate(escape_levels)
        ]
        return coalesce(
            *(bind_once(candidate, keep_if_round_trips) for candidate in candidates),
            self.refusal(),
        )

    def refusal(self) -> Column:
        """Return an expression that raises an error for conflicting delimiters, which escaping cannot resolve."""
        return raise_error(
            f"{self} is ambiguous: its text does not read back as the source"
        )

    def _parse_turn(self, segment: Column) -> Column:
        content = substr(segment, lit(len(self.opener) + 1))
        separator_pos = instr(content, self.separator)
        turn = struct(
            self.unescape(left(content, separator_pos - 1)).alias("role"),
            self.unescape(substr(content, separator_pos + len(self.separator))).alias(
                "text"
            ),
        )
        return when(
            segment.startswith(self.opener)
            & (separator_pos > 0)
            & ~content.contains(self.opener),
            turn,
        )

    def _reserved(self) -> list[str]:
        return list(
            dict.fromkeys(["\\", *(delimiter[0] for delimiter in astuple(self))])
        )

    def _levels(self, *delimiters: str) -> list[list[tuple[str, str]]]:
        """Return the replacements per escape level: none, delimiters, backslashes too, all reserved characters."""
        delimiter_escapes = [
            (delimiter, _escape(delimiter[0]) + delimiter[1:])
            for delimiter in delimiters
        ]
        char_escapes = [
            (character, _escape(character)) for character in self._reserved()
        ]
        return [
            [],
            delimiter_escapes,
            [char_escapes[0], *delimiter_escapes],
            char_escapes,
        ]


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each (conv_id, turn, role, text) row independently, without a shuffle, adding head, body and escapes.

    A null role or text is treated as empty. Other columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    filled_df = turns.select("conv_id", "turn", role, text)
    return filled_df.select(
        "*", inline(array(template.spell(col("role"), col("text"))))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learned_role: str = "assistant",
) -> DataFrame:
    """Return one row per conv_id with its `formatted` text, `loss_spans` and number of `escaped_turns`.

    `loss_spans` holds the 0-based (start, length), in UTF-8 bytes, of the text of each `learned_role` turn.
    Turns are ordered by `turn` with nulls last, then by role and text; duplicate rows are kept as repeated
    turns. A null role or text is treated as empty, and rows with a null conv_id form one conversation. Each
    conversation becomes one string, so it must fit in a single row; `format_turns` has no such limit.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    rendered = concat("head", "body", lit(template.closer))
    turn_offset = F.sum(octet_length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        (coalesce(turn_offset, lit(0)) + octet_length("head")).alias("start"),
        octet_length("body").alias("length"),
    )
    turn_struct = struct(
        row_number().over(turn_window).alias("place"),
        rendered.alias("rendered"),
        struct("role", "text").alias("source"),
        when(col("role") == learned_role, span).alias("span"),
    )
    numbered_df = format_turns(turns, template).select(
        "conv_id", "escapes", turn_struct.alias("part")
    )
    conversations_df = numbered_df.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts"),
        count_if(col("escapes") > 0).alias("escaped_turns"),
    )
    validated_text = bind_once(
        array_join("parts.rendered", ""),
        lambda text: when(template.parse(text) == col("parts.source"), text).otherwise(
            template.refusal()
        ),
    )
    return conversations_df.select(
        "conv_id",
        validated_text.alias("formatted"),
        array_compact("parts.span").alias("loss_spans"),
        "escaped_turns",
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated in order without a separator."""

    def extract_spans(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substr(encoded, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return array_join(
        transform(
            bind_once(formatted.cast("binary"), extract_spans), template.unescape
        ),
        "",
    )
