"""Resolve a route's endpoints to the legs it covers without a range join.

A route covers the port calls whose ids lie in [fromport, toport). Call ids have arbitrary gaps and
a route's endpoints may not exist, so each endpoint is mapped to its *stop*: the number of calls
with a lower id. Stops are contiguous, so counting legs is a subtraction, listing them is a
sequence, and every downstream join is an equi-join.

The index stores one bitmap word per 64 ids, so it is much smaller than the calls table.

A mistyped endpoint can make a route cover most calls, so requests are decomposed into *spans* rather
than individual legs: aligned ranges of 1, 16, 256, ... stops. A route needs at most 30 spans per size.
"""

from copy import copy

from pyspark.sql import DataFrame

from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.running import BLOCK_SIZE, with_lag, with_prefix_sum
from quayline.operators.scratch import materialize, materialize_with_metrics

_MAX_LEGS_PER_ARRAY = 2**16


def _word_index(call_column: str) -> str:
    return f"shiftright({call_column}, 6)"


def _bit_mask(call_column: str) -> str:
    return f"shiftleft(1L, int({call_column} & 63))"


def _stop_index(call_column: str) -> str:
    not_indexed_expr = f"if({call_column} IS NULL, NULL, raise_error('this route was not among those the index was built for'))"
    return f"coalesce(_calls_before, {not_indexed_expr}) + bit_count(_bitmap & ~shiftleft(-1L, int({call_column} & 63)))"


class RouteIndex:
    """Bitmap index that maps routes to positions in `calls`. Covers the endpoints that occur in `route_dfs`."""

    def __init__(self, calls: DataFrame, *route_dfs: DataFrame):
        call_bits_df = calls.selectExpr(
            f"{_word_index('numberincruise')} AS _word",
            f"{_bit_mask('numberincruise')} AS bit",
        )
        endpoint_dfs = [
            df.selectExpr(
                f"explode(array({_word_index('fromport')}, {_word_index('toport')})) AS _word",
                "0L AS bit",
            )
            for df in route_dfs
        ]
        words_df = aggregate_by(
            union_all([call_bits_df, *endpoint_dfs]).where("_word IS NOT NULL"),
            ["_word"],
            _bitmap="bit_or(bit)",
        )
        words_df, min_word, max_word = materialize_with_metrics(
            words_df, "coalesce(min(_word), 0)", "coalesce(max(_word), 0)"
        )
        fits_one_block = max_word - min_word < BLOCK_SIZE
        index_df = with_prefix_sum(
            words_df,
            "bit_count(_bitmap)",
            f"_word - ({min_word})",
            "_calls_before",
            one_block=fits_one_block,
        )
        self._words = index_df if fits_one_block else materialize(index_df)
        self._calls = calls

    def locate(self, routes_df: DataFrame) -> DataFrame:
        """Add `first_stop`, the leg count `legs`, and `ends_known` (whether both endpoints are existing calls)."""
        return self._place(self._place(routes_df, "fromport"), "toport").selectExpr(
            "* EXCEPT (fromport_stop, toport_stop, fromport_known, toport_known)",
            "fromport_stop AS first_stop",
            "greatest(toport_stop - fromport_stop, 0) AS legs",
            "fromport_known AND toport_known AS ends_known",
        )

    def stops(self) -> DataFrame:
        """Return every call with its `stop`. The call id becomes `leg`, as a leg is identified by its departure call."""
        other_columns = [
            column for column in self._calls.columns if column != "numberincruise"
        ]
        indexed_df = self._place(self._calls, "numberincruise")
        return indexed_df.selectExpr(
            "numberincruise_stop AS stop", "numberincruise AS leg", *other_columns
        )

    def _place(self, df: DataFrame, call_column: str) -> DataFrame:
        return (
            df.selectExpr("*", f"{_word_index(call_column)} AS _word")
            .join(self._words, "_word", "left")
            .selectExpr(
                "* EXCEPT (_word, _bitmap, _calls_before)",
                f"{_stop_index(call_column)} AS {call_column}_stop",
                f"coalesce(_bitmap & {_bit_mask(call_column)} != 0, false) AS {call_column}_known",
            )
        )


class StaticRouteIndex:
    """Index of `calls` that is built once and supports arbitrary route endpoints, for use in streaming.

    Each bitmap also covers the gap of unused ids before it, and is keyed by one or two aligned
    buckets whose size depends on the length of that gap.
    """

    def __init__(self, calls: DataFrame):
        self.whole = RouteIndex(
            calls,
            calls.sparkSession.sql(f"SELECT {2**63 - 1} AS fromport, NULL AS toport"),
        )
        gaps_df = with_lag(self.whole._words, "_word", "_word", "_previous").selectExpr(
            "*",
            f"coalesce(_previous + 1, {-(2**57)}) AS _first",
            "if(_first = _word, 0, 4 * length(hex(_word - _first))) AS _bits",
        )
        buckets_expr = "explode(sequence(shiftright(_first, _bits), shiftright(_word, _bits))) AS _cell"
        self._gaps, size_mask = materialize_with_metrics(
            gaps_df.selectExpr("*", buckets_expr), "bit_or(shiftleft(1L, _bits))"
        )
        self._sizes = ", ".join(
            str(bits) for bits in range(64) if size_mask >> bits & 1
        )

    def covering(self, *route_dfs: DataFrame) -> RouteIndex:
        """Return an index that can `locate` the routes in `route_dfs`, with its size bounded by theirs."""
        endpoint_words_expr = f"explode(array({_word_index('fromport')}, {_word_index('toport')})) AS _asked"
        endpoint_words_df = materialize(
            union_all(df.selectExpr(endpoint_words_expr) for df in route_dfs).distinct()
        )
        lookups_df = endpoint_words_df.selectExpr(
            "*", f"explode(array({self._sizes})) AS _bits"
        )
        candidates_df = lookups_df.selectExpr(
            "*", "shiftright(_asked, _bits) AS _cell"
        ).join(self._gaps, ["_bits", "_cell"])
        words_df = candidates_df.where("_asked BETWEEN _first AND _word").selectExpr(
            "if(_asked = _word, _bitmap, 0) AS _bitmap",
            "_asked AS _word",
            "_calls_before",
        )
        index = copy(self.whole)
        index._words = materialize(words_df)
        return index


def explode_legs(located_df: DataFrame) -> DataFrame:
    """Explode located routes into one row per leg with its `stop`. Long routes are chunked to bound array size."""
    last_stop_expr = "first_stop + legs - 1"
    chunks_expr = f"explode(if(legs > 0, sequence(first_stop, {last_stop_expr}, {_MAX_LEGS_PER_ARRAY}), NULL)) AS _part"
    stops_expr = f"explode(sequence(_part, least(_part + {_MAX_LEGS_PER_ARRAY - 1}, {last_stop_expr}))) AS stop"
    return located_df.selectExpr("*", chunks_expr).selectExpr(
        "* EXCEPT (_part)", stops_expr
    )


def explode_spans(located_df: DataFrame) -> DataFrame:
    """Explode located routes into one row per `span`. Each stop of a route lies in exactly one of its spans."""

    def build_spans_expr(start: str, end: str) -> str:
        return f"if({start} < {end}, sequence(16 * {start} + _tier, 16 * {end} - 16 + _tier, 16), array())"

    tiers_df = located_df.selectExpr(
        "*", "explode(if(legs > 0, sequence(0, length(hex(legs)) - 1), NULL)) AS _tier"
    )
    # The route fully covers buckets [_low, _high) of a tier; those in [_up, _down) roll up into the next tier.
    bounds_df = tiers_df.selectExpr(
        "*",
        "-shiftright(-first_stop, 4 * _tier) AS _low",
        "shiftright(first_stop + legs, 4 * _tier) AS _high",
        "least((_low + 15) & -16, _high) AS _up",
        "greatest(_high & -16, _up) AS _down",
    )
    return bounds_df.selectExpr(
        *located_df.columns,
        f"explode({build_spans_expr('_low', '_up')} || {build_spans_expr('_down', '_high')}) AS span",
    )


def explode_enclosing_spans(
    df: DataFrame, stop_column: str, max_legs: int | None
) -> DataFrame:
    """Explode each row into one row per `span` containing its stop, to join with routes of up to `max_legs` legs."""
    span_exprs = (
        f"16 * shiftright({stop_column}, {4 * tier}) + {tier}"
        for tier in range(len(f"{max_legs or 0:x}"))
    )
    return df.selectExpr("*", f"explode(array({', '.join(span_exprs)})) AS span")
