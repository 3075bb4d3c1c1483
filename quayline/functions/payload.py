"""Parse a change's JSON payload and validate it against the declared column types.

Spark's casts accept whitespace, exponents and partial dates. The feed format does not,
so a value must match its type's pattern before it is cast.
"""

from pyspark.sql import DataFrame

from quayline.sources.rules import Field

# Regex that a payload value of each type must match.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"true|false",
}


def with_parsed_payload(changes_df: DataFrame) -> DataFrame:
    """Add `sent`, the payload as a map of strings; null unless the payload is exactly one valid JSON object."""
    # from_json ignores text after the object's closing brace. Wrapping it in an array makes that a parse error.
    parse_expr = "from_json('[' || payload || ', {}]', 'array<map<string,string>>', map('allowSingleQuotes', 'false'))"
    # Using a generator stops the optimizer from inlining the parse into every downstream filter that references it.
    parsed_df = changes_df.selectExpr("*", f"explode(array({parse_expr})) AS _objects")
    return parsed_df.selectExpr(
        "* EXCEPT (_objects)", "if(size(_objects) = 2, _objects[0], NULL) AS sent"
    )


def has_field(field: Field) -> str:
    """Return a predicate for whether the payload contains the field, even with a null value."""
    return f"map_contains_key(sent, '{field.name}')"


def cast_field_value(field: Field) -> str:
    """Cast the payload value to the field's type and scale. Only meaningful where `get_validation_error` is null.

    An insert that omits the field gets its declared default.
    """
    value_expr = f"sent['{field.name}']"
    if field.default is not None:
        value_expr = f"if(op = 'insert' AND NOT {has_field(field)}, '{field.default}', {value_expr})"
    return f"try_cast({value_expr} AS {field.type})"


def get_validation_error(field: Field, value_expr: str | None = None) -> str:
    """Validate `value_expr` (default: the payload value), yielding TOO_LONG, BAD_FORMAT, NUMERIC_OVERFLOW or null."""
    value_expr = value_expr or f"sent['{field.name}']"
    if field.type == "string":
        return f"if(length({value_expr}) > {field.limit}, 'TOO_LONG', NULL)"
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    cast_error_code = "BAD_FORMAT" if field.type == "date" else "NUMERIC_OVERFLOW"
    return rf"""CASE
        WHEN {value_expr} NOT RLIKE r'\A({pattern})\z' THEN 'BAD_FORMAT'
        WHEN {value_expr} IS NOT NULL AND try_cast({value_expr} AS {field.type}) IS NULL THEN '{cast_error_code}'
    END"""


def needs_rounding(field: Field, value_expr: str) -> str:
    """Return a predicate for whether `value_expr` has a non-zero digit beyond the field's scale."""
    if not field.type.startswith("decimal"):
        return "false"
    scale = field.type.rstrip(")").partition(",")[2]
    return rf"{value_expr} RLIKE r'\.[0-9]{{{scale}}}0*[1-9]'"
