"""Strict JSON parsing of crawl lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roompulse.functions.binding import let

_FIELDS_SCHEMA = "struct<cate: string, name: string, hot: string>"
_ENVELOPE_SCHEMA = f"line_values array<{_FIELDS_SCHEMA}>, line_error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "line_error",
}

_INTEGER_PATTERN = r"^[+-]?\d+\z"
# Captures the sign, integer part, fraction and exponent.
_DECIMAL_PATTERN = r"^([+-]?)(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\z"
# In valid JSON, captures everything up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Matches the start of a parsed value whose numbers the parser may have reformatted.
_REFORMATTED_VALUE_PATTERN = r'^(?:["\[{]|-?\d+\.|0\z|-?Infinity)'


def is_blank(line_col: str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line_col, F.lit(" \t")) == ""


def _sentinel(line_col: str) -> Column:
    """Return a sentinel string that cannot occur in the line unless it contains its own hash."""
    return F.hex(F.xxhash64(line_col))


def _extract_raw_field(line_col: str, field: str) -> Column:
    """Extract a field from a valid line, preserving the original formatting of numbers.

    The parser converts fractional numbers to doubles. The few affected lines are therefore parsed
    again with every number quoted and wrapped in markers, which are then stripped.
    """
    start_marker, end_marker = (
        F.concat(F.lit(side), _sentinel(line_col), F.lit(side)) for side in "<>"
    )
    replacement = F.concat(
        F.lit('$1"'), start_marker, F.lit("$2"), end_marker, F.lit('"')
    )
    text = F.from_json(
        F.regexp_replace(line_col, F.lit(_NEXT_NUMBER_PATTERN), replacement),
        _FIELDS_SCHEMA,
    )[field]
    for marker in (
        F.concat(F.lit('"'), start_marker),
        F.concat(end_marker, F.lit('"')),
        start_marker,
        end_marker,
    ):
        text = F.replace(text, marker)
    return text


def _truncate_decimal(number: Column) -> Column:
    """Truncate a decimal string toward zero to a bigint, or null if invalid or out of range.

    Uses string operations to avoid rounding.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _DECIMAL_PATTERN, i) for i in range(1, 5)
    )
    point_position = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    # Cap the padding, since 20 extra zeros already overflow a bigint.
    num_digits = F.greatest(
        F.least(point_position, F.length(number) + 20), F.lit(0)
    ).cast("int")
    digits = F.rpad(F.concat(integer_part, fraction), num_digits, "0")
    return F.when(
        number.rlike(_DECIMAL_PATTERN),
        F.concat(sign, F.lit("0"), digits).try_cast("bigint"),
    )


def _parse_heat(text: Column, line_col: str) -> Column:
    """Parse `hot` as a bigint, removing commas and truncating any fraction; null if invalid."""
    digits, raw_digits = (
        F.replace(value, F.lit(","))
        for value in (text, _extract_raw_field(line_col, "hot"))
    )
    integer = F.when(digits.rlike(_INTEGER_PATTERN), digits.try_cast("bigint"))
    return integer.when(
        digits.rlike(_DECIMAL_PATTERN), let(raw_digits, _truncate_decimal)
    )


def parse_line_fields(line_col: str) -> Column:
    """Parse a line into four columns: `is_object` and the top-level `cate`, `name` and `hot`.

    `from_json` ignores anything after the first value, so the line is parsed as the middle element
    of an array, between two sentinels. Anything other than one complete value makes the array
    invalid or shifts a sentinel. A non-string `cate` or `name` is returned as its JSON text.

    The result is a single-row generator. With a plain column, each filter would reparse the line.
    """
    sentinel = _sentinel(line_col)

    def unpack_envelope(envelope: Column) -> Column:
        items = envelope["line_values"]
        first, fields, last = (F.get(items, index) for index in range(3))
        has_sentinels = (
            (F.size(items) == 3)
            & (first["name"] == sentinel)
            & (last["name"] == first["name"])
        )
        is_object = envelope["line_error"].isNull() & has_sentinels & fields.isNotNull()
        category, name = (
            F.when(
                fields[key].rlike(_REFORMATTED_VALUE_PATTERN),
                _extract_raw_field(line_col, key),
            ).otherwise(fields[key])
            for key in ("cate", "name")
        )
        return F.struct(
            is_object.eqNullSafe(True).alias("is_object"),
            category.alias("cate"),
            name.alias("name"),
            _parse_heat(fields["hot"], line_col).alias("hot"),
        )

    parts = (
        '{"line_values":[{"name":"',
        sentinel,
        '"},',
        F.col(line_col),
        ',{"name":"',
        sentinel,
        '"}]}',
    )
    envelope_json = F.concat(*map(F.lit, parts))
    return F.inline(
        F.transform(
            F.array(F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
            unpack_envelope,
        )
    )
