"""Null-safe column expressions for text with literal delimiters."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"
UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_LINE_BREAK_ESCAPES = (("%", "%25"), ("\r", "%0D"), ("\n", "%0A"))


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps rows with nulls."""
    return F.coalesce(condition, F.lit(False))


def pieces(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields."""
    return F.split(text, re.escape(separator), -1)


def split_padded_fields(text: Column | str) -> Column:
    """Split a line into fields separated by any number of spaces and tabs."""
    return F.array_remove(pieces(F.replace(text, F.lit("\t"), F.lit(" ")), " "), "")


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return F.when(
        to_column(text).rlike(UNSIGNED_INT_PATTERN), to_column(text).try_cast("bigint")
    )


def parse_unsigned_decimal(text: Column | str) -> Column:
    """Parse digits with an optional fraction as a double; return null for signs, exponents and other input."""
    return F.when(
        to_column(text).rlike(UNSIGNED_DECIMAL_PATTERN),
        to_column(text).try_cast("double"),
    )


def to_string_or_default(value: Column | str, default: str) -> Column:
    """Cast to string, replacing null with ``default``."""
    return F.coalesce(to_column(value).cast("string"), F.lit(default))


def null_if(text: Column | str, placeholder: str) -> Column:
    """Replace a file format's missing-value placeholder with null."""
    return F.nullif(text, F.lit(placeholder))


def concat_non_null(values: Column | str, separator: str = ",") -> Column:
    """Join the non-null array elements into a string; return null if there are none."""
    return F.when(
        F.array_max(values).isNotNull(),
        F.concat_ws(separator, to_column(values).cast("array<string>")),
    )


def escape_line_breaks(text: Column | str) -> Column:
    """Percent-encode line breaks, so that a file of these values can be split at any line boundary."""
    for character, escaped in _LINE_BREAK_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return text


def unescape_line_breaks(text: Column | str) -> Column:
    """Decode text encoded by ``escape_line_breaks``."""
    for character, escaped in reversed(_LINE_BREAK_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(character))
    return text


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Compute integer floor division, exact over the whole bigint range."""
    value, divisor = to_column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single literal, regardless of the number of elements."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
