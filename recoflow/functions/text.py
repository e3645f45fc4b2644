"""Text column expressions: splitting, trimming, integer parsing and normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns anchor with \A and \z: in Java regular expressions "$" also matches
# before a final line terminator, which would strip too much.
# Characters Java's String.trim removes: every code point up to U+0020.
_CONTROL_OR_SPACE = "[\\x00-\\x20]"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
_INT_LITERAL = "\\A[+-]?[0-9]+\\z"


def java_split(col: Column, sep: str) -> Column:
    """Split at a single-character separator the way Java's ``String.split`` does.

    Leading and inner empty fields are kept, trailing empty fields are dropped;
    an empty string gives one empty field and a string of only separators none.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a single-character separator")
    pattern = re.escape(sep)
    stripped = F.rtrim(col, F.lit(sep))
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def java_trim(col: Column) -> Column:
    """Trim every character up to U+0020 from both ends, as Java's ``String.trim``."""
    return F.regexp_replace(col, f"\\A{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def collapse_whitespace(col: Column) -> Column:
    """Replace each run of white space (space, tab, line breaks) by one space."""
    return F.regexp_replace(col, _WHITESPACE_RUN, " ")


def strip_spaces(col: Column) -> Column:
    """Remove spaces (U+0020 only) at both ends."""
    return F.regexp_replace(col, "\\A +| +\\z", "")


def parse_int32(col: Column) -> Column:
    """An optionally signed decimal integer that fits 32 bits signed, else null."""
    return F.when(col.rlike(_INT_LITERAL), col.try_cast("int"))


def field(arr: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when the array is shorter."""
    return F.get(arr, index)


def field_or_default(arr: Column, index: int, type_name: str, default) -> Column:
    """Field ``index`` of a split line as ``type_name``, or ``default`` when the
    field is missing or does not parse (integers must fit the type)."""
    raw = F.get(arr, index)
    if type_name in ("int", "bigint"):
        value = F.when(raw.rlike(_INT_LITERAL), raw.try_cast(type_name))
    else:
        value = raw.try_cast(type_name)
    return F.coalesce(value, F.lit(default).cast(type_name))


def normalize_text(col: Column, lower: bool = True, strip_quotes: bool = True,
                   collapse: bool = True, trim: bool = True) -> Column:
    """Normalise text for matching; each step can be switched off.

    In order: lower-case, remove double quotes, collapse white-space runs to one
    space, trim spaces at both ends.  Null stays null.
    """
    out = col
    if lower:
        out = F.lower(out)
    if strip_quotes:
        out = F.replace(out, F.lit('"'), F.lit(""))
    if collapse:
        out = collapse_whitespace(out)
    if trim:
        out = strip_spaces(out)
    return out


def tokenize(col: Column) -> Column:
    """Split text into tokens at single spaces (U+0020), keeping case.

    Double spaces give empty tokens; trailing empty tokens are dropped.
    """
    return java_split(col, " ")
