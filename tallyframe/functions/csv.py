"""Expressions for parsing and validating individual CSV lines.

Spark's CSV reader accepts stray quotes and padded numbers and cannot report which line failed
to parse. Jobs that must quarantine such lines read text and use these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from tallyframe.functions.arrays import has_no_nulls

_BYTE_ORDER_MARK = "\ufeff"

# One RFC 4180 field. The possessive quantifiers keep matching linear on lines of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# Column types from narrowest to widest; each accepts every value that the earlier ones do.
COLUMN_TYPES = ("int", "bigint", "double", "string")


def clean_line(line: Column) -> Column:
    """Strip a leading byte order mark and a trailing carriage return."""
    needs_strip = line.startswith(_BYTE_ORDER_MARK) | line.endswith("\r")
    stripped = regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")
    return when(needs_strip, stripped).otherwise(line)


def is_well_quoted(line: Column) -> Column:
    """Return whether the line is one complete record with valid RFC 4180 quoting."""
    return ~line.contains('"') | line.rlike(_RECORD)


def _fields(line: Column, quoted_fields: Column) -> Column:
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def _split_quoted(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def raw_fields(line: Column) -> Column:
    """Split a record into fields, preserving quotes; return null if the quoting is malformed."""
    return _fields(line, _split_quoted(line))


def unquoted_fields(line: Column) -> Column:
    """Split a record into unquoted field values; return null if the quoting is malformed."""
    return _fields(line, transform(_split_quoted(line), _unquote))


def as_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits; return null for any other text.

    Padding is the only invalid input the cast accepts, so checking both end characters is enough.
    """
    is_unpadded = (
        (text >= "+") & (text < ":") & substring(text, -1, 1).between("0", "9")
    )
    return when(is_unpadded, text.try_cast(data_type))


def all_integers(texts: Column, cast_values: Column) -> Column:
    """Return whether `as_integer` accepts all of ``texts``, given their ``try_cast`` results."""
    return has_no_nulls(cast_values) & concat_ws("", texts).rlike(r"\A[+-9]*+\z")


def type_rank(text: Column) -> Column:
    """Return the index in `COLUMN_TYPES` of the narrowest type that can represent the text."""
    return (
        when(as_integer(text).isNotNull(), 0)
        .when(as_integer(text, "bigint").isNotNull(), 1)
        .when(text.rlike(_DECIMAL), 2)
        .otherwise(3)
    )
