"""Expressions for words, chat lines and ``(key,count)`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    substring,
    substring_index,
)

# Only space, tab, line feed, carriage return and form feed separate words.
_TOKEN = r"[^ \t\n\r\f]++"
_NOT_WHITE_SPACE = r"\P{IsWhite_Space}"
_TUPLE_LINE = r"(?s)\A\(.+,[0-9]{1,18}\)\z"


def tokens(text: Column | str) -> Column:
    """Tokenize text into words, preserving order, case and punctuation."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def initial(word: Column | str) -> Column:
    """Return the first Unicode code point, so an emoji is not split into surrogates."""
    return substring(word, 1, 1)


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(_NOT_WHITE_SPACE)


def format_chat_line(sender: Column, message: Column) -> Column:
    """Format as ``sender: message`` without trimming; a null sender becomes an empty string."""
    return concat(coalesce(sender, lit("")), lit(": "), message)


def null_to_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def format_tuple_line(key: Column, count: Column) -> Column:
    """Format as ``(key,count)`` without escaping."""
    return concat(
        lit("("), null_to_empty(key), lit(","), null_to_empty(count), lit(")")
    )


def is_tuple_line(line: Column) -> Column:
    """Return whether a line is a complete ``(key,count)`` with a non-empty key and 1-18 digit count."""
    return line.rlike(_TUPLE_LINE)


def parse_tuple_line(line: Column) -> tuple[Column, Column]:
    """Parse a tuple line into key and count. Keys may contain commas, so split on the last one."""
    tail = substring_index(line, ",", -1)
    key = substring(line, 2, length(line) - length(tail) - 2)
    return key, substring_index(tail, ")", 1).try_cast("bigint")
