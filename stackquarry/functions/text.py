"""Column expressions for tokenizing text and processing its lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Only a line feed terminates a line; a carriage return is treated as ordinary whitespace.
_LINE_INDENT_PATTERN = r"(?md)^[ \t\x0B\f\r]*+"


def trim_space(text: Column) -> Column:
    """Strip ASCII whitespace from both ends."""
    return btrim(text, lit(ASCII_WHITESPACE))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order."""
    return transform(
        regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]++"), 0), lambda word: lower(word)
    )


def extract_identifiers(code: Column | str) -> Column:
    """Extract runs of ASCII letters, digits and underscores, preserving order and case."""
    return regexp_extract_all(code, lit(r"\w++"), 0)


def count_lines(code: Column | str) -> Column:
    """Count the non-blank lines."""
    return regexp_count(code, lit(_LINE_INDENT_PATTERN + r"\S"))


def count_comment_lines(code: Column | str) -> Column:
    """Count the lines that start with ``//`` or ``#``, ignoring indentation."""
    return regexp_count(code, lit(_LINE_INDENT_PATTERN + "(?://|#)"))


def distinct_lines(text: Column | str) -> Column:
    """Return the distinct trimmed, non-blank lines of a text."""
    return array_remove(array_distinct(transform(split(text, "\n"), trim_space)), "")


def split_passages(text: Column | str) -> Column:
    """Split text into passages at blank lines and ``#`` headings, joining each one's trimmed lines with spaces."""
    lines = transform(split(text, "\n"), trim_space)
    body_text = array_join(
        transform(lines, lambda line: when(line.startswith("#"), "").otherwise(line)),
        "\n",
    )
    passages = array_remove(split(btrim(body_text, lit("\n")), "\n\n+"), "")
    return transform(passages, lambda passage: translate(passage, "\n", " "))
