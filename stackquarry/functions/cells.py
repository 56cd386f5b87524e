"""Parsing and formatting of catalog cells: missing-value markers, lists, timestamps, integers and booleans."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    length,
    regexp_replace,
    to_json,
    when,
)

# Strings treated as missing values, matching the pandas defaults for reading CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EMPTY_LIST = "[]"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ESCAPE_PATTERN = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_LIST_ITEM_PATTERN = rf"""(?:"(?:[^"\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+"|'(?:[^'\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+'){_WHITESPACE_PATTERN}"""
_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_LIST_ITEM_PATTERN}(?:,{_WHITESPACE_PATTERN}{_LIST_ITEM_PATTERN})*+)?+\]{_WHITESPACE_PATTERN}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_missing_sql(column: str) -> str:
    """Build a SQL predicate that matches missing-value markers in a string column. A single space is not missing."""
    return f"{column} IN {MISSING_MARKERS}"


def has_items(cell: Column) -> Column:
    """Check whether a raw list cell is neither null nor ``[]``. Never null; malformed lists count as non-empty."""
    return cell.isNotNull() & (cell != EMPTY_LIST)


def decode_list(cell: Column) -> Column:
    """Parse a JSON array of single- or double-quoted strings; null for any other input."""
    return when(
        cell.rlike(_LIST_PATTERN),
        from_json(cell, "array<string>", {"allowSingleQuotes": "true"}),
    )


def encode_list(items: Column) -> Column:
    """Serialize ``items`` as JSON that round-trips through :func:`decode_list`."""
    return to_json(items)


def parse_timestamp(cell: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if it has no offset; null if invalid."""
    suffix = (
        when(length(cell) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(cell.rlike(r"(?:Z|[+-]\d\d:\d\d)\z"), "")
        .otherwise("Z")
    )
    return when(
        cell.rlike(_TIMESTAMP_PATTERN), concat(cell, suffix).try_cast("timestamp")
    )


def parse_integer(cell: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; null for any other input."""
    return when(cell.rlike(r"\A[+-]?\d++\z"), cell.try_cast("bigint"))


def parse_whole_number(cell: Column) -> Column:
    """Like :func:`parse_integer`, but also accept ``3.0``, which pandas writes for integer columns with nulls."""
    return parse_integer(regexp_replace(cell, r"\.0*\z", ""))


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal number with optional fraction and exponent as a double; null for any other input."""
    return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))


def parse_boolean(cell: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively; null for any other input."""
    return when(cell.rlike(r"(?i)\A(?:true|false)\z"), cell.try_cast("boolean"))


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, following the catalog's convention."""
    return when(flag, "True").when(~flag, "False")
