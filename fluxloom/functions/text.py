"""Split lines and parse typed values from text. Invalid values become null.

Spark's casts accept more than the file formats allow (padding, ``NaN``, dates without a time,
time zones), so each value is validated against a regex before it is cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

# CSV field values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_TOKEN_PATTERN = r"\P{IsWhite_Space}+"
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?|[^,]*+)'
_VALID_CSV_PREFIX_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),)*+'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_COUNT_PATTERN = r"\A([0-9]+)(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"
)


def tokens(line: Column) -> Column:
    """Split a line into tokens on Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_extract_all(line, lit(_TOKEN_PATTERN), 0)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)


def valid_csv_prefix(line: Column) -> Column:
    """Return a malformed CSV line's prefix, through the comma before the first misquoted field."""
    return regexp_extract(line, _VALID_CSV_PREFIX_PATTERN, 0)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace text that matches one of the missing-value ``markers`` with null."""
    return when(~text.isin(*markers), text)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a trailing ``.0`` from tools that store floats."""
    return regexp_extract(text, _COUNT_PATTERN, 1).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_time(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD[T ]HH:MM:SS`` timestamp with up to six fractional digits."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
