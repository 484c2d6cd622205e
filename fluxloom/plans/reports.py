"""Filter the yearly text reports by file name and parse their lines into flare events.

A line has a date, three ``HHMM`` times, an optional location, a class and further fields, with
irregular spacing. The date is either packed after a five-digit station code (``SSSSSYYDDD`` or
``SSSSSYYMMDD``) or split into two tokens (``YY DDD``). The year is always taken from the file name.
"""

import re
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    date_add,
    datediff,
    dayofyear,
    expr,
    get,
    isnull,
    length,
    lit,
    make_date,
    make_dt_interval,
    regexp_substr,
    size,
    substring,
    try_make_timestamp_ntz,
    when,
)

from fluxloom.functions.text import parse_integer, tokens
from fluxloom.operators.projection import with_columns_once

# File name prefix and suffix of the yearly reports.
NAME_PREFIX = "goes-xrs-report_"
NAME_SUFFIX = ".txt"
# Words in the file names of provisional or edited reports, which the catalogue excludes.
EXCLUDED_WORDS = ("input-ytd", "seldads", "modified")

MIN_TOKENS = 6
_PACKED_DATE_LENGTH = 7
_CLASS_TOKEN_PATTERN = r"(?<![^ ])[ABCMX][0-9]*+\.?[0-9]*+(?![^ ])"

# "day_of_year" parses three digits of every packed date as a day of the year, even when they are
# the start of MMDD. "calendar" parses eleven-digit dates as month and day, as intended.
DateMode = Literal["day_of_year", "calendar"]


def is_yearly_report(file_name: Column) -> Column:
    """Return whether a file is fetched: its name matches the report pattern, ignoring case."""
    return file_name.rlike(
        rf"(?is)\A{re.escape(NAME_PREFIX)}.*{re.escape(NAME_SUFFIX)}\z"
    )


def file_year(file_name: Column) -> Column:
    """Extract the year as the first four consecutive digits of a file name, or null."""
    return regexp_substr(file_name, lit("[0-9]{4}")).cast("int")


def is_accepted(file_name: Column) -> Column:
    """Return whether the catalogue reads a file: a ``.txt`` with a year and no excluded word."""
    is_excluded = file_name.rlike(f"(?i){'|'.join(map(re.escape, EXCLUDED_WORDS))}")
    return (
        file_name.endswith(NAME_SUFFIX)
        & file_year(file_name).isNotNull()
        & ~is_excluded
    )


def list_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its line count, year and the results of both file name checks."""
    file_name = col("src")
    return (
        lines.groupBy("src")
        .agg(count("*").alias("n_lines"))
        .select(
            "*",
            is_yearly_report(file_name).alias("fetched"),
            file_year(file_name).alias("file_year"),
            is_accepted(file_name).alias("accepted"),
        )
    )


def parse_lines(lines: DataFrame, date_mode: DateMode = "day_of_year") -> DataFrame:
    """Parse each line of the accepted files into ``datetime`` and ``class``, or a reject ``reason``.

    ``reason`` is null for a valid event, and otherwise the first that applies of ``too_long`` (the
    reader returned no text), ``blank``, ``not_record``, ``too_short``, ``bad_date``, ``bad_time``
    and ``no_class``.
    """
    accepted_lines = lines.select("src", "ord", "line").where(is_accepted(col("src")))
    tokenized = with_columns_once(
        accepted_lines, {"_tokens": tokens(col("line")), "_year": file_year(col("src"))}
    )
    parsed = with_columns_once(
        tokenized,
        {
            "_date": _date(date_mode),
            "_time": _parse_time_of_day(),
            "class": _extract_first_class(),
        },
    )
    n_tokens = size("_tokens")
    reason = (
        when(isnull("line"), "too_long")
        .when(n_tokens == 0, "blank")
        .when(~substring(_get_token(1), 1, 1).between("1", "9"), "not_record")
        .when(n_tokens < MIN_TOKENS, "too_short")
        .when(col("_date").isNull(), "bad_date")
        .when(col("_time").isNull(), "bad_time")
        .when(col("class").isNull(), "no_class")
    )
    peak_time = col("_date").cast("timestamp_ntz") + col("_time")
    return parsed.select(
        "src",
        "ord",
        "line",
        peak_time.alias("datetime"),
        "class",
        reason.alias("reason"),
    )


def _get_token(position: int) -> Column:
    return get("_tokens", position - 1)


def _date(date_mode: DateMode) -> Column:
    """Parse the line's date. An out-of-range day of year rolls over, within the years 1 to 9999."""
    first_token, year = _get_token(1), col("_year")
    is_packed = length(first_token) >= _PACKED_DATE_LENGTH
    line_year = parse_integer(
        when(is_packed, substring(first_token, 6, 2)).otherwise(first_token)
    )
    day = parse_integer(
        when(is_packed, substring(first_token, 8, 3)).otherwise(_get_token(2))
    )
    if date_mode == "calendar":
        month, day_of_month = (
            substring(first_token, start, 2).try_cast("int") for start in (8, 10)
        )
        midnight = try_make_timestamp_ntz(year, month, day_of_month, *[lit(0)] * 3)
        calendar_day_of_year = dayofyear(midnight.cast("date"))
        day = when(first_token.rlike(r"\A[0-9]{11}\z"), calendar_day_of_year).otherwise(
            day
        )
    elif date_mode != "day_of_year":
        raise ValueError(f"unknown date mode {date_mode!r}")

    prev_year_end = make_date(year - 1, lit(12), lit(31))
    min_day, max_day = (
        datediff(expr(f"DATE '{d}'"), prev_year_end) for d in ("0001", "9999-12-31")
    )
    is_valid = line_year.isNotNull() & day.between(min_day, max_day)
    return when(is_valid, date_add(prev_year_end, day.try_cast("int")))


def _parse_time_of_day() -> Column:
    """Parse the peak time from the fourth token. Short tokens use the same offsets: 123 is 12:03."""
    hour, minute = (
        parse_integer(substring(_get_token(4), start, 2)) for start in (1, 3)
    )
    is_valid = hour.between(0, 23) & minute.between(0, 59)
    return when(is_valid, make_dt_interval(hours=hour, mins=minute))


def _extract_first_class() -> Column:
    """Extract the first class from the fifth token on. Bare letters match: ``C 21`` gives ``C``."""
    remaining_text = array_join(F.slice("_tokens", 5, size("_tokens")), " ")
    return regexp_substr(remaining_text, lit(_CLASS_TOKEN_PATTERN))
