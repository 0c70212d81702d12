"""Strict casts between strings and typed values.

Spark's built-in casts are too lenient for landed data: they parse ``1d`` as a number and ``2024``
as a date. Each parser here validates the format first and returns null for invalid input, whether
or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, ltrim, substring, substring_index, when

from grantlake.functions.text import WHITESPACE_CHARS, matches_pattern

AMOUNT_LIMIT = 1e12

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return _cast_if_matches(text, "[+-]?[0-9]+", "bigint")


def to_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return _cast_if_matches(
        text, r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", "double"
    )


def to_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def to_moment(text: Column) -> Column:
    """Parse a date followed by ``T`` or a space and ``HH:mm:ss`` as a ``timestamp_ntz``."""
    return _cast_if_matches(text, _DATE_PATTERN + _TIME_PATTERN, "timestamp_ntz")


def to_flag(text: Column) -> Column:
    """Parse a case-insensitive ``true`` or ``false`` as a boolean."""
    return _cast_if_matches(text, "(?i:true|false)", "boolean")


def to_year(text: Column) -> Column:
    """Parse a budget year, allowing a zero fraction since spreadsheets export it as ``2020.0``."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(matches_pattern(text, r"[+-]?[0-9]{1,9}(?:\.0+)?"), integer_part)


def to_amount(text: Column) -> Column:
    """Parse a monetary amount whose absolute value is below one trillion."""
    return when(F.abs(text.try_cast("double")) < AMOUNT_LIMIT, to_number(text))


def to_release_date(text: Column) -> Column:
    """Parse an ISO date in year 1000 or later, ignoring any time component."""
    parsed_date = substring(ltrim(text, lit(WHITESPACE_CHARS)), 1, 10).try_cast("date")
    return when(
        matches_pattern(
            text, rf"(?!0){_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.[0-9]+)?)?"
        ),
        parsed_date,
    )


def to_record_number(text: Column) -> Column:
    """Parse a portal record number, normalizing both ``007`` and ``7.0`` to 7."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(matches_pattern(text, r"[0-9]{1,18}(?:\.0+)?"), integer_part)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to the nearest cent, as a decimal that prints without scientific notation."""
    return amount.cast("decimal(30,2)")


def to_exact_decimal(amount: Column) -> Column:
    """Cast an amount to decimal so that sums do not depend on the order of addition."""
    return amount.cast("decimal(28,10)")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(matches_pattern(text, pattern), text.try_cast(data_type))
