"""Calendar attributes with Portuguese labels. All functions return null for null input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    dayofweek,
    element_at,
    floor,
    lit,
    lpad,
    make_date,
    month,
    substring_index,
    year,
)

# Portuguese month names, starting with January.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Portuguese weekday names, starting with Sunday.
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)


def month_name(day: Column) -> Column:
    """Return the month name, ``Janeiro`` to ``Dezembro``."""
    return element_at(lit(list(MONTH_NAMES)), month(day))


def weekday_name(day: Column) -> Column:
    """Return the weekday name, ``Domingo`` to ``Sábado``."""
    return element_at(lit(list(WEEKDAY_NAMES)), dayofweek(day))


def padded_month(day: Column) -> Column:
    """Return the zero-padded month number, ``01`` to ``12``."""
    return lpad(month(day).cast("string"), 2, "0")


def year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``, regardless of the session time zone."""
    return substring_index(day.cast("string"), "-", 2)


def bimester_label(day: Column) -> Column:
    """Return the two-month period label, ``Bim 1º`` to ``Bim 6º``."""
    return _format_period(day, "Bim", months=2)


def quarter_label(day: Column) -> Column:
    """Return the quarter label, ``Tri 1º`` to ``Tri 4º``."""
    return _format_period(day, "Tri", months=3)


def semester_label(day: Column) -> Column:
    """Return the half-year label, ``Sem 1º`` or ``Sem 2º``."""
    return _format_period(day, "Sem", months=6)


def month_index(day: Column) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return year(day) * 12 + month(day) - 1


def month_start(index: Column) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def _format_period(day: Column, prefix: str, months: int) -> Column:
    ordinal = ceil(month(day) / months).cast("string")
    return concat(lit(f"{prefix} "), ordinal, lit("º"))
