"""Parsing of text cells into typed values.

Each parser returns a :class:`Parsed` pair of columns: the typed value (null
when missing or invalid) and a validity flag. A cell is *valid* when it is
null (a missing value is reported by the required-value rule, not here) or
when its text parses. Dates are the exception: a null date is invalid.

All parsing is expressed with built-in functions, so it runs vectorised in the
JVM and Catalyst can prune unused columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tambo.functions.text import strip_ws

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Applied after commas become points.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough to hold any value that can be stored, with spare scale so that
# rounding to the stored scale happens once, half up. An exact decimal cast
# accepts exactly the numeric grammar above (and never NaN, infinities or
# suffixes such as '1d'), so one cast both validates and converts.
WIDE_DECIMAL = "decimal(38,20)"
MEASURE_TYPE = "decimal(10,4)"
MEASURE_LIMIT = 1_000_000
INTEGER_TOLERANCE = "0.000000001"
INTEGER_PARSE_TYPE = "decimal(28,10)"  # 18 integer digits, scale enough for the 1e-9 test
DATE_FORMAT = "yyyy-MM-dd[ HH:mm:ss]"


@dataclass(frozen=True)
class Parsed:
    value: Column
    valid: Column


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(raw: Column | str) -> Column:
    """Stripped cell text with decimal commas turned into points."""
    return F.replace(strip_ws(_col(raw)), F.lit(","), F.lit("."))


def _number(raw: Column | str, decimal: str) -> Column:
    """The cell as a decimal; null if it is none.

    Most cells are plain numbers, which the cast reads as they are. Only others are stripped and have their
    commas replaced, which takes far longer than the cast.
    """
    raw = _col(raw)
    plain = F.when(~F.contains(raw, F.lit(",")), raw.try_cast(decimal))
    return F.coalesce(plain, number_text(raw).try_cast(decimal))


def exact_number(raw: Column | str) -> Column:
    """The cell as an exact wide decimal; null for non-numeric text or magnitudes of 10^18 and more."""
    return _number(raw, WIDE_DECIMAL)


def measure_value(raw: Column | str) -> Column:
    """Fixed-point measure: four places, half up; null unless |value| < 10^6.

    The cast to decimal(10,4) rounds the exact text half up once and yields
    null when the rounded value needs more than six integer digits.
    """
    return _number(raw, MEASURE_TYPE)


def integer_value(raw: Column | str) -> Column:
    """Integer cell: a number within 1e-9 of a whole number, such as '45.0' or '3,0'."""
    raw = _col(raw)
    digits = raw.try_cast("bigint")
    exact = _number(raw, INTEGER_PARSE_TYPE)
    whole = F.round(exact, 0)
    near = F.abs(exact - whole) <= F.lit(INTEGER_TOLERANCE).cast(INTEGER_PARSE_TYPE)
    plain = (F.length(raw) <= 18) & (digits.cast("string") == raw)
    return F.when(plain, digits).otherwise(F.when(near, whole).try_cast("bigint"))


def date_value(raw: Column | str) -> Column:
    """Date cell in 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' naming a real day; time dropped."""
    raw = _col(raw)
    day = raw.try_cast("date")
    plain = (F.length(raw) == 10) & (day.cast("string") == raw)  # needs no date pattern
    return F.when(plain, day).otherwise(F.try_to_timestamp(strip_ws(raw), F.lit(DATE_FORMAT)).cast("date"))


def is_blank(raw: Column | str) -> Column:
    return strip_ws(_col(raw)) == F.lit("")


def parse_measure(raw: Column | str) -> Parsed:
    raw = _col(raw)
    value = measure_value(raw)
    return Parsed(value, raw.isNull() | value.isNotNull())


def parse_integer(raw: Column | str, blank_is_null: bool = False) -> Parsed:
    """Integer parse; a null cell is valid, and so is a blank one when ``blank_is_null``."""
    raw = _col(raw)
    value = integer_value(raw)
    missing = raw.isNull()
    if blank_is_null:
        missing = missing | is_blank(raw)
        value = F.when(~missing, value)
    return Parsed(value, missing | value.isNotNull())


def parse_date(raw: Column | str) -> Parsed:
    """Date parse; a null date is invalid."""
    value = date_value(raw)
    return Parsed(value, value.isNotNull())


def measure_rounding_counts(raw: Column | str) -> tuple[Column, Column, Column]:
    """For a measure cell: (is a finite number, has digits beyond 4 places, too large to store)."""
    text = number_text(raw)
    as_double = text.try_cast("double")
    finite = text.rlike(NUMBER_PATTERN) & (F.abs(as_double) < F.lit(float("inf")))
    exact = text.try_cast(WIDE_DECIMAL)
    rounded = F.round(exact, 4)
    too_large = finite & (exact.isNull() | (F.abs(rounded) >= F.lit(MEASURE_LIMIT)))
    changes = finite & exact.isNotNull() & (rounded != exact)
    return (
        F.coalesce(finite, F.lit(False)),
        F.coalesce(changes, F.lit(False)),
        F.coalesce(too_large, F.lit(False)),
    )
