"""Typed reading of free text: numbers, whole numbers and dates."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional fraction and an optional exponent.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_numeric_text(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number.

    Thousands separators, ``NaN`` and infinities are not numbers here, even
    though a double cast would accept the last two.
    """
    return F.coalesce(F.trim(_c(col)).rlike(NUMERIC_TEXT), F.lit(False))


def whole_number(col: Column | str) -> Column:
    """Text or number rounded to a ``decimal(18,0)``, halves away from zero;
    null unless the trimmed text is numeric."""
    return F.trim(_c(col).cast("string")).try_cast("decimal(18,0)")  # the cast rounds once


def to_double(col: Column | str) -> Column:
    """Text to double; null unless the trimmed text is a decimal number, so
    ``1,250``, ``12D`` and ``NaN`` give null."""
    text = F.trim(_c(col).cast("string"))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def missing_marker_to_null(col: Column | str, marker: str = "NA") -> Column:
    """A value exactly equal to the marker becomes null; nothing is trimmed."""
    c = _c(col)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)


def parse_date(col: Column | str, *patterns: str) -> Column:
    """First pattern that reads the whole text gives the date, else null."""
    c = _c(col)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)).cast("date") for p in patterns])


def longer_than(col: Column | str, limit: int) -> Column:
    return F.coalesce(F.char_length(_c(col)) > limit, F.lit(False))
