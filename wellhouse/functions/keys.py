"""Well identifiers: completion keys, parent keys, API numbers and area tests.

A completion key is a 12-character parent (well) key followed by a
3-character completion code such as ``.01``.  All identifiers stay strings:
reading them as numbers drops leading zeros and trailing fraction digits.
"""
from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARENT_KEY_LENGTH = 12


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def id_text(col: str | Column, width: int = 12) -> Column:
    """A whole-number identifier as plain digits, never with an exponent,
    filled with leading zeros to ``width``; longer ones keep all digits."""
    col = F.col(col) if isinstance(col, str) else col
    digits = col.cast("decimal(38,0)").cast("string")
    return F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))


def parent_key(key: Column | str) -> Column:
    """First 12 characters of a completion key."""
    return F.substring(_c(key), 1, PARENT_KEY_LENGTH)


def completion_rank(key: Column | str) -> Column:
    """Characters 13-15 read as a decimal, times 100; above 50 becomes 0.

    ``.01`` is 1, ``.50`` is 50, ``.99`` (legacy completions) and ``001`` are
    0, and an unreadable or missing code is null.  Decimal arithmetic keeps
    ``.07`` at exactly 7.
    """
    scaled = F.substring(_c(key), PARENT_KEY_LENGTH + 1, 3).try_cast("decimal(10,3)") * 100
    return F.when(scaled > 50, F.lit(0)).otherwise(scaled).cast("int")


def normalize_api(uwi: Column | str) -> Column:
    """Dashes removed, first 12 characters kept; blanks are not trimmed."""
    return F.substring(F.translate(_c(uwi), "-", ""), 1, PARENT_KEY_LENGTH)


def api14(api_fm: Column | str) -> Column:
    """14-character survey request id: the API number followed by ``00``."""
    return F.concat(_c(api_fm), F.lit("00"))


def request_id(api_fm: Column | str) -> Column:
    """Request id of a well; ``NA00`` when the well has no API number."""
    return F.coalesce(api14(api_fm), F.lit("NA00"))


def all_digits(col: Column | str) -> Column:
    """True when the text is non-empty and consists of digits; false for null."""
    return F.coalesce(_c(col).rlike("^[0-9]+$"), F.lit(False))


def area_in(col: Column | str, areas: Iterable[str]) -> Column:
    """Membership that ignores case and trailing blanks, as SQL Server's
    default collation compares; leading blanks still count and null is out."""
    wanted = sorted({a.rstrip(" ").lower() for a in areas})
    return F.coalesce(F.lower(F.rtrim(_c(col))).isin(wanted), F.lit(False))


def contains_ignore_case(col: Column | str, text: str) -> Column:
    """``LIKE '%text%'`` under a case-insensitive collation; null is out."""
    return F.coalesce(F.lower(_c(col)).contains(text.lower()), F.lit(False))
