"""ISO 8601 text, UTC and local wall-clock time.

All timestamps are ``timestamp_ntz`` (no zone attached); the zone of a value
is stated by the caller, never taken from the session or the machine.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, optional 'T' hh:mm, optional :ss and fraction, optional offset
ISO_8601 = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_utc(col: Column | str) -> Column:
    """ISO 8601 text to a UTC ``timestamp_ntz``.

    A bare date is midnight, no offset means UTC, seconds' fractions are
    dropped (not rounded), and text of any other shape is null.
    """
    c = _c(col)
    ok = F.coalesce(c.rlike(ISO_8601), F.lit(False))

    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_8601, i)

    def or_zero(i: int) -> Column:
        p = part(i)
        return F.when(p == "", F.lit("00")).otherwise(p)

    local = F.concat_ws(" ", part(1), F.concat_ws(":", or_zero(2), or_zero(3), or_zero(4))).try_cast("timestamp_ntz")
    offset = part(5)
    digits = F.regexp_replace(offset, "[^0-9]", "")
    minutes = (
        F.when((offset == "") | (offset == "Z"), F.lit(0))
        .otherwise(
            F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(digits, 1, 2).cast("int") * 60 + F.coalesce(F.substring(digits, 3, 2).try_cast("int"), F.lit(0)))
        )
    )
    utc = F.timestamp_add("MINUTE", -minutes, local)
    return F.when(ok, utc)


def utc_to_local(col: Column | str, zone: str) -> Column:
    """UTC wall clock to the wall clock of ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col))


def local_to_utc(col: Column | str, zone: str) -> Column:
    """Wall clock of ``zone`` to UTC.  In a skipped or repeated hour the
    earlier offset applies."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(col))


def iso_utc_text(col: Column | str, zone: str) -> Column:
    """Local wall clock to UTC text ``yyyy-MM-ddTHH:mm:ss.000Z``."""
    return F.date_format(local_to_utc(col, zone), "yyyy-MM-dd'T'HH:mm:ss'.000Z'")
