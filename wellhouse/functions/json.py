"""JSON documents held in string columns.

Spark's ``from_json`` reads only the first value of a text and ignores
anything after it, and a single field of an unexpected type voids the whole
record.  The helpers below therefore (1) check that the whole text is
exactly one document by parsing it as the first of two array items, the
second being a marker that is only reached when nothing follows the document
(the same parse yields the top-level members), and (2) read each path on its own, so that a bad
value in one place leaves the others intact.
Values whose type matters are read as variants, which keep it.  Array items
are first taken as raw JSON text and parsed again one by one.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def options(bare_names: bool) -> dict[str, str]:
    """Reader options: single quotes always allowed, unquoted names optional."""
    return {
        "allowSingleQuotes": "true",
        "allowUnquotedFieldNames": "true" if bare_names else "false",
        "mode": "PERMISSIVE",
    }


MARKER = "end of the document"


def _wrapped(text: Column, schema: str, bare_names: bool, marker: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f", {marker}]")), schema, options(bare_names))


def object_members(text: Column, types: dict[str, str], bare_names: bool = False) -> tuple[Column, Column]:
    """One parse giving (whether the whole text is one JSON object, the
    struct of the named top-level members, null where of another type)."""
    schema = "array<struct<" + ",".join(f"`{n}`:{t}" for n, t in {**types, MARKER: "string"}.items()) + ">>"
    arr = _wrapped(text, schema, bare_names, f'{{"{MARKER}": "1"}}')
    ok = (F.size(arr) == 2) & arr[0].isNotNull() & (F.get(arr, F.lit(1))[MARKER] == "1")
    return F.coalesce(ok, F.lit(False)), arr[0]


def value_kind(text: Column, bare_names: bool = False) -> Column:
    """'document' when the whole text is one JSON object or array, 'scalar'
    when it is one string, number, boolean or null, else null; one parse."""
    values = _wrapped(text, "array<string>", bare_names, f'"{MARKER}"')
    single = F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == MARKER), F.lit(False))
    first = F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1)
    return F.when(single & first.isin("{", "["), F.lit("document")).when(single, F.lit("scalar"))


def as_text(value: Column) -> Column:
    """A variant of any type as text."""
    return F.try_variant_get(value, "$", "string")


def text_only(value: Column) -> Column:
    """The text that a variant holds; null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def whole_number_only(value: Column) -> Column:
    """The whole number that a variant holds; null for fractions and other types."""
    number = F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))
    return F.when(number == F.floor(number), F.try_variant_get(value, "$", "bigint"))


def read_struct(text: Column, schema: str) -> Column:
    """Parse one object into a struct read by field name; extra fields dropped."""
    return F.from_json(text, schema, options(True))


def to_json_text(col: Column, keep_nulls: bool = True) -> Column:
    """Serialise a struct, array or map; null fields are written when asked."""
    return F.to_json(col, {"ignoreNullFields": "false" if keep_nulls else "true"})
