"""Fitting rows to a target table's declared columns before they are written."""
from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


class MissingColumns(ValueError):
    """Rows lack columns that their target needs; ``names`` lists them in its order."""

    def __init__(self, names: list[str]):
        super().__init__(f"missing target columns: {', '.join(names)}")
        self.names = names


def missing_columns(df: DataFrame, target: StructType, optional: Iterable[str] = ()) -> list[str]:
    return [name for name in target.names if name not in df.columns and name not in set(optional)]


def fitted(df: DataFrame, target: StructType, optional: Iterable[str] = (), marker: str = "NA",
           overrides: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows in the target's column order and types.

    Columns are matched by name, and further ones are dropped.  A column that
    the rows lack raises ``MissingColumns``, unless it is ``optional`` and
    becomes null.  Text for a target of another type is read as that type,
    with ``marker`` for null; unreadable text raises an error when the rows
    are computed, so no value is lost unseen.  ``overrides`` gives the
    expression of columns that need another reading.
    """
    overrides = overrides or {}
    lacking = [name for name in missing_columns(df, target, optional) if name not in overrides]
    if lacking:
        raise MissingColumns(lacking)

    def column(field) -> Column:
        if field.name in overrides:
            return overrides[field.name]
        if field.name not in df.columns:
            return F.lit(None)
        value = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, StringType) and not isinstance(field.dataType, StringType):
            return F.when(value != marker, value)
        return value

    return df.select(*[column(f).cast(f.dataType).alias(f.name) for f in target.fields])
