"""Shared plumbing of the jobs."""
from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.sources.inputs import read_input, typed_attributes


class Inputs:
    """Lazy access to the raw inputs: Parquet tables under one base folder, or
    whatever ``read`` returns for a table's name, such as a database's table
    (see ``sources.jdbc``)."""

    def __init__(self, spark: SparkSession, base_dir: str = "", read: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.table = read or (lambda name: read_input(spark, base_dir, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def attributes(self) -> DataFrame:
        """The attribute file with its missing-value marker as null."""
        return typed_attributes(self.table("well_attributes"))


def code_lengths(df: DataFrame, col: str) -> list[int]:
    """Distinct lengths of a key column.  Only the handful of distinct
    integers reaches the driver; they decide how many equi-joins a prefix
    match needs."""
    rows = df.where(F.col(col).isNotNull()).select(F.length(col).alias("n")).distinct().collect()
    return sorted(r["n"] for r in rows if r["n"])
