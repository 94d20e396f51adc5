"""Raw inputs, read with their declared schemas.

Each source is a Parquet dataset ``<base>/<name>.parquet``; the attribute
file can also be read from its original CSV form.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse import schemas
from wellhouse.functions.text import missing_marker_to_null


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input by name with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def typed_attributes(attrs: DataFrame, marker: str = "NA") -> DataFrame:
    """The attribute file with every column kept as text and the missing-value
    marker turned into null; nothing is trimmed and empty text stays."""
    return attrs.select(*[missing_marker_to_null(F.col(c), marker).alias(c) for c in attrs.columns])


def read_attribute_csv(spark: SparkSession, path: str, marker: str = "NA") -> DataFrame:
    """Read the headed attribute CSV as text columns (keys keep their zeros)."""
    raw = spark.read.csv(path, header=True, schema=schemas.INPUTS["well_attributes"], nullValue=marker,
                         emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return typed_attributes(raw, marker)
