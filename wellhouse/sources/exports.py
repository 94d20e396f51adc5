"""Forecast export files read straight from a folder.

Each file becomes one row (file name, whole text, modification time), the
shape the export jobs take; a folder of many files is read in parallel,
one file per task at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_forecast_files(spark: SparkSession, path: str, pattern: str = "*.txt") -> DataFrame:
    """Rows of (file_name, content, modified_at) for the export files under ``path``."""
    raw = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )
