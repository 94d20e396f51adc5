"""Database tables through JDBC: partitioned reads and batched writes.

Operational sources (the completions and readings databases, the GIS and
economics databases) and database targets are reached with Spark's JDBC
source.  Reads are split into parallel partitions either by explicit
predicates (one per key range or area) or by a numeric column's bounds;
writes use one connection per partition and batched inserts.
"""
from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
               predicates: Iterable[str] | None = None, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table, or a query the database runs itself (to push a join or an
    aggregate down), read in parallel partitions."""
    props = dict(properties or {})
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    source = table if table is not None else f"({query}) q"
    if predicates:
        return spark.read.jdbc(url, source, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, source, properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict[str, str] | None = None, truncate: bool = False,
                batch_size: int = 10_000, column_types: str | None = None) -> None:
    """Write a frame: ``append``; ``overwrite`` with ``truncate=True`` empties
    the table and keeps its schema, without it drops and recreates the table
    (with ``column_types`` as the declared column types)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if truncate:
        writer = writer.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode(mode).save()
