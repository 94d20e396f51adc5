"""Table access, reliable checkpoints and id hashes shared by the operators."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.sources.tables import warehouse_root


def table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table, so that extra columns never clash."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet").select(*columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with files in the session's shared checkpoint folder."""
    warehouse_root(df.sparkSession)
    return df.checkpoint()


def sent_whole_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A narrow side of a join, broadcast only once its row count is known to
    be within ``rows``; a longer one is joined by shuffling both sides."""
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= rows else df


def text_key(column: str) -> Column:
    """A hash of the text that tells rows with the same id apart; null is empty."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` and ``text_key`` are not among ``rows``."""
    other = "_" * (1 + max(map(len, docs.columns)))  # longer than any name of the documents
    rows = sent_whole_if_small(rows.select(F.col("doc_id").alias(other), F.col("text_key").alias(f"{other}key")).distinct())
    return docs.join(rows, (text_key("text") == F.col(f"{other}key")) & F.col("doc_id").eqNullSafe(F.col(other)), "left_anti")


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable split of rows."""
    return F.crc32(F.col(column).cast("string")) % divisor


def most_frequent(counted: DataFrame, rows: int) -> DataFrame:
    """The rows with the greatest counts ``n``, at most ``rows`` of them.

    All counts from some level up are in, none below it.  The level comes from
    a histogram of the counts' leading eight binary digits, so the driver gets
    a few thousand numbers at most, however long the table is.
    """
    cut = F.expr("greatest(length(bin(n)) - 8, 0)")
    levels = counted.select(cut.alias("cut"), "n").groupBy(F.expr("shiftleft(shiftright(n, cut), cut)").alias("level")).count()
    least, total = 2 ** 63 - 1, 0
    for level, count in sorted(levels.collect(), reverse=True):
        total += count
        if total > rows:
            break
        least = level
    return counted.where(F.col("n") >= least)
