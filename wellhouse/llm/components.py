"""Connected components of links between rows, as joins and aggregates."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed


def _smallest(links: DataFrame) -> DataFrame:
    """For each ``a``, the smaller of itself and its smallest ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b`` of any ordered type; nulls and links
    of an id to itself are ignored, repeated links count once.  Returns ``id``
    and ``component``, a row for each id in a link.  Each round turns every
    id's neighbours towards its smallest one, first the larger neighbours,
    then the smaller ones, until all point at the smallest id of their
    component.  Ids are aggregated, never gathered in lists, so one id may
    have any number of links.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        turned = (both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a != b").distinct())
        low = _smallest(turned)
        links = checkpointed(turned.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .union(low.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
