"""Generic steps shared by the jobs: top-1 per group and global numbering."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellhouse.sources.tables import checkpointed


def first_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """One row per group: the smallest by ``order`` (then by all columns).

    Written as ``min(struct(order..., row))`` so that it aggregates
    partially before the shuffle: a group holding a large share of the rows
    costs no more than any other.  Struct comparison puts nulls first, so
    callers express "nulls last" with an ``isNull`` flag in front.
    """
    payload = [c for c in df.columns if c not in group]
    keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*keys, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"_best.{c}").alias(c) for c in payload])


def number_rows(df: DataFrame, order: list[Column], name: str = "POSITION",
                sums: dict[str, Column] | None = None, partitions: int | None = None,
                group: list[str] | None = None, total: str | None = None) -> DataFrame:
    """Number rows 1, 2, ... along a total order (restarting per ``group``),
    with optional running sums and the group's row count (column ``total``),
    without funnelling a group through one task.

    Rows are range-partitioned on (group, order) and numbered inside each
    partition; the offsets of a partition are the totals of the earlier
    partitions of the same group (a small table with one row per partition
    and group).  So a group holding a large share of the rows is split
    across tasks like any other range.  The lineage is cut with a reliable
    checkpoint so that partition ids stay fixed.  The order must be total
    within a group for the result to be deterministic.
    """
    sums, group = sums or {}, list(group or [])
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flags = [v.cast("long").alias(f"_v_{k}") for k, v in sums.items()]
    ranged = checkpointed(df.select("*", *flags).repartitionByRange(n, *[F.col(g) for g in group], *order)
                          .withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", F.count(F.lit(1)).over(inside).alias("_local_n"),
                          *[F.sum(f"_v_{k}").over(inside).alias(f"_r_{k}") for k in sums])
    totals = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"),
                                                *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        F.sum("_c").over(whole).alias("_all"),
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_og_{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums])
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(f"_og_{i}")) for i, g in enumerate(group)]
    out = local.join(offsets if group else F.broadcast(offsets), cond).withColumn(
        name, (F.col("_off") + F.col("_local_n")).cast("long"))
    for k in sums:
        out = out.withColumn(k, (F.col(f"_o_{k}") + F.coalesce(F.col(f"_r_{k}"), F.lit(0))).cast("long"))
    if total:
        out = out.withColumn(total, F.col("_all").cast("long"))
    drop = ["_pid", "_opid", "_local_n", "_off", "_all"] + [f"_og_{i}" for i in range(len(group))]
    drop += [f"_{p}_{k}" for k in sums for p in ("v", "r", "o")]
    return out.drop(*drop)
