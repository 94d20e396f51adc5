"""Daily production: settled readings matched to wells by key prefix and
rolled up per well and day.

Matching is a prefix (theta) join in the source system.  Here it is an
equi-join on ``substring(reading_key, 1, L)`` for each code length ``L`` in
use, so Spark plans a hash join (broadcast when the well side is small,
decided by adaptive execution from its measured size) instead of a nested
loop.  Rollups aggregate partially before the shuffle, so one completion
holding a large share of the readings does not create a straggler.
"""
from __future__ import annotations

import datetime as _dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellhouse.schemas import MEASURES, PRESSURES, VOLUMES

NEVER_LOADED = "1900-01-01"


def _date(value: str | _dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def settled_cutoff(as_of, lag_days: int = 1) -> Column:
    """Midnight of ``as_of - lag_days``: readings before it are settled.  A
    constant, so the comparison reaches the Parquet scan as a pushed filter."""
    return F.date_sub(_date(as_of), lag_days).cast("timestamp_ntz")


def settled_rows(readings: DataFrame, as_of, lag_days: int = 1) -> DataFrame:
    """Readings dated before ``as_of - lag_days``: today and yesterday are
    left out because their volumes may still change."""
    return readings.where(F.col("DATE_TIME") < settled_cutoff(as_of, lag_days))


def match_by_prefix(readings: DataFrame, wells: DataFrame, code_col: str,
                    lengths: Sequence[int], well_cols: Iterable[str] = ("WELL_KEY",)) -> DataFrame:
    """Readings whose WELL_KEY begins with a well's code (literal text, case
    kept).  Null or empty codes match nothing.  The reading's own key is kept
    as READING_KEY and the well's columns replace it; a reading matching
    several wells is returned once per well.

    ``lengths`` lists the distinct code lengths (see ``code_lengths``).
    """
    well_cols = list(well_cols)
    side = (wells.where(F.col(code_col).isNotNull() & (F.length(code_col) > 0))
            .select(F.col(code_col).alias("_CODE"), *[F.col(c).alias(f"_W_{c}") for c in well_cols])
            .distinct())
    lengths = sorted(set(int(n) for n in lengths if n and n > 0))
    r = readings.withColumnRenamed("WELL_KEY", "READING_KEY")
    if not lengths:
        r = r.withColumn("_PREFIX", F.lit(None).cast("string"))
    elif len(lengths) == 1:
        r = r.withColumn("_PREFIX", F.substring("READING_KEY", 1, lengths[0]))
    else:
        prefixes = F.array_distinct(F.array(*[F.substring("READING_KEY", 1, n) for n in lengths]))
        r = r.withColumn("_PREFIX", F.explode(prefixes))
    joined = r.join(side, F.col("_PREFIX") == F.col("_CODE"))
    out = joined.drop("_PREFIX", "_CODE")
    for c in well_cols:
        out = out.withColumnRenamed(f"_W_{c}", c)
    return out


def daily_rollup(rows: DataFrame, keys: Sequence[str] = ("WELL_KEY",), grain: str = "day",
                 zero_fill: bool = False) -> DataFrame:
    """Per key and day (or exact reading time with ``grain='timestamp'``):
    sums of the six volumes, maxima of the two pressures.  All-null sums stay
    null unless ``zero_fill``; an all-null pressure maximum becomes 0."""
    t = F.to_date("DATE_TIME") if grain == "day" else F.col("DATE_TIME")
    aggs = [F.sum(v).alias(v) for v in VOLUMES] + [F.max(p).alias(p) for p in PRESSURES]
    out = rows.groupBy(*keys, t.alias("DATE_TIME")).agg(*aggs)
    filled = list(PRESSURES) + (list(VOLUMES) if zero_fill else [])
    return out.select(*keys, "DATE_TIME", *[
        (F.coalesce(F.col(m), F.lit(0.0)) if m in filled else F.col(m)).alias(m) for m in MEASURES])


def production_history(readings: DataFrame, well_keys: DataFrame, as_of, lengths: Sequence[int],
                       grain: str = "day", zero_fill: bool = False) -> DataFrame:
    """Daily production per well (``well_keys`` has one column, WELL_KEY,
    used as the prefix), settled days only."""
    matched = match_by_prefix(settled_rows(readings, as_of), well_keys, "WELL_KEY", lengths)
    return daily_rollup(matched, grain=grain, zero_fill=zero_fill)


def high_water_marks(wells: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Latest loaded day per well (1900-01-01 when none) and whether an
    incremental run on ``as_of`` would skip the well (mark = as_of - 2)."""
    loaded = history.groupBy("WELL_KEY").agg(F.max(F.to_date("DATE_TIME")).alias("_M"))
    mark = F.coalesce(F.col("_M"), _date(NEVER_LOADED))
    return (wells.select("WELL_KEY").join(loaded, "WELL_KEY", "left")
            .select("WELL_KEY", mark.alias("MARK"),
                    (mark == F.date_sub(_date(as_of), 2)).alias("SKIP")))


def incremental_rows(readings: DataFrame, wells: DataFrame, history: DataFrame, as_of,
                     lengths: Sequence[int], lowest_mark=None, few_wells: bool = False) -> DataFrame:
    """Days each well does not have yet: rows matched by the well's
    ENERTIA_CODE, dated after its mark and settled on ``as_of``.

    ``lowest_mark`` (the smallest mark of the wells to load, as a constant)
    lets the scan skip everything on or before it; each well's own mark is
    still applied after the join.  With ``few_wells`` the wells are sent to
    the readings: Spark can't tell the size of wells joined with their marks,
    and would shuffle all readings instead.
    """
    marks = high_water_marks(wells, history, as_of).where(~F.col("SKIP"))
    todo = wells.select("WELL_KEY", "ENERTIA_CODE").join(marks, "WELL_KEY")
    if few_wells:
        todo = F.broadcast(todo)
    rows = settled_rows(readings, as_of)
    if lowest_mark is not None:
        rows = rows.where(F.col("DATE_TIME") >= F.date_add(_date(lowest_mark), 1).cast("timestamp_ntz"))
    matched = match_by_prefix(rows, todo, "ENERTIA_CODE", lengths,
                              ("WELL_KEY", "ENERTIA_CODE", "MARK"))
    fresh = matched.where(F.to_date("DATE_TIME") > F.col("MARK"))
    out = daily_rollup(fresh, keys=("WELL_KEY", "ENERTIA_CODE"))
    return out.select("WELL_KEY", "DATE_TIME", "ENERTIA_CODE", *MEASURES)


def readings_missed_by(readings: DataFrame, last_run) -> DataFrame:
    """Readings that a load on ``last_run`` can't have taken: recorded since,
    or of days that were not settled then.  Both tests reach the scan."""
    run = _date(last_run).cast("timestamp_ntz")
    recorded = F.col("RECORDED_AT")
    return readings.where((F.col("DATE_TIME") >= settled_cutoff(last_run)) | (recorded >= run) | recorded.isNull())


def affected_days(readings: DataFrame, well_keys: DataFrame, target: DataFrame, since, as_of,
                  lengths: Sequence[int]) -> DataFrame:
    """Well-days of the settled readings that the target lacks ('insert') or
    that hold a reading recorded on or after ``since`` ('update').

    Reads only the key, day and recording-time columns and aggregates them
    to one row per well-day, so this pass stays narrow however wide the
    readings are."""
    narrow = settled_rows(readings, as_of).select("WELL_KEY", "DATE_TIME", "RECORDED_AT")
    matched = match_by_prefix(narrow, well_keys, "WELL_KEY", lengths)
    fresh = (F.col("RECORDED_AT") >= _date(since).cast("timestamp_ntz")).cast("int")
    days = matched.groupBy("WELL_KEY", F.to_date("DATE_TIME").alias("DATE_TIME")).agg(F.max(fresh).alias("_NEW"))
    present = target.select("WELL_KEY", F.to_date("DATE_TIME").alias("DATE_TIME"), F.lit(1).alias("_HAVE"))
    action = F.when(F.col("_HAVE").isNull(), F.lit("insert")).when(F.col("_NEW") == 1, F.lit("update"))
    return (days.join(present, ["WELL_KEY", "DATE_TIME"], "left").select("WELL_KEY", "DATE_TIME", action.alias("ACTION"))
            .where(F.col("ACTION").isNotNull()))


def late_merge_changes(readings: DataFrame, well_keys: DataFrame, affected: DataFrame, as_of,
                       lengths: Sequence[int], first_day=None) -> DataFrame:
    """Full values of the affected well-days (see ``affected_days``), rolled
    up like the rebuild.  Readings are rolled up before the only join, so no
    raw reading is shuffled.  ``first_day`` (the earliest affected day, as a
    constant) keeps the wide scan to the recent part of the readings."""
    rows = settled_rows(readings, as_of)
    if first_day is not None:
        rows = rows.where(F.col("DATE_TIME") >= _date(first_day).cast("timestamp_ntz"))
    rolled = daily_rollup(match_by_prefix(rows, well_keys, "WELL_KEY", lengths))
    return rolled.join(affected, ["WELL_KEY", "DATE_TIME"]).select("WELL_KEY", "DATE_TIME", "ACTION", *MEASURES)


def replay_daily_loads(readings: DataFrame, well_keys: DataFrame, first_run, last_run,
                       lengths: Sequence[int]) -> DataFrame:
    """Target left by a daily incremental load run every day from
    ``first_run`` to ``last_run``, each run seeing only rows recorded before
    its day and appending settled days after each well's mark.

    No loop over days: a day D of a well first becomes loadable on run
    e(D) = max(D + 2, first recording day + 1, first_run), and it is loaded
    exactly when D is later than every day that became loadable on an
    earlier run (the mark only grows).  Its values are the rows recorded
    before e(D).  Rows are pre-aggregated per (well, day, recording day), so
    the windows run over one row per well-day.
    """
    matched = match_by_prefix(readings, well_keys, "WELL_KEY", lengths)
    parts = matched.groupBy(
        "WELL_KEY", F.to_date("DATE_TIME").alias("D"), F.to_date("RECORDED_AT").alias("RD")
    ).agg(*[F.sum(v).alias(v) for v in VOLUMES], *[F.max(p).alias(p) for p in PRESSURES])
    first, last = _date(first_run), _date(last_run)
    days = parts.groupBy("WELL_KEY", "D").agg(F.min("RD").alias("_RD0"))
    days = days.withColumn("E", F.greatest(F.date_add("D", 2), F.date_add("_RD0", 1), first))
    days = days.withColumn("_E", F.unix_date("E"))
    earlier = Window.partitionBy("WELL_KEY").orderBy("_E").rangeBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_PRIOR", F.max("D").over(earlier))
    loaded = days.where((F.col("E") <= last) & (F.col("_PRIOR").isNull() | (F.col("D") > F.col("_PRIOR"))))
    rows = parts.join(loaded.select("WELL_KEY", "D", "E"), ["WELL_KEY", "D"]).where(F.col("RD") < F.col("E"))
    out = rows.groupBy("WELL_KEY", F.col("D").alias("DATE_TIME")).agg(
        *[F.sum(v).alias(v) for v in VOLUMES], *[F.max(p).alias(p) for p in PRESSURES])
    return out.select("WELL_KEY", "DATE_TIME", *VOLUMES,
                      *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in PRESSURES])


def prefix_match_counts(readings: DataFrame, wells: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Per well: readings matched by its ENERTIA_CODE and distinct keys among
    them.  Readings are counted per key first, so only the keys are matched."""
    per_key = readings.groupBy("WELL_KEY").agg(F.count(F.lit(1)).alias("_n"))
    counts = match_by_prefix(per_key, wells, "ENERTIA_CODE", lengths).groupBy("WELL_KEY").agg(
        F.sum("_n").alias("MATCHED_ROWS"), F.count(F.lit(1)).alias("MATCHED_KEYS"))
    return wells.select("WELL_KEY", "ENERTIA_CODE").join(counts, "WELL_KEY", "left").select(
        "WELL_KEY", "ENERTIA_CODE",
        F.coalesce("MATCHED_ROWS", F.lit(0)).cast("long").alias("MATCHED_ROWS"),
        F.coalesce("MATCHED_KEYS", F.lit(0)).cast("long").alias("MATCHED_KEYS"))


def wells_without_production(master: DataFrame, readings: DataFrame, as_of, lengths: Sequence[int]) -> DataFrame:
    """Wells of the master with no settled reading under their parent key."""
    matched = match_by_prefix(settled_rows(readings, as_of).select("WELL_KEY").distinct(),
                              master.select("WELL_KEY"), "WELL_KEY", lengths)
    producing = matched.select("WELL_KEY").distinct()
    return master.join(producing, "WELL_KEY", "left_anti").select("WELL_KEY", "WELL_NAME", "AREA_NAME")


def orphan_keys(readings: DataFrame, completions: DataFrame) -> DataFrame:
    """Reading keys naming no completion, with their span and whether the
    parent well is known."""
    per_key = readings.groupBy("WELL_KEY").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.min(F.to_date("DATE_TIME")).alias("FIRST_DAY"), F.max(F.to_date("DATE_TIME")).alias("LAST_DAY"))
    known = completions.select("WELL_KEY").distinct()
    parents = completions.select(F.substring("WELL_KEY", 1, 12).alias("_P")).distinct().withColumn("PARENT_KNOWN", F.lit(True))
    orphans = per_key.join(known, "WELL_KEY", "left_anti")
    return orphans.join(parents, F.substring("WELL_KEY", 1, 12) == F.col("_P"), "left").select(
        "WELL_KEY", "ROWS", "FIRST_DAY", "LAST_DAY", F.coalesce("PARENT_KNOWN", F.lit(False)).alias("PARENT_KNOWN"))


READING_COLUMNS = ("WELL_KEY", "DATE_TIME", *MEASURES, "RECORDED_AT")


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Sets of identical rows (nulls equal) delivered at least twice."""
    return readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("COPIES")).where(F.col("COPIES") > 1)


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Readings of one completion and time that exist in several versions.
    Rows are shuffled once, by completion and time; both steps use that."""
    together = readings.select(*READING_COLUMNS).repartition("WELL_KEY", "DATE_TIME")
    out = together.distinct().groupBy("WELL_KEY", "DATE_TIME").agg(
        F.count(F.lit(1)).alias("VERSIONS"),
        F.min("RECORDED_AT").alias("FIRST_RECORDED_AT"), F.max("RECORDED_AT").alias("LAST_RECORDED_AT"),
        F.min("GAS_PRODUCTION_VOLUME").alias("GAS_MIN"), F.max("GAS_PRODUCTION_VOLUME").alias("GAS_MAX"))
    return out.where(F.col("VERSIONS") > 1)


def gas_restatement(readings: DataFrame) -> DataFrame:
    """Gas of each production month as known at the end of each month in which
    any of its readings was recorded.

    Rows of one completion and time are versions of one reading.  The one
    recorded last holds, and of several the one with the most gas.  So each
    version holds from its recording month to the next one of its reading, and
    these spans are added up before months are compared with each other."""
    def month(column: str) -> Column:
        return F.trunc(F.to_date(column), "month")

    reading = ["WELL_KEY", "DATE_TIME"]
    versions = readings.select(*reading, "RECORDED_AT", "GAS_PRODUCTION_VOLUME").repartition(*reading).groupBy(
        *reading, month("RECORDED_AT").alias("SINCE")).agg(
        F.max(F.struct("RECORDED_AT", "GAS_PRODUCTION_VOLUME"))["GAS_PRODUCTION_VOLUME"].alias("GAS"))
    until = F.lead("SINCE").over(Window.partitionBy(*reading).orderBy("SINCE"))
    spans = versions.withColumn("UNTIL", until).groupBy(month("DATE_TIME").alias("MONTH"), "SINCE", "UNTIL").agg(
        F.count(F.lit(1)).alias("READINGS"), F.sum(F.coalesce("GAS", F.lit(0.0))).alias("GAS"))
    months = spans.select("MONTH", F.col("SINCE").alias("RECORDED_MONTH")).distinct()
    holds = (F.col("SINCE") <= F.col("RECORDED_MONTH")) & (F.col("UNTIL").isNull() | (F.col("UNTIL") > F.col("RECORDED_MONTH")))
    known = months.join(spans, "MONTH").where(holds).groupBy("MONTH", "RECORDED_MONTH").agg(
        F.sum("READINGS").alias("KNOWN_READINGS"), F.sum("GAS").alias("KNOWN_GAS"))
    final = F.max_by("KNOWN_GAS", "RECORDED_MONTH").over(Window.partitionBy("MONTH"))
    return known.withColumn("SHARE", F.try_divide("KNOWN_GAS", final))


def late_readings(readings: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per completion: readings recorded at or after midnight ``lag_days``
    after their day, too late for the daily load."""
    day = F.to_date("DATE_TIME")
    late = F.col("RECORDED_AT") >= F.date_add(day, lag_days).cast("timestamp_ntz")
    delay = F.when(late, F.datediff(F.to_date("RECORDED_AT"), day))
    out = readings.groupBy("WELL_KEY").agg(
        F.count_if(late).alias("LATE_ROWS"), F.count(F.lit(1)).alias("ALL_ROWS"),
        F.max(delay).cast("int").alias("MAX_DELAY_DAYS"))
    return out.where(F.col("LATE_ROWS") > 0)


def last_production_day(history: DataFrame, as_of) -> DataFrame:
    producing = F.when(F.col("GAS_PRODUCTION_VOLUME") > 0, F.col("DATE_TIME"))
    out = history.groupBy("WELL_KEY").agg(
        F.max("DATE_TIME").alias("LAST_REPORTED_DAY"), F.max(producing).alias("LAST_PRODUCING_DAY"))
    return out.withColumn("DAYS_SINCE", F.datediff(_date(as_of), F.col("LAST_PRODUCING_DAY")).cast("int"))


def monthly_production(history: DataFrame) -> DataFrame:
    month = F.trunc("DATE_TIME", "month").alias("MONTH")
    return history.groupBy("WELL_KEY", month).agg(
        *[F.sum(v).alias(v) for v in VOLUMES],
        F.count(F.lit(1)).alias("REPORTED_DAYS"),
        F.count_if(F.col("GAS_PRODUCTION_VOLUME") > 0).alias("PRODUCING_DAYS"))


def cumulative_production(history: DataFrame) -> DataFrame:
    """Running gas, oil and water per well through each day (nulls as 0).
    The window holds one row per well-day, never raw readings."""
    w = Window.partitionBy("WELL_KEY").orderBy("DATE_TIME").rowsBetween(Window.unboundedPreceding, 0)
    cum = {"CUM_GAS": "GAS_PRODUCTION_VOLUME", "CUM_OIL": "OIL_PRODUCTION_VOLUME",
           "CUM_WATER": "WATER_PRODUCTION_VOLUME"}
    return history.select("WELL_KEY", "DATE_TIME", *[
        F.sum(F.coalesce(F.col(src), F.lit(0.0))).over(w).alias(name) for name, src in cum.items()])


def area_field_totals(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily totals per area and field; ``labels`` maps WELL_KEY to its
    (relabelled) AREA_NAME and FIELD_NAME."""
    joined = history.join(labels.select("WELL_KEY", "AREA_NAME", "FIELD_NAME"), "WELL_KEY")
    return joined.groupBy("AREA_NAME", "FIELD_NAME", "DATE_TIME").agg(
        F.count(F.lit(1)).alias("WELLS"), *[F.sum(v).alias(v) for v in VOLUMES])


def storage_balance(history: DataFrame, storage_wells: DataFrame) -> DataFrame:
    """Daily injection, withdrawal, net and running balance of storage wells.
    The running sum is over one row per calendar day."""
    daily = history.join(storage_wells.select("WELL_KEY"), "WELL_KEY", "left_semi").groupBy("DATE_TIME").agg(
        F.count(F.lit(1)).alias("WELLS"),
        F.sum(F.coalesce("GAS_INJECTION_VOLUME", F.lit(0.0))).alias("INJECTED"),
        F.sum(F.coalesce("GAS_PRODUCTION_VOLUME", F.lit(0.0))).alias("WITHDRAWN"))
    daily = daily.withColumn("NET", F.col("INJECTED") - F.col("WITHDRAWN"))
    w = Window.orderBy("DATE_TIME").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("BALANCE", F.sum("NET").over(w))


def gas_rate_quantiles(history: DataFrame, areas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily well gas per area and
    month (rank error about 1/accuracy of the group size)."""
    rows = history.where(F.col("GAS_PRODUCTION_VOLUME").isNotNull()).join(
        areas.select("WELL_KEY", "AREA_NAME"), "WELL_KEY")
    q = F.percentile_approx("GAS_PRODUCTION_VOLUME", [0.5, 0.9], accuracy)
    out = rows.groupBy("AREA_NAME", F.trunc("DATE_TIME", "month").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("WELL_DAYS"), q.alias("_q"))
    return out.select("AREA_NAME", "MONTH", "WELL_DAYS", F.col("_q")[0].alias("P50_GAS"), F.col("_q")[1].alias("P90_GAS"))


def approx_producing_completions(readings: DataFrame, completions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct producing completions per area and month, straight
    from the readings (HyperLogLog++; relative error about ``rsd``).  Only one
    row per completion and month is joined with the areas."""
    producing = readings.where(F.col("GAS_PRODUCTION_VOLUME") > 0).select(
        "WELL_KEY", F.trunc(F.to_date("DATE_TIME"), "month").alias("MONTH")).distinct()
    return producing.join(completions.select("WELL_KEY", "AREA_NAME"), "WELL_KEY", "left").groupBy("AREA_NAME", "MONTH").agg(
        F.approx_count_distinct("WELL_KEY", rsd).alias("PRODUCING_COMPLETIONS"))
