"""What engineers read from the daily history before they forecast a well:
downtime, typical profiles, and the wellbore in use on a day."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellhouse.operators.common import first_per_group
from wellhouse.schemas import MEASURES

CONFIG_VALUES = ("WB_CONFIG_ID", "CONFIG_NAME", "FLOW_PATH", "DATUM_MD_DEPTH")


def downtime_periods(history: DataFrame, last_day) -> DataFrame:
    """Each well's unbroken runs of days without gas or oil after its first
    producing day and up to ``last_day``, with how many of the days were
    reported at all.

    Every row belongs to the latest producing day up to it, so a period is
    the time between two neighbouring producing days; missing days need no
    rows of their own."""
    last_day = F.lit(str(last_day)).cast("date")
    produces = (F.col("GAS_PRODUCTION_VOLUME") > 0) | (F.col("OIL_PRODUCTION_VOLUME") > 0)
    well = Window.partitionBy("WELL_KEY")
    since = F.last(F.when(produces, F.col("DATE_TIME")), ignorenulls=True).over(
        well.orderBy("DATE_TIME").rowsBetween(Window.unboundedPreceding, 0))
    runs = (history.select("WELL_KEY", "DATE_TIME", since.alias("_SINCE")).where("_SINCE is not null")
            .groupBy("WELL_KEY", "_SINCE").agg((F.count(F.lit(1)) - 1).cast("int").alias("REPORTED_DAYS")))
    following = F.lead("_SINCE").over(well.orderBy("_SINCE"))
    periods = runs.select("WELL_KEY", F.date_add("_SINCE", 1).alias("START_DAY"),
                          F.coalesce(F.date_sub(following, 1), last_day).alias("END_DAY"), "REPORTED_DAYS")
    return periods.where("END_DAY >= START_DAY").select(
        "WELL_KEY", "START_DAY", "END_DAY", (F.datediff("END_DAY", "START_DAY") + 1).alias("DAYS"),
        "REPORTED_DAYS", (F.col("END_DAY") == last_day).alias("ONGOING"))


def type_well_profile(monthly: DataFrame, fields: DataFrame, first_month) -> DataFrame:
    """Typical daily gas rate per field and month on production.

    Wells that already produce in ``first_month``, where the history begins,
    are left out because they started at an unknown time before.  The exact
    percentiles hold one value for each well of a field."""
    starts = (monthly.where("PRODUCING_DAYS > 0").groupBy("WELL_KEY").agg(F.min("MONTH").alias("_START"))
              .where(F.col("_START") > F.lit(first_month)))
    months = (F.year("MONTH") - F.year("_START")) * 12 + F.month("MONTH") - F.month("_START") + 1
    rates = (monthly.where("GAS_PRODUCTION_VOLUME is not null").join(starts, "WELL_KEY").where("MONTH >= _START")
             .select("WELL_KEY", months.cast("int").alias("MONTH_NO"),
                     (F.col("GAS_PRODUCTION_VOLUME") / F.col("REPORTED_DAYS")).alias("RATE")))
    out = rates.join(fields.select("WELL_KEY", "FIELD_NAME"), "WELL_KEY", "left").groupBy("FIELD_NAME", "MONTH_NO").agg(
        F.count("RATE").alias("WELLS"), F.avg("RATE").alias("MEAN_RATE"),
        F.percentile("RATE", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("_P"))
    return out.select("FIELD_NAME", "MONTH_NO", "WELLS", "MEAN_RATE", F.col("_P")[0].alias("LOW_RATE"),
                      F.col("_P")[1].alias("MEDIAN_RATE"), F.col("_P")[2].alias("HIGH_RATE"))


def config_in_force(history: DataFrame, configs: DataFrame) -> DataFrame:
    """Every well-day with the latest configuration dated on or before it.

    Of one day's configurations the latest counts, then the highest id, then
    the smallest values, nulls last.  Both sides are sorted together once per
    well, so many configurations of one well don't multiply its days."""
    age = F.timestamp_diff("MICROSECOND", F.col("DATE_TIME"), F.lit("2100-01-01 00:00:00").cast("timestamp_ntz"))
    order = [age, F.col("WB_CONFIG_ID").isNull(), -F.col("WB_CONFIG_ID")]
    for name in CONFIG_VALUES[1:]:
        order += [F.col(name).isNull(), F.col(name)]
    dated = configs.where("WELL_KEY is not null and DATE_TIME is not null").select(
        "WELL_KEY", F.to_date("DATE_TIME").alias("_DAY"), "DATE_TIME", *CONFIG_VALUES)
    changes = first_per_group(dated, ["WELL_KEY", "_DAY"], order).select(
        "WELL_KEY", F.col("_DAY").alias("DATE_TIME"), F.struct(*CONFIG_VALUES).alias("_CONFIG"))
    days = history.select("WELL_KEY", "DATE_TIME", "TUBING_PRESSURE", "CASING_PRESSURE", F.lit(True).alias("_IS_DAY"))
    upto = Window.partitionBy("WELL_KEY").orderBy("DATE_TIME").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = days.unionByName(changes, allowMissingColumns=True).withColumn(
        "_CONFIG", F.last("_CONFIG", ignorenulls=True).over(upto))
    return both.where("_IS_DAY").select("WELL_KEY", "DATE_TIME", "TUBING_PRESSURE", "CASING_PRESSURE",
                                        *[F.col(f"_CONFIG.{c}").alias(c) for c in CONFIG_VALUES])


def history_differences(clean: DataFrame, restarted: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Days, gas and differing days per well of two histories that should be
    equal, such as one loaded in a single run and one after a stopped run.
    Rows are shuffled as they are, because partial sums of a day are wider."""
    both = clean.withColumn("_CLEAN", F.lit(True)).unionByName(restarted.withColumn("_CLEAN", F.lit(False)))
    both = both.select("WELL_KEY", "DATE_TIME", *MEASURES, "_CLEAN").repartition("WELL_KEY", "DATE_TIME")
    is_clean = F.col("_CLEAN")
    sides = {"CLEAN": is_clean, "RESTARTED": ~is_clean}
    apart = F.lit(False)
    for m in MEASURES:
        low, high = F.min(m), F.max(m)
        apart = apart | (F.count(m) == 1) | F.coalesce(high - low > F.greatest(F.abs(high), F.lit(1.0)) * tolerance, F.lit(False))
    days = both.groupBy("WELL_KEY", "DATE_TIME").agg(
        *[F.count_if(on).alias(f"_{side}_ROWS") for side, on in sides.items()],
        *[F.sum(F.when(on, F.col("GAS_PRODUCTION_VOLUME"))).alias(f"_{side}_GAS") for side, on in sides.items()],
        apart.alias("_APART"))
    differs = (F.col("_CLEAN_ROWS") != 1) | (F.col("_RESTARTED_ROWS") != 1) | F.col("_APART")
    return days.groupBy("WELL_KEY").agg(
        *[F.sum(f"_{side}_ROWS").alias(f"{side}_DAYS") for side in sides],
        *[F.sum(f"_{side}_GAS").alias(f"{side}_GAS") for side in sides], F.count_if(differs).alias("DIFFERING_DAYS"))
