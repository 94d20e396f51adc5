"""Production jobs: full rebuild, incremental load, late merge, replay of
the daily schedule, and the reports built on the daily history."""
from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wellhouse import DEFAULT_AREAS, DEFAULT_AS_OF
from wellhouse.operators import production as ops
from wellhouse.operators import well_days
from wellhouse.operators import wells as well_ops
from wellhouse.plans.common import Inputs, code_lengths
from wellhouse.plans.wells import basic_master
from wellhouse.schemas import MEASURES, PRODUCTION_HISTORY
from wellhouse.sources.tables import TableStore, checkpointed

HISTORY = "production_history"
LOADED_WELLS = "production_loaded_wells"
MONTH = "_MONTH"
HISTORY_KEYS = ["WELL_KEY", "DATE_TIME"]
FEW_WELLS = 500_000  # so many keys, codes and marks fit into any worker's memory
STORED_HISTORY = StructType([*PRODUCTION_HISTORY.fields, StructField(MONTH, IntegerType())])


def with_month(df: DataFrame) -> DataFrame:
    """Adds the partition column of the history table: the calendar month
    as the integer yyyymm (an integer, so reading the folder names back never
    re-types it)."""
    return df.withColumn(MONTH, (F.year("DATE_TIME") * 100 + F.month("DATE_TIME")).cast("int"))


def read_history(store: TableStore, name: str = HISTORY) -> DataFrame:
    """The stored history in its declared columns; empty before the first load."""
    if not store.exists(name):
        return store.spark.createDataFrame([], PRODUCTION_HISTORY)
    return store.read(name, STORED_HISTORY).drop(MONTH)


def in_scope_parents(inputs: Inputs, areas=DEFAULT_AREAS) -> DataFrame:
    """Distinct parent keys of in-scope completions (column WELL_KEY)."""
    c = well_ops.in_scope_completions(inputs.completions, areas)
    return c.select(F.substring("WELL_KEY", 1, 12).alias("WELL_KEY")).distinct()


def history_frame(inputs: Inputs, as_of=DEFAULT_AS_OF, areas=DEFAULT_AREAS, grain: str = "day",
                  zero_fill: bool = False) -> DataFrame:
    parents = in_scope_parents(inputs, areas)
    return ops.production_history(inputs.completion_production, parents, as_of,
                                  code_lengths(parents, "WELL_KEY"), grain=grain, zero_fill=zero_fill)


def load_history(store: TableStore, history: DataFrame) -> DataFrame:
    """Drop the history table and load the rebuilt rows in one overwrite.
    The rows are computed from the readings only, never from the table, so
    no staging copy is needed.  What earlier increments had read no longer
    counts, so the next one looks at all readings."""
    if store.exists(LOADED_WELLS):
        store.truncate(LOADED_WELLS, store.columns(LOADED_WELLS))
    store.replace(HISTORY, with_month(history), partition_by=MONTH, cluster_by=HISTORY_KEYS, staged=False)
    return read_history(store)


def production_history_rebuild(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                               areas=DEFAULT_AREAS) -> DataFrame:
    """Daily production per in-scope parent well, all completions summed,
    up to the last settled day; rebuilds the production history table."""
    history = history_frame(Inputs(spark, base_dir), as_of, areas)
    return load_history(TableStore.for_run(spark, "production"), history).select(*history.columns)


def settled_production_rows(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Readings of settled days (today and yesterday left out)."""
    return ops.settled_rows(Inputs(spark, base_dir).completion_production, as_of)


def production_rollup_zeroed(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily rollup with missing totals reported as zero."""
    return history_frame(Inputs(spark, base_dir), as_of, zero_fill=True)


def production_rollup_by_timestamp(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rollup at the exact reading time, as the source groups it."""
    return history_frame(Inputs(spark, base_dir), as_of, grain="timestamp")


def incremental_load(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF, areas=DEFAULT_AREAS) -> DataFrame:
    """Append to ``store``'s history the settled days each well lacks.

    Marks are read from the target and the increment is staged in full
    before it is appended; a stopped commit is redone as an idempotent
    upsert by the next run, so a rerun or a restart leaves the target as one
    clean run would.  Returns the appended rows.

    Wells that the last increment took with the same code can only lack
    readings that it couldn't see, so closed and never producing wells don't
    make the daily load read old readings again.  All readings after their
    mark are read for other wells only.
    """
    store.recover(HISTORY, HISTORY_KEYS, MONTH, STORED_HISTORY)
    wells = checkpointed(basic_master(inputs, areas).select("WELL_KEY", "ENERTIA_CODE"))
    latest = checkpointed(read_history(store).groupBy("WELL_KEY").agg(F.max("DATE_TIME").alias("DATE_TIME")))
    readings, parts, others = inputs.completion_production, [], wells
    few_wells = wells.count() <= FEW_WELLS
    if store.exists(LOADED_WELLS):
        loaded = store.read(LOADED_WELLS).withColumnsRenamed({"WELL_KEY": "_KEY", "ENERTIA_CODE": "_CODE"})
        same = (wells["WELL_KEY"] == loaded["_KEY"]) & wells["ENERTIA_CODE"].eqNullSafe(loaded["_CODE"])
        last_run = loaded.agg(F.min("AS_OF")).first()[0]
        if last_run is not None:
            others = wells.join(loaded, same, "left_anti")
            parts.append((wells.join(loaded, same, "left_semi"), ops.readings_missed_by(readings, last_run)))
    parts.append((others, readings))
    increment = store.spark.createDataFrame([], PRODUCTION_HISTORY)
    for some, rows in parts:
        # the lowest mark is one scalar; as a constant it prunes the scan
        lowest = ops.high_water_marks(some, latest, as_of).where(~F.col("SKIP")).agg(F.min("MARK")).first()[0]
        if lowest is not None:
            increment = increment.unionByName(ops.incremental_rows(
                rows, some, latest, as_of, code_lengths(some, "ENERTIA_CODE"), lowest, few_wells))
    touched = store.append_new_keys(HISTORY, with_month(increment), HISTORY_KEYS, MONTH, STORED_HISTORY)
    store.replace(LOADED_WELLS, wells.withColumn("AS_OF", F.lit(str(as_of)).cast("date")), staged=False)
    before = latest.withColumnRenamed("DATE_TIME", "_BEFORE")
    return touched.join(before, "WELL_KEY", "left").where("_BEFORE is null or DATE_TIME > _BEFORE").select(
        "WELL_KEY", "DATE_TIME", "ENERTIA_CODE", *MEASURES)


def merge_late_readings(store: TableStore, inputs: Inputs, since, as_of=DEFAULT_AS_OF,
                        areas=DEFAULT_AREAS) -> DataFrame:
    """Upsert into ``store``'s history the well-days that are new or hold
    readings recorded since ``since``; returns the upserted rows with ACTION."""
    parents = in_scope_parents(inputs, areas)
    lengths = code_lengths(parents, "WELL_KEY")
    store.recover(HISTORY, HISTORY_KEYS, MONTH, STORED_HISTORY)
    target = read_history(store)
    affected = checkpointed(ops.affected_days(inputs.completion_production, parents, target, since, as_of, lengths))
    # the earliest affected day is one scalar; as a constant it prunes the wide scan
    first_day = affected.agg(F.min("DATE_TIME")).first()[0]
    changes = ops.late_merge_changes(inputs.completion_production, parents, affected, as_of, lengths, first_day)
    touched = store.upsert(HISTORY, with_month(changes.drop("ACTION")), HISTORY_KEYS, MONTH, STORED_HISTORY)
    return touched.join(affected, HISTORY_KEYS).select(*changes.columns)


def incremental_daily_catchup(spark: SparkSession, base_dir: str, first_run="2024-07-01",
                              last_run=DEFAULT_AS_OF, areas=DEFAULT_AREAS) -> DataFrame:
    """Target left by the daily incremental load run every day from
    ``first_run`` (the initial load) to ``last_run``; shows which late
    readings the scheduled loads miss."""
    inputs = Inputs(spark, base_dir)
    parents = in_scope_parents(inputs, areas)
    return ops.replay_daily_loads(inputs.completion_production, parents, first_run, last_run,
                                  code_lengths(parents, "WELL_KEY"))


def parent_well_prefix_match(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS) -> DataFrame:
    """Readings matched to master wells by their attribute code as a prefix."""
    inputs = Inputs(spark, base_dir)
    wells = basic_master(inputs, areas)
    return ops.prefix_match_counts(inputs.completion_production, wells, code_lengths(wells, "ENERTIA_CODE"))


def production_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading keys naming no completion."""
    i = Inputs(spark, base_dir)
    return ops.orphan_keys(i.completion_production, i.completions)


def duplicate_production_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings delivered more than once with identical values."""
    return ops.duplicate_readings(Inputs(spark, base_dir).completion_production)


def conflicting_production_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of one time that exist in several versions."""
    return ops.conflicting_readings(Inputs(spark, base_dir).completion_production)


def monthly_gas_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each production month's gas changed as late and corrected readings
    arrived; tells when a month is complete enough to forecast from."""
    return ops.gas_restatement(Inputs(spark, base_dir).completion_production)


def late_recorded_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per completion, readings recorded too late for the daily load."""
    return ops.late_readings(Inputs(spark, base_dir).completion_production)


def well_last_production_day(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest settled producing day per well and how long ago it was."""
    return ops.last_production_day(history_frame(Inputs(spark, base_dir), as_of), as_of)


def monthly_well_production(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily history rolled up to calendar months."""
    return ops.monthly_production(history_frame(Inputs(spark, base_dir), as_of))


def well_downtime_periods(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each well's periods without production up to the last settled day."""
    last_settled = date.fromisoformat(str(as_of)) - timedelta(days=2)
    return well_days.downtime_periods(history_frame(Inputs(spark, base_dir), as_of), last_settled)


def type_well_gas_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typical gas rate per field and month on production."""
    inputs = Inputs(spark, base_dir)
    monthly = checkpointed(ops.monthly_production(history_frame(inputs, as_of)))
    first_month = monthly.agg(F.min("MONTH")).first()[0]
    return well_days.type_well_profile(monthly, basic_master(inputs), first_month)


def cumulative_production_to_date(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Running cumulative gas, oil and water per well."""
    return ops.cumulative_production(history_frame(Inputs(spark, base_dir), as_of))


def area_field_daily_totals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily totals by area and field, storage wells under their own area."""
    inputs = Inputs(spark, base_dir)
    labels = well_ops.relabel_storage(basic_master(inputs))
    return ops.area_field_totals(history_frame(inputs, as_of), labels)


def storage_net_injection(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily storage injection, withdrawal and running balance."""
    inputs = Inputs(spark, base_dir)
    storage = basic_master(inputs).where(F.coalesce(F.col("FIELD_NAME").contains("Storage"), F.lit(False)))
    return ops.storage_balance(history_frame(inputs, as_of), storage)


def daily_gas_rate_quantiles(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and P90 of daily well gas per area and month."""
    inputs = Inputs(spark, base_dir)
    return ops.gas_rate_quantiles(history_frame(inputs, as_of), basic_master(inputs))


def approx_producing_wells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct producing completions per area and month."""
    i = Inputs(spark, base_dir)
    return ops.approx_producing_completions(i.completion_production, i.completions)


def wells_without_production(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Master wells with no settled reading at all."""
    inputs = Inputs(spark, base_dir)
    master = basic_master(inputs)
    return ops.wells_without_production(master, inputs.completion_production, as_of,
                                        code_lengths(master, "WELL_KEY"))


def production_high_water_marks(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest loaded day per master well in ``store``'s history, and whether
    an incremental run on ``as_of`` would skip it."""
    history = read_history(store)
    return ops.high_water_marks(basic_master(inputs), history, as_of)


