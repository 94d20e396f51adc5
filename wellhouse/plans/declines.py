"""Decline-forecast jobs."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellhouse import DEFAULT_AS_OF
from wellhouse.operators import declines as ops
from wellhouse.plans.common import Inputs
from wellhouse.sources.tables import TableStore

DECLINE_TABLE = "decline_analyses"
EXPORT_QUARANTINE = "forecast_export_quarantine"


def decline_analyses_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast lines of proved producing Kenai and Cook Inlet properties for
    the planning scenarios; drops and recreates the decline table."""
    i = Inputs(spark, base_dir)
    rows = ops.decline_analyses(i.econ_properties, i.decline_lines)
    return TableStore.for_run(spark, "declines").replace(DECLINE_TABLE, rows)


def forecast_expression_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tokens of every decline line's expression."""
    return ops.typed_expressions(Inputs(spark, base_dir).decline_lines)


def declines_unmatched_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without a property and proved producing properties without lines."""
    i = Inputs(spark, base_dir)
    return ops.unmatched_properties(i.econ_properties, i.decline_lines)


def decline_scenario_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per well and scenario: forecast present, gas segment, start month."""
    i = Inputs(spark, base_dir)
    return ops.scenario_coverage(ops.decline_analyses(i.econ_properties, i.decline_lines))


def property_completion_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each economics property names a completion, a parent or nothing."""
    i = Inputs(spark, base_dir)
    return ops.property_completion_match(i.econ_properties, i.completions)


def forecast_export_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry lines of the forecast export files; lines fitting no layout are
    written to a quarantine table beside the result."""
    lines = ops.export_lines(Inputs(spark, base_dir).forecast_exports).persist()
    store = TableStore.for_run(spark, "exports")
    store.replace(EXPORT_QUARANTINE, ops.export_quarantine(lines))
    result = store.replace("forecast_export_entries", ops.export_entries(lines))
    lines.unpersist()
    return result


def forecast_export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the forecast export files that fit no layout."""
    return ops.export_quarantine(ops.export_lines(Inputs(spark, base_dir).forecast_exports))


def forecast_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported forecasts that the economics database lacks or holds differently."""
    i = Inputs(spark, base_dir)
    entries = ops.export_entries(ops.export_lines(i.forecast_exports))
    return ops.export_reconciliation(entries, i.econ_properties, i.decline_lines)


def forecast_vs_actual_gas(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each well's forecast initial gas rate, by scenario and start month,
    against its actual average daily gas in that month."""
    from wellhouse.plans.production import history_frame
    i = Inputs(spark, base_dir)
    return ops.forecast_vs_actual(i.econ_properties, i.decline_lines, history_frame(i, as_of))
