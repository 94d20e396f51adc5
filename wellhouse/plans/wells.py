"""Well-master jobs: scope, key parts, latest completion, attributes,
locations, the declared well layout and the bootstrap sample."""
from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse import DEFAULT_AREAS, schemas
from wellhouse.functions.keys import id_text
from wellhouse.operators import wells as ops
from wellhouse.operators.declines import export_entries, export_lines
from wellhouse.plans.common import Inputs
from wellhouse.sources.tables import TableStore

WELL_TABLE = "well_information"


def in_scope_completions(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS) -> DataFrame:
    """Completions of the Kenai and Cook Inlet Offshore areas, unchanged."""
    return ops.in_scope_completions(Inputs(spark, base_dir).completions, areas)


def completion_key_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent key, rank, API number and survey request id of every completion."""
    return ops.completion_key_parts(Inputs(spark, base_dir).completions)


def tied_top_completions(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS) -> DataFrame:
    """Completions sharing the highest rank of their in-scope parent."""
    return ops.tied_top_completions(ops.in_scope_completions(Inputs(spark, base_dir).completions, areas))


def basic_master(inputs: Inputs, areas=DEFAULT_AREAS) -> DataFrame:
    return ops.well_master_basic(inputs.completions, inputs.attributes, areas)


def well_master_basic(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS) -> DataFrame:
    """Basic well master, loaded by emptying the well table (schema kept)
    and appending the rows."""
    master = basic_master(Inputs(spark, base_dir), areas)
    store = TableStore.for_run(spark, "wells")
    store.truncate(WELL_TABLE, master.schema)
    store.append(WELL_TABLE, master, staged=False)
    return store.read(WELL_TABLE)


def storage_area_relabel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage completions reported under their own area."""
    c = Inputs(spark, base_dir).completions
    return ops.relabel_storage(c).select("WELL_KEY", "FIELD_NAME", "AREA_NAME")


def attribute_file_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The attribute file as text with the missing-value marker as null."""
    return Inputs(spark, base_dir).attributes


def well_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alaska well locations from the bottom-hole and surface layers."""
    i = Inputs(spark, base_dir)
    return ops.well_locations(i.bottom_holes, i.surface_holes)


def enriched_raw(inputs: Inputs, areas=DEFAULT_AREAS) -> DataFrame:
    locations = ops.locations_with_sources(inputs.bottom_holes, inputs.surface_holes)
    return ops.enriched_before_conform(basic_master(inputs, areas), locations)


def enriched_master(inputs: Inputs, areas=DEFAULT_AREAS) -> DataFrame:
    return ops.conform(enriched_raw(inputs, areas), sources=ops.ENRICHED_SOURCES)


def well_master_enriched(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS,
                         snapshot_time: str | None = None) -> DataFrame:
    """Enriched well master in the declared 65-column layout: replaces the
    well table and leaves a CSV snapshot named after the run time."""
    table = enriched_master(Inputs(spark, base_dir), areas)
    store = TableStore.for_run(spark, "wells")
    result = store.replace(WELL_TABLE, table)
    stamp = snapshot_time or _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    store.write_csv_snapshot("well_information_snapshot", result, stamp)
    return result


def location_fanout_wells(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS) -> DataFrame:
    """In-scope wells repeated by the location join."""
    i = Inputs(spark, base_dir)
    return ops.location_fanout(basic_master(i, areas), ops.well_locations(i.bottom_holes, i.surface_holes))


def well_layout_cast_failures(spark: SparkSession, base_dir: str, areas=DEFAULT_AREAS) -> DataFrame:
    """Values lost per target column when the enriched master is conformed."""
    return ops.layout_cast_failures(enriched_raw(Inputs(spark, base_dir), areas))


def completion_master_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion rows the well table cannot take or that contradict themselves."""
    return ops.completion_master_checks(Inputs(spark, base_dir).completions)


def attribute_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute keys given more than once."""
    i = Inputs(spark, base_dir)
    return ops.attribute_key_conflicts(i.well_attributes, i.completions)


def bootstrap_sample_wells(spark: SparkSession, base_dir: str, size: int = 200) -> DataFrame:
    """Well table bootstrapped from a fixed sample of Kenai completions;
    replaces the well table."""
    wells = ops.bootstrap_wells(ops.bootstrap_sample(Inputs(spark, base_dir).completions, size=size))
    store = TableStore.for_run(spark, "bootstrap")
    return store.replace(WELL_TABLE, wells)


def bootstrap_sample_production(spark: SparkSession, base_dir: str, size: int = 200) -> DataFrame:
    """Every reading of the sampled completions, re-keyed to the parent, not
    aggregated; empties the production table, then appends."""
    i = Inputs(spark, base_dir)
    sample = ops.bootstrap_sample(i.completions, size=size).select("WELL_KEY")
    # the sample holds at most ``size`` keys, so broadcasting it is bounded
    rows = i.completion_production.join(F.broadcast(sample), "WELL_KEY", "left_semi").select(
        F.substring("WELL_KEY", 1, 12).alias("WELL_KEY"), F.to_date("DATE_TIME").alias("DATE_TIME"),
        *schemas.MEASURES)
    store = TableStore.for_run(spark, "bootstrap")
    store.truncate("production_history", rows.schema)
    store.append("production_history", rows, staged=False)
    return store.read("production_history")


def well_source_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which source systems know each well and with how many rows, to find
    wells that some system lacks."""
    i = Inputs(spark, base_dir)
    return ops.source_crosswalk({
        "COMPLETIONS": i.completions.select("WELL_KEY"),
        "PRODUCTION": i.completion_production.select("WELL_KEY"),
        "ATTRIBUTES": i.well_attributes.select("WELL_KEY"),
        "BOTTOM_HOLES": i.bottom_holes.select("API"),
        "SURFACE_HOLES": i.surface_holes.select(id_text("API")),
        "PROPERTIES": i.econ_properties.select("ENERTIA_CODE"),
        "FORECAST_LINES": export_entries(export_lines(i.forecast_exports)).select("API"),
        "SURVEYS": i.survey_payloads.select("api"),
        "CONFIG_REQUESTS": i.config_requests.select("WELL_KEY"),
        "CONFIGS": i.config_registry.select("WELL_KEY"),
    })
