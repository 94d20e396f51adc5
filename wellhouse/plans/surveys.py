"""Survey jobs: well list, requests, fetch, classification, the import of
headers and stations, coverage, and the JSON and time views of the saved
responses."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse import DEFAULT_AS_OF
from wellhouse.operators import surveys as ops
from wellhouse.plans.common import Inputs
from wellhouse.plans.wells import enriched_master
from wellhouse.sources.survey_service import fetch_surveys
from wellhouse.sources.tables import TableStore

CONFIG_TABLE = "wellbore_config"
DETAILS_TABLE = "wellbore_config_details"
WRITTEN_BY, SURVEY_IMPORT = "WRITTEN_BY", "survey import"  # marks the import's own headers
RESPONSES_TABLE = "survey_responses"
QUARANTINE_TABLE = "survey_quarantine"
PARSED_TABLE = "survey_parsed"


def survey_wells(inputs: Inputs) -> DataFrame:
    return ops.survey_wells(enriched_master(inputs))


def classified(inputs: Inputs) -> DataFrame:
    return ops.classify(survey_wells(inputs), ops.latest_responses(inputs.survey_payloads))


def survey_well_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct wells, names, API numbers and spud dates the import works through."""
    return ops.survey_well_list(enriched_master(Inputs(spark, base_dir)))


def survey_resume_list(spark: SparkSession, base_dir: str, start: int = 291) -> DataFrame:
    """The well list from a fixed position of a total order onward."""
    return ops.resume_list(ops.survey_well_list(enriched_master(Inputs(spark, base_dir))), start)


def survey_request_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service request of each survey well with a valid API number."""
    return ops.request_urls(survey_wells(Inputs(spark, base_dir)))


def survey_service_fetch(spark: SparkSession, base_dir: str, transport=None, concurrency: int = 8,
                         attempts: int = 3) -> DataFrame:
    """Fetch each survey well's stations from the service and save the raw
    responses (status, body, fetch time, transport error)."""
    requests = ops.request_urls(survey_wells(Inputs(spark, base_dir)))
    responses = fetch_surveys(requests, transport, concurrency, attempts)
    return TableStore.for_run(spark, "surveys").replace(RESPONSES_TABLE, responses)


def survey_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """usable / no_data / missing / error per survey well."""
    return classified(Inputs(spark, base_dir)).select("WELL_KEY", "API14", "STATUS", "STATIONS")


def survey_headers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Initial configuration header per usable survey, appended to the
    configuration table."""
    rows = ops.headers(classified(Inputs(spark, base_dir)), as_of)
    store = TableStore.for_run(spark, "surveys")
    store.append(CONFIG_TABLE, rows, staged=False)
    return store.read(CONFIG_TABLE)


def survey_coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wells tried, wells without a usable survey, errors and their ratio."""
    return ops.coverage(classified(Inputs(spark, base_dir)))


def survey_running_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running progress of the import after each well."""
    return ops.running_coverage(classified(Inputs(spark, base_dir)))


def import_surveys(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF,
                   wells: DataFrame | None = None) -> dict[str, DataFrame]:
    """The survey import: saves the chosen responses, skips wells whose
    stations are already loaded, appends headers and stations, and writes
    the coverage report.  Returns the frames written by this run.  ``wells``
    are the survey wells, by default those of the inputs.

    Stations mark a well as loaded, so they are written last, and a header
    that a stopped import wrote is not written again: its next run leaves the
    tables as one whole run would.  Headers from other sources don't count."""
    spark = store.spark
    store.replace(RESPONSES_TABLE, ops.latest_responses(inputs.survey_payloads))
    responses = store.read(RESPONSES_TABLE)
    wells = survey_wells(inputs) if wells is None else wells
    if store.exists(DETAILS_TABLE):
        wells = wells.join(store.read(DETAILS_TABLE).select("WELL_KEY").distinct(), "WELL_KEY", "left_anti")
    graded = ops.classify(wells, responses).persist()
    try:
        heads = ops.headers(graded, as_of).withColumn(WRITTEN_BY, F.lit(SURVEY_IMPORT))
        if store.exists(CONFIG_TABLE) and WRITTEN_BY in store.read(CONFIG_TABLE).columns:
            written = store.read(CONFIG_TABLE).where(F.col(WRITTEN_BY) == SURVEY_IMPORT).select("WELL_KEY")
            heads = heads.join(written, "WELL_KEY", "left_anti")
        heads = store.append(CONFIG_TABLE, heads)
        report = store.replace("survey_coverage_report", ops.coverage(graded), staged=False)
        details = store.append(DETAILS_TABLE, ops.stations(graded))
    finally:
        graded.unpersist()
    return {"headers": heads, "stations": details, "coverage": report, "responses": spark.read.parquet(store.path(RESPONSES_TABLE))}


def deviation_survey_import(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headers and ordered deviation stations of the in-scope wells' saved
    responses; returns the stations loaded by this run."""
    out = import_surveys(TableStore.for_run(spark, "surveys"), Inputs(spark, base_dir), as_of)
    return out["stations"]


def survey_station_loads_rerun(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The import run twice on the same tables: what each run loaded per well
    and what the tables hold afterwards.  The second run must load nothing."""
    store, inputs = TableStore.for_run(spark, "surveys"), Inputs(spark, base_dir)
    first = import_surveys(store, inputs, as_of)["stations"]
    second = import_surveys(store, inputs, as_of)["stations"]
    parts = {"FIRST_RUN_STATIONS": first, "SECOND_RUN_STATIONS": second,
             "HEADER_ROWS": store.read(CONFIG_TABLE), "STATION_ROWS": store.read(DETAILS_TABLE)}
    rows = reduce(DataFrame.union, [df.select("WELL_KEY", F.lit(name).alias("_PART")) for name, df in parts.items()])
    return rows.groupBy("WELL_KEY").agg(*[F.count_if(F.col("_PART") == name).alias(name) for name in parts])


def perforation_true_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertical depths of all completions' perforations, from the deviation surveys."""
    inputs = Inputs(spark, base_dir)
    return ops.perforation_depths(inputs.completions, ops.stations(classified(inputs)))


def survey_station_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impossible or unusable stations per usable survey."""
    return ops.station_checks(classified(Inputs(spark, base_dir)))


def survey_depth_vs_gis_total_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest surveyed station against the GIS total depth."""
    inputs = Inputs(spark, base_dir)
    enriched = enriched_master(inputs)
    graded = ops.classify(ops.survey_wells(enriched), ops.latest_responses(inputs.survey_payloads))
    return ops.depth_vs_gis(ops.stations(graded), enriched)


def wellbore_survey_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable well's ordered stations as one JSON document."""
    return ops.stations_json(classified(Inputs(spark, base_dir)))


def survey_body_parse_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved response parsed leniently into metadata and stations."""
    return ops.lenient_parse(Inputs(spark, base_dir).survey_payloads)


def survey_body_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses whose body is missing or not a JSON document; they are
    written apart from the parsed ones."""
    payloads = Inputs(spark, base_dir).survey_payloads
    store = TableStore.for_run(spark, "surveys")
    bad = store.replace(QUARANTINE_TABLE, ops.quarantine(payloads))
    good = ops.lenient_parse(payloads).where("PARSED")
    store.replace(PARSED_TABLE, good)
    return bad


def survey_metadata_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single values taken from the responses by key and index."""
    return ops.metadata_paths(Inputs(spark, base_dir).survey_payloads)


def survey_element_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every parseable response."""
    return ops.element_records(Inputs(spark, base_dir).survey_payloads)


def survey_retrieval_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrieval stamps read as UTC timestamps."""
    return ops.retrieval_times(Inputs(spark, base_dir).survey_payloads)


def survey_retrieval_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrieval times as Alaska wall-clock time."""
    return ops.retrieval_local_times(Inputs(spark, base_dir).survey_payloads)
