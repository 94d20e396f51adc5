"""Wellbore configuration jobs."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellhouse import DEFAULT_AS_OF
from wellhouse.operators import configs as ops
from wellhouse.operators import surveys as survey_ops
from wellhouse.operators.well_days import config_in_force
from wellhouse.plans.common import Inputs
from wellhouse.plans.production import history_frame
from wellhouse.plans.surveys import classified
from wellhouse.schemas import WELLBORE_CONFIG
from wellhouse.sources.tables import TableStore

CONFIG_TABLE = "wellbore_config"
BATCHES_TABLE = "wellbore_config_batches"
REJECTED_TABLE = "wellbore_config_rejected"
LOCAL_ZONE = "America/Anchorage"


def config_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted or first broken rule per submission; rejected submissions
    are written apart with their reason."""
    report = ops.validation_report(Inputs(spark, base_dir).config_requests)
    store = TableStore.for_run(spark, "configs")
    store.replace(REJECTED_TABLE, report.where("NOT ACCEPTED"))
    store.replace("wellbore_config_accepted", report.where("ACCEPTED"))
    return report


def register_configs(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validate a batch of submissions, number the accepted ones after the
    highest id in ``store``'s configuration table and in the registry,
    append them, and write the rejected ones apart.  So ids stay unique per
    well across batches, whether or not the table holds the registry's rows.

    The table of batches is written before the configuration table and says
    which submissions (by ``request_id``) have their number.  A stopped run's
    numbered rows are appended first by the next one, and no submission is
    registered or rejected twice."""
    _append_numbered(store)
    requests = inputs.config_requests
    report = ops.validation_report(requests)
    rejected = requests.join(report.where("NOT ACCEPTED"), "request_id")
    store.append(REJECTED_TABLE, _unseen(store, REJECTED_TABLE, rejected))
    current = inputs.config_registry.select("WELL_KEY", "WB_CONFIG_ID")
    if store.exists(CONFIG_TABLE):
        current = current.union(store.read(CONFIG_TABLE).select("WELL_KEY", "WB_CONFIG_ID"))
    staged = store.append(BATCHES_TABLE, ops.register(_unseen(store, BATCHES_TABLE, requests), current, as_of))
    _append_numbered(store)
    return staged


def _unseen(store: TableStore, name: str, requests: DataFrame) -> DataFrame:
    """The submissions that the table does not hold yet."""
    if not store.exists(name):
        return requests
    seen = store.read(name).select("request_id")
    return requests.join(seen, "request_id", "left_anti").select(*requests.columns)


def _append_numbered(store: TableStore) -> None:
    """Append numbered submissions that the configuration table lacks."""
    if not store.exists(BATCHES_TABLE):
        return
    rows = store.read(BATCHES_TABLE).drop("request_id")
    if store.exists(CONFIG_TABLE):
        keys = ["WELL_KEY", "WB_CONFIG_ID", "CONFIG_NAME", "DATE_TIME"]
        rows = rows.join(store.read(CONFIG_TABLE), keys, "left_anti").select(*rows.columns)
    store.append(CONFIG_TABLE, rows)


def wellbore_config_registration(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bulk validation and numbering of submitted configurations."""
    inputs = Inputs(spark, base_dir)
    store = TableStore.for_run(spark, "configs")
    store.append(CONFIG_TABLE, inputs.config_registry.select(*[f.name for f in WELLBORE_CONFIG.fields]))
    return register_configs(store, inputs, as_of)


def assembled(inputs: Inputs, as_of=DEFAULT_AS_OF) -> DataFrame:
    registry = inputs.config_registry
    heads = survey_ops.headers(classified(inputs), as_of)
    regs = ops.register(inputs.config_requests, registry, as_of)
    return ops.config_union(registry, heads, regs)


def wellbore_config_union(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Existing rows, survey headers and form registrations in one table."""
    return assembled(Inputs(spark, base_dir), as_of)


def current_wellbore_config(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each well's current configuration."""
    return ops.current_config(assembled(Inputs(spark, base_dir), as_of))


def production_day_wellbore_config(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wellbore configuration in force on every well-day of the history."""
    inputs = Inputs(spark, base_dir)
    return config_in_force(history_frame(inputs, as_of), assembled(inputs, as_of))


def config_dates_iso_text(spark: SparkSession, base_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Local configuration dates as UTC ISO 8601 text."""
    return ops.iso_dates(Inputs(spark, base_dir).config_registry, zone)
