"""Refresh of the forecasting database: all loads on one lasting store.

Every load reads what earlier ones wrote: production and surveys take their
wells from the stored well table, and surveys skip wells whose stations are
stored.  A refresh can run again at any time.
"""
from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellhouse import DEFAULT_AS_OF
from wellhouse.operators import declines as decline_ops
from wellhouse.operators import production as production_ops
from wellhouse.operators import surveys as survey_ops
from wellhouse.operators.targets import fitted
from wellhouse.plans.common import Inputs, code_lengths
from wellhouse.plans.declines import DECLINE_TABLE
from wellhouse.plans.production import HISTORY, load_history, read_history
from wellhouse.plans.surveys import CONFIG_TABLE, DETAILS_TABLE, import_surveys
from wellhouse.plans.wells import WELL_TABLE, enriched_master
from wellhouse.schemas import DECLINE_ANALYSES, PRODUCTION_HISTORY
from wellhouse.sources.tables import TableStore

STORED_TABLES = (WELL_TABLE, HISTORY, DECLINE_TABLE, CONFIG_TABLE, DETAILS_TABLE)


def refresh_wells(store: TableStore, inputs: Inputs, run_time: _dt.datetime) -> None:
    """Replace the well table, and save it as a CSV file named after the run time."""
    wells = store.replace(WELL_TABLE, enriched_master(inputs), staged=False)
    store.write_csv_snapshot(f"{WELL_TABLE}_snapshot", wells, run_time.strftime("%Y-%m-%d %H:%M:%S.%f"))


def refresh_production(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF) -> None:
    """Replace the history with the daily production of the stored wells.  A
    well that the table repeats, for several locations, counts once."""
    wells = store.read(WELL_TABLE).select("WELL_KEY").distinct()
    history = production_ops.production_history(
        inputs.completion_production, wells, as_of, code_lengths(wells, "WELL_KEY"))
    load_history(store, fitted(history, PRODUCTION_HISTORY, optional=["ENERTIA_CODE"]))


def refresh_declines(store: TableStore, inputs: Inputs) -> None:
    """Replace the decline lines of the planning scenarios."""
    lines = decline_ops.decline_analyses(inputs.econ_properties, inputs.decline_lines)
    store.replace(DECLINE_TABLE, fitted(lines, DECLINE_ANALYSES), staged=False)


def refresh_surveys(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF) -> None:
    """Append headers and stations of stored wells that have no stations yet."""
    import_surveys(store, inputs, as_of, wells=survey_ops.survey_wells(store.read(WELL_TABLE)))


def refresh_warehouse(store: TableStore, inputs: Inputs, as_of=DEFAULT_AS_OF,
                      run_time: _dt.datetime | None = None) -> DataFrame:
    """Run all loads in turn; returns the sizes of the stored tables."""
    refresh_wells(store, inputs, run_time or _dt.datetime.now())
    refresh_production(store, inputs, as_of)
    refresh_declines(store, inputs)
    refresh_surveys(store, inputs, as_of)
    return stored_sizes(store)


def stored_sizes(store: TableStore) -> DataFrame:
    """Rows and distinct wells of each stored table, 0 for tables without rows."""
    def size(name: str) -> DataFrame:
        rows = read_history(store) if name == HISTORY else store.read(name)
        return rows.agg(F.count(F.lit(1)).alias("ROWS"), F.count_distinct("WELL_KEY").alias("WELLS")).select(
            F.lit(name).alias("TABLE_NAME"), "ROWS", "WELLS")

    return reduce(DataFrame.unionByName, map(size, STORED_TABLES))
