"""Loads of production deliveries into one declared table."""
from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellhouse.operators.targets import MissingColumns, fitted
from wellhouse.schemas import INPUTS
from wellhouse.sources.tables import TableStore

DELIVERIES_TABLE = "production_deliveries"
READINGS = INPUTS["completion_production"]


def load_deliveries(store: TableStore, deliveries: Iterable[tuple[date, DataFrame]]) -> DataFrame:
    """Append monthly deliveries to the declared table of readings.

    Deliveries may order their columns freely, hold values as text and have
    further columns.  One that lacks a declared column is rejected before
    any of its rows is written, and the others still load.  Returns a row for each
    delivery: STATUS (loaded or rejected), MISSING, the columns it lacks, and
    what the table holds of its month.
    """
    if not store.exists(DELIVERIES_TABLE):
        store.create(DELIVERIES_TABLE, READINGS)
    outcomes = []
    for month, rows in deliveries:
        try:
            store.append(DELIVERIES_TABLE, fitted(rows, READINGS), staged=False)
            outcomes.append((month, "loaded", None))
        except MissingColumns as error:
            outcomes.append((month, "rejected", ",".join(error.names)))
    report = store.spark.createDataFrame(outcomes, "MONTH date, STATUS string, MISSING string")
    held = store.read(DELIVERIES_TABLE, READINGS).groupBy(F.trunc("DATE_TIME", "month").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("LOADED_ROWS"), F.sum("GAS_PRODUCTION_VOLUME").alias("LOADED_GAS"))
    return report.join(held, "MONTH", "left").select(
        "MONTH", "STATUS", "MISSING", F.coalesce("LOADED_ROWS", F.lit(0)).alias("LOADED_ROWS"), "LOADED_GAS")
