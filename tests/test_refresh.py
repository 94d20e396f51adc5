"""Loads on one lasting store, and loads into declared tables."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wellhouse import schemas
from wellhouse.functions.keys import id_text
from wellhouse.operators.targets import MissingColumns, fitted
from wellhouse.plans import configs, declines, production, surveys, wells
from wellhouse.plans.common import Inputs
from wellhouse.plans.deliveries import DELIVERIES_TABLE, load_deliveries
from wellhouse.plans.refresh import refresh_production, refresh_warehouse
from wellhouse.sources.inputs import read_input
from wellhouse.sources.tables import TableStore


def sizes(df):
    return df.count(), df.select("WELL_KEY").where("WELL_KEY is not null").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_holds_what_the_single_jobs_return_and_runs_again(spark, scale):
    base = str(data_root() / scale)
    inputs, store = Inputs(spark, base), TableStore.for_run(spark, "test")
    store.append(surveys.CONFIG_TABLE, inputs.config_registry)
    got = {r.TABLE_NAME: (r.ROWS, r.WELLS) for r in refresh_warehouse(store, inputs).collect()}
    locations = wells.well_locations(spark, base).select("API_FM")
    heads = surveys.survey_headers(spark, base).select("WELL_KEY")
    assert got == {
        "well_information": sizes(wells.well_master_basic(spark, base).join(locations, "API_FM", "left")),
        "production_history": sizes(production.production_history_rebuild(spark, base)),
        "decline_analyses": sizes(declines.decline_analyses_import(spark, base)),
        "wellbore_config": sizes(inputs.config_registry.select("WELL_KEY").union(heads)),
        "wellbore_config_details": sizes(surveys.deviation_survey_import(spark, base))}
    snapshot, = [p for p in store.fs.children(store.root) if "snapshot" in p]
    saved = spark.read.csv(snapshot, header=True, nullValue="NA")
    assert saved.columns == schemas.WELL_INFORMATION.names and saved.count() == got["well_information"][0]
    assert {r.TABLE_NAME: (r.ROWS, r.WELLS) for r in refresh_warehouse(store, inputs).collect()} == got


def test_jobs_take_other_sources_and_leave_empty_tables_readable(spark):
    nothing = lambda name: spark.createDataFrame([], schemas.INPUTS[name])
    store = TableStore.for_run(spark, "test")
    store.append(surveys.CONFIG_TABLE, nothing("config_registry"))
    assert {(r.ROWS, r.WELLS) for r in refresh_warehouse(store, Inputs(spark, read=nothing)).collect()} == {(0, 0)}


def test_a_missing_column_stops_the_load_before_the_target_changes(spark, monkeypatch):
    base = str(data_root() / "sf0.001")
    store, inputs = TableStore.for_run(spark, "test"), Inputs(spark, base)
    store.replace(wells.WELL_TABLE, wells.enriched_master(inputs))
    refresh_production(store, inputs)
    before = sizes(production.read_history(store))
    whole = production.ops.production_history
    monkeypatch.setattr(production.ops, "production_history", lambda *args: whole(*args).drop("TUBING_PRESSURE"))
    with pytest.raises(MissingColumns, match="TUBING_PRESSURE"):
        refresh_production(store, inputs)
    assert sizes(production.read_history(store)) == before


def test_ids_stay_unique_on_a_new_store(spark):
    row = lambda i, day: (i, "500010000100", f"Config {i}", "Tubing", "1", "2", "3", dt.date(2024, 1, day), dt.datetime(2024, 1, day))
    registry = spark.createDataFrame([("500010000100", 1), ("500010000100", 2)], "WELL_KEY string, WB_CONFIG_ID int")
    store, ids = TableStore.for_run(spark, "test"), []
    for rows in ([row(1, 1)], [row(1, 1), row(2, 2)]):
        batch = {"config_requests": spark.createDataFrame(rows, schemas.INPUTS["config_requests"]), "config_registry": registry}
        ids += [int(r.WB_CONFIG_ID) for r in configs.register_configs(store, Inputs(spark, read=batch.__getitem__)).collect()]
    assert ids == [3, 4]


def test_deliveries_are_fitted_or_rejected_whole(spark):
    readings = read_input(spark, str(data_root() / "sf0.001"), "completion_production").limit(50).checkpoint()
    text = readings.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA") if c in schemas.MEASURES else F.lit(None)).alias(c)
                             for c in reversed(readings.columns)]).withColumn("REMARK", F.lit("x"))
    store, day = TableStore.for_run(spark, "test"), dt.date(2000, 1, 1)
    report = load_deliveries(store, [(day, readings), (dt.date(2000, 2, 1), text), (dt.date(2000, 3, 1), readings.drop("WELL_KEY", "RECORDED_AT"))])
    assert [(r.STATUS, r.MISSING) for r in report.orderBy("MONTH").collect()] == [
        ("loaded", None), ("loaded", None), ("rejected", "WELL_KEY,RECORDED_AT")]
    held = store.read(DELIVERIES_TABLE)
    assert held.schema == schemas.INPUTS["completion_production"]
    assert held.exceptAll(readings.union(readings)).count() == 0 and held.count() == 100
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        fitted(text.withColumn("TUBING_PRESSURE", F.lit("high")), schemas.INPUTS["completion_production"]).collect()


def test_numeric_ids_keep_their_digits(spark):
    rows = spark.createDataFrame([(502830001000.0,), (50.0,), (None,), (12345678901234.0,)], "id double")
    assert [r[0] for r in rows.select(id_text("id")).collect()] == ["502830001000", "000000000050", None, "12345678901234"]
