"""Jobs stopped after any of their writes and run again leave the tables as one whole run does."""
import datetime as dt

import pytest

from tests.conftest import data_root
from wellhouse.operators import declines
from wellhouse.plans import configs, surveys
from wellhouse.plans.common import Inputs
from wellhouse.sources.tables import TableStore


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Stops the job right after its n-th write."""
    writes_left = -1

    def _count(self, result):
        self.writes_left -= 1
        if self.writes_left == 0:
            raise Stopped
        return result

    def append(self, *args, **options):
        return self._count(super().append(*args, **options))

    def replace(self, *args, **options):
        return self._count(super().replace(*args, **options))


def _tables(store, names):
    return {n: sorted(map(str, store.read(n).collect())) for n in names}


def _compare(spark, prepare, job, tables, stops):
    whole = prepare(StoppingStore.for_run(spark, "test"))
    job(whole)
    expected = _tables(whole, tables)
    assert all(expected.values())
    for n in stops:
        store = prepare(StoppingStore.for_run(spark, "test"))
        store.writes_left = n
        with pytest.raises(Stopped):
            job(store)
        job(store)
        assert _tables(store, tables) == expected, f"stopped after write {n}"


def test_stopped_registration(spark):
    inputs = Inputs(spark, str(data_root() / "sf0.01"))

    def registry(store):
        store.append(configs.CONFIG_TABLE, inputs.config_registry)
        return store

    _compare(spark, registry, lambda store: configs.register_configs(store, inputs),
             [configs.CONFIG_TABLE, configs.BATCHES_TABLE, configs.REJECTED_TABLE], (1, 2, 3))


def test_stopped_survey_import(spark):
    inputs = Inputs(spark, str(data_root() / "sf0.01"))
    _compare(spark, lambda store: store, lambda store: surveys.import_surveys(store, inputs),
             [surveys.CONFIG_TABLE, surveys.DETAILS_TABLE, "survey_coverage_report"], (2, 3))


def test_forecasts_of_one_well_are_added_up(spark):
    properties = spark.createDataFrame(
        [("p1", "502830001000.01", "KEN", "1PDP"), ("p2", "502830001000.02", "KEN", "1PDP")],
        "propnum string, ENERTIA_CODE string, AREA string, RSV_CAT string")
    lines = spark.createDataFrame(
        [(p, 4, s, "PLAN23", k, e) for p, rate in (("p1", "100.0"), ("p2", "50.0"))
         for s, k, e in ((10, "START", "03/2023"), (20, "GAS", f"{rate} X M/D 12 MOS B/0.5 10"))],
        "WELL_KEY string, SECTION int, SEQUENCE int, QUALIFIER string, KEYWORD string, EXPRESSION string")
    history = spark.createDataFrame([("502830001000", dt.date(2023, 3, d), 300.0) for d in (1, 2)],
                                    "WELL_KEY string, DATE_TIME date, GAS_PRODUCTION_VOLUME double")
    row, = declines.forecast_vs_actual(properties, lines, history).collect()
    assert (row["FORECAST_RATE"], row["ACTUAL_RATE"], row["ACTUAL_TO_FORECAST"]) == (150.0, 300.0, 2.0)
