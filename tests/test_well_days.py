"""Reports on well-days, perforations and exports against day-by-day Python."""
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wellhouse.operators import declines, surveys, well_days
from wellhouse.operators import production as production_ops
from wellhouse.plans import production
from wellhouse.plans.common import Inputs
from wellhouse.schemas import MEASURES
from wellhouse.sources.tables import TableStore

DAY = dt.timedelta(days=1)
FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 3, 20)


def _history(spark, rows):
    values = ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame([(w, d, gas, oil, *[None] * 6) for w, d, gas, oil in rows],
                                 f"WELL_KEY string, DATE_TIME date, {values}")


def test_downtime_periods(spark):
    chance = random.Random(5)
    rows = [(w, FIRST + k * DAY, chance.choice([None, 0.0, 5.0]), chance.choice([None, 0.0, 0.0, 1.0]))
            for w in ("a", "b", "c") for k in range(80) if chance.random() < 0.7] + [("never", FIRST, 0.0, None)]
    got = {tuple(r) for r in well_days.downtime_periods(_history(spark, rows), LAST).collect()}
    want = set()
    for well in ("a", "b", "c"):
        own = {d: (gas or 0) > 0 or (oil or 0) > 0 for w, d, gas, oil in rows if w == well}
        day, start = min(d for d, on in own.items() if on), None
        while day <= LAST + DAY:
            if own.get(day) or day > LAST:
                if start:
                    want.add((well, start, day - DAY, (day - start).days, sum(start <= d < day for d in own), day > LAST))
                start = None
            else:
                start = start or day
            day += DAY
    assert got == want


def test_type_well_profile(spark):
    month = lambda k: dt.date(2020 + k // 12, k % 12 + 1, 1)
    chance, rows = random.Random(3), []
    for w in range(12):
        start = w % 4
        rows += [(f"w{w}", month(k), None if chance.random() < 0.2 else chance.uniform(0, 900), 20 + k % 9, int(k > start))
                 for k in range(start, 15)]
    rows.append(("old", month(0), 5.0, 5, 1))
    monthly = spark.createDataFrame(rows, "WELL_KEY string, MONTH date, GAS_PRODUCTION_VOLUME double, REPORTED_DAYS long, PRODUCING_DAYS long")
    fields = spark.createDataFrame([(f"w{w}", None if w % 3 else "F") for w in range(12)], "WELL_KEY string, FIELD_NAME string")
    rates = {}
    for w, m, gas, days, _ in rows:
        number = (m.year - 2020) * 12 + m.month - 1 - (int(w[1:]) % 4 + 1) if w != "old" else -1
        if gas is not None and number >= 0:
            rates.setdefault((None if int(w[1:]) % 3 else "F", number + 1), []).append(gas / days)
    got = {(r[0], r[1]): r[2:] for r in well_days.type_well_profile(monthly, fields, month(0)).collect()}
    assert set(got) == set(rates)
    for key, values in rates.items():
        assert got[key] == pytest.approx((len(values), np.mean(values), *np.percentile(values, [10, 50, 90])))


def test_configuration_in_force(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    configs = spark.createDataFrame(
        [("a", 1, at(3), "one", 0, None), ("a", 2, at(3), "two", None, 7), ("a", 9, at(5, 8), "early", 1, 1),
         ("a", 3, at(5, 9), None, None, None), ("a", 5, None, "undated", 1, 1), ("A", 1, at(1), "other", 1, 1)],
        "WELL_KEY string, WB_CONFIG_ID int, DATE_TIME timestamp_ntz, CONFIG_NAME string, FLOW_PATH int, DATUM_MD_DEPTH int")
    days = _history(spark, [(w, FIRST + k * DAY, 1.0, None) for w in ("a", "b") for k in range(6)])
    got = {(r.WELL_KEY, r.DATE_TIME.day): tuple(r[4:]) for r in well_days.config_in_force(days, configs).collect()}
    none = (None,) * 4
    assert got == {("b", d): none for d in range(1, 7)} | {
        ("a", 1): none, ("a", 2): none, ("a", 3): (2, "two", None, 7), ("a", 4): (2, "two", None, 7),
        ("a", 5): (3, None, None, None), ("a", 6): (3, None, None, None)}


def test_history_differences(spark):
    rows = [("a", FIRST + k * DAY, float(k), None) for k in range(5)] + [("b", FIRST, None, None)]
    other = rows[1:4] + rows[3:4] + [("a", rows[4][1], None, None), rows[5]]
    got = {r[0]: tuple(r[1:]) for r in well_days.history_differences(_history(spark, rows), _history(spark, other)).collect()}
    assert got == {"a": (5, 5, 10.0, 9.0, 3), "b": (1, 1, None, None, 0)}


def test_perforation_depths(spark):
    well = "500000000001"
    stations = spark.createDataFrame(
        [(well, 100.0, 100.0), (well, 300.0, 200.0), (well, 300.0, 250.0), (well, 200.0, 900.0), (well, None, 5.0),
         (well, float("nan"), 5.0), (well, 400.0, -1.0), ("500000000002", 50.0, 60.0)],
        "WELL_KEY string, DEVIATION_MD double, DEVIATION_TVD double")
    rows = [(well + ".01", 50.0, 200.0), (well + ".02", 300.0, 301.0), (well + ".03", None, float("nan")),
            (well + ".04", -1.0, 0.0), ("500000000002.01", 0.0, 10.0), (None, 1.0, 1.0)]
    completions = spark.createDataFrame(rows, "WELL_KEY string, TOP_PERF_MD double, BOTTOM_PERF_MD double")
    got = {r[0]: (r[2], r[4]) for r in surveys.perforation_depths(completions, stations).collect()}
    assert got == {well + ".01": (50.0, 150.0), well + ".02": (200.0, None), well + ".03": (None, None),
                   well + ".04": (None, 0.0), "500000000002.01": (None, None), None: (None, None)}


def test_export_reconciliation(spark):
    entries = spark.createDataFrame(
        [("500000000001", "plan ", "GAS", "1  X 2"), ("500000000001", "PLAN", "GAS", "1 X 2"), ("500000000001", "PLAN", None, None),
         ("500000000001", "OUT", "OIL", "3"), ("500000000001", "MIX", "OIL", "3"), (None, "PLAN", "GAS", "1")],
        "API string, QUALIFIER string, KEYWORD string, EXPRESSION string")
    properties = spark.createDataFrame([("p1", "500000000001.01"), ("p2", None)], "propnum string, ENERTIA_CODE string")
    lines = spark.createDataFrame(
        [("p1", "PLAN", " GAS", " 1 X   2 "), ("p1", "plan", None, None), ("p1", "IN", "OIL", "3"), ("p1", "MIX", "OIL", "4"),
         ("p2", "PLAN", "GAS", "1"), ("gone", "PLAN", "GAS", "1"), ("p1", None, "GAS", "1")],
        "WELL_KEY string, QUALIFIER string, KEYWORD string, EXPRESSION string")
    got = {r.SCENARIO: tuple(r)[2:] for r in declines.export_reconciliation(entries, properties, lines).collect()}
    assert got == {"PLAN": (2, 2, 2, "same"), "OUT": (1, 0, 0, "not_loaded"), "IN": (0, 1, 0, "not_exported"),
                   "MIX": (1, 1, 0, "different")}


def test_daily_load_reads_only_what_the_last_one_missed(spark):
    """The second load appends the same rows whether or not the wells of the
    first one are remembered, and its filter reaches the scan."""
    base = str(data_root() / "sf0.01")

    class Earlier(Inputs):
        @property
        def completion_production(self):
            return self.table("completion_production").where("RECORDED_AT < timestamp_ntz'2024-12-01 00:00:00'")

    appended = []
    for remembers in (True, False):
        store = TableStore.for_run(spark, "daily")
        production.incremental_load(store, Earlier(spark, base), "2024-12-01")
        if not remembers:
            store.truncate(production.LOADED_WELLS, store.columns(production.LOADED_WELLS))
        appended.append(sorted(map(str, production.incremental_load(store, Inputs(spark, base)).collect())))
        assert not store.fs.children(f"{store.root}/_staging/{production.HISTORY}")
    assert appended[0] == appended[1] and appended[0]
    rows = production_ops.readings_missed_by(Inputs(spark, base).completion_production, "2024-12-01")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan


def test_metadata_values_keep_their_types(spark):
    bodies = ['{"metadata": {"uwi": 123, "count": "12", "retrieved": 5}, "elements": "[{}]"}',
              '{"metadata": {"uwi": "123", "count": 12.0, "retrieved": "2020-01-01"}, "elements": [{}, 5]}',
              '{"metadata": {"uwi": {"a": 1}, "count": 1.5}}', '{"metadata": "text"}']
    payloads = spark.createDataFrame([(str(k), None, b) for k, b in enumerate(bodies)], "api string, fetched_at timestamp_ntz, body string")
    got = [tuple(r)[2:] for r in surveys.metadata_paths(payloads).orderBy("API").collect()]
    assert got == [(None, None, None, None), ("123", 12, None, 2), (None,) * 4, (None,) * 4]
    assert [r.API for r in surveys.retrieval_times(payloads).collect()] == ["1"]
