"""Production jobs checked against brute-force pandas versions and their laws."""
import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wellhouse.operators import production as ops
from wellhouse.plans import production as jobs
from wellhouse.plans.common import Inputs, code_lengths
from wellhouse.schemas import PRESSURES, VOLUMES
from wellhouse.sources.tables import TableStore

SCALES = ["sf0.001", "odd", "sf0.01"]
AREAS = {"kenai - ken", "cook inlet offshore - cio"}


def _frames(scale):
    base = data_root() / scale
    comp = pd.read_parquet(base / "completions.parquet")
    prod = pd.read_parquet(base / "completion_production.parquet")
    return comp, prod


def _parents(comp):
    scope = comp[comp["AREA_NAME"].fillna("").str.rstrip(" ").str.lower().isin(AREAS) & comp["AREA_NAME"].notna()]
    return sorted(set(scope["WELL_KEY"].str[:12]))


def _matched(prod, parents):
    parts = []
    for p in parents:
        m = prod[prod["WELL_KEY"].str.startswith(p)].copy()
        m["WELL"] = p
        parts.append(m)
    out = pd.concat(parts) if parts else prod.iloc[0:0].assign(WELL="")
    out["D"] = out["DATE_TIME"].dt.normalize()
    out["RD"] = out["RECORDED_AT"].dt.normalize()
    return out


def _rollup(rows):
    g = rows.groupby(["WELL", "D"])
    out = g[list(VOLUMES)].sum(min_count=1)
    for p in PRESSURES:
        out[p] = g[p].max().fillna(0.0)
    return out.reset_index()


def _replay(prod, parents, first, last):
    m = _matched(prod, parents)
    first, last = pd.Timestamp(first), pd.Timestamp(last)
    seen = m[m["RECORDED_AT"] < first]
    target = _rollup(seen[seen["D"] < first - pd.Timedelta(days=1)])
    day = first + pd.Timedelta(days=1)
    while day <= last:
        marks = target.groupby("WELL")["D"].max()
        vis = m[m["RECORDED_AT"] < day]
        mark = vis["WELL"].map(marks).fillna(pd.Timestamp("1900-01-01"))
        new = vis[(vis["D"] > mark) & (vis["D"] < day - pd.Timedelta(days=1))]
        if len(new):
            target = pd.concat([target, _rollup(new)], ignore_index=True)
        day += pd.Timedelta(days=1)
    return target


def _as_map(rows, well="WELL_KEY", day="DATE_TIME"):
    out = {}
    for r in rows:
        out[(r[well], pd.Timestamp(r[day]))] = tuple(r[c] for c in VOLUMES + PRESSURES)
    return out


def _same(a, b):
    return all((x is None or (isinstance(x, float) and math.isnan(x))) and (y is None or (isinstance(y, float) and math.isnan(y)))
               or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6))
               for x, y in zip(a, b))


@pytest.mark.parametrize("scale", SCALES)
def test_daily_catchup_matches_day_by_day_replay(spark, scale):
    comp, prod = _frames(scale)
    want = _replay(prod, _parents(comp), "2024-07-01", "2024-12-31")
    want_map = {(r.WELL, r.D): tuple(getattr(r, c) for c in VOLUMES + PRESSURES) for r in want.itertuples()}
    got = _as_map(jobs.incremental_daily_catchup(spark, str(data_root() / scale)).collect())
    assert set(got) == set(want_map)
    for k in got:
        assert _same(got[k], want_map[k]), k


@pytest.mark.parametrize("scale", SCALES)
def test_rebuild_conserves_gas(spark, scale):
    comp, prod = _frames(scale)
    m = _matched(prod, _parents(comp))
    m = m[m["D"] < pd.Timestamp("2024-12-30")]
    hist = jobs.production_history_rebuild(spark, str(data_root() / scale))
    total = hist.agg(F.sum("GAS_PRODUCTION_VOLUME")).first()[0] or 0.0
    assert math.isclose(total, m["GAS_PRODUCTION_VOLUME"].sum(), rel_tol=1e-9, abs_tol=1e-6)
    assert hist.groupBy("WELL_KEY", "DATE_TIME").count().where("count > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_settled_cutoff_law(spark, scale):
    readings = Inputs(spark, str(data_root() / scale)).completion_production
    kept = ops.settled_rows(readings, "2023-02-10").select(F.max(F.to_date("DATE_TIME"))).first()[0]
    assert kept is None or kept <= dt.date(2023, 2, 8)
    rows = spark.createDataFrame(
        [("k", dt.datetime(2023, 2, d, h)) for d in (8, 9, 10) for h in (0, 12, 23)], "WELL_KEY string, DATE_TIME timestamp_ntz")
    assert sorted({r[0].day for r in ops.settled_rows(rows, "2023-02-10").select("DATE_TIME").collect()}) == [8]


@pytest.mark.parametrize("scale", SCALES)
def test_rollup_zeroed_equals_rebuild_with_zeros(spark, scale):
    base = str(data_root() / scale)
    zeroed = _as_map(jobs.production_rollup_zeroed(spark, base).collect())
    rebuilt = _as_map(jobs.production_history_rebuild(spark, base).collect())
    assert set(zeroed) == set(rebuilt)
    for k, v in rebuilt.items():
        assert _same(zeroed[k], tuple(0.0 if x is None else x for x in v))


def _history_store(spark, history):
    store = TableStore.for_run(spark, "test")
    jobs.load_history(store, history)
    return store


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_rerun_appends_nothing(spark, scale):
    inputs = Inputs(spark, str(data_root() / scale))
    store = _history_store(spark, jobs.history_frame(inputs, "2024-07-01"))
    first = jobs.incremental_load(store, inputs, "2024-12-31").count()
    again = jobs.incremental_load(store, inputs, "2024-12-31").count()
    assert again == 0
    table = jobs.read_history(store)
    assert table.groupBy("WELL_KEY", "DATE_TIME").count().where("count > 1").count() == 0
    assert first >= 0


def test_increment_plus_target_equals_rebuild_when_codes_are_parents(spark):
    """With every attribute code equal to its parent key, the initial target
    plus the increment equals the rebuild, when no reading is late."""
    inputs = Inputs(spark, str(data_root() / "sf0.01"))
    on_time = inputs.completion_production.where(
        F.col("RECORDED_AT") < F.date_add(F.to_date("DATE_TIME"), 1).cast("timestamp_ntz"))

    class Clean(Inputs):
        @property
        def completion_production(self):
            return on_time

        @property
        def attributes(self):
            comp = self.table("completions")
            return comp.select("WELL_KEY", F.lit(None).cast("string").alias("PrimaryFluid"),
                               F.substring("WELL_KEY", 1, 12).alias("ENERTIA_CODE"),
                               F.lit(None).cast("string").alias("SubLayer"), F.lit(None).cast("string").alias("Formation"))

    clean = Clean(spark, str(data_root() / "sf0.01"))
    store = _history_store(spark, jobs.history_frame(clean, "2024-07-01"))
    jobs.incremental_load(store, clean, "2024-12-31")
    got = _as_map(jobs.read_history(store).collect())
    want = _as_map(jobs.history_frame(clean, "2024-12-31").collect())
    assert set(got) == set(want)
    assert all(_same(got[k], want[k]) for k in got)


@pytest.mark.parametrize("scale", SCALES)
def test_late_merge_upsert_equals_full_rebuild(spark, scale):
    inputs = Inputs(spark, str(data_root() / scale))
    parents = jobs.in_scope_parents(inputs)
    early = inputs.completion_production.where(F.col("RECORDED_AT") < F.lit("2024-07-01").cast("timestamp_ntz"))
    store = _history_store(spark, ops.production_history(early, parents, "2024-07-01", code_lengths(parents, "WELL_KEY")))
    changes = jobs.merge_late_readings(store, inputs, "2024-07-01", "2024-12-31")
    assert changes.where("ACTION IS NULL").count() == 0
    got = _as_map(jobs.read_history(store).collect())
    want = _as_map(jobs.history_frame(inputs, "2024-12-31").collect())
    assert set(got) == set(want)
    assert all(_same(got[k], want[k]) for k in got)
    before = len(got)
    jobs.merge_late_readings(store, inputs, "2024-07-01", "2024-12-31")
    again = _as_map(jobs.read_history(store).collect())
    assert len(again) == before and all(_same(again[k], got[k]) for k in got)


@pytest.mark.parametrize("scale", SCALES)
def test_gas_quantiles_within_rank_error(spark, scale):
    base = str(data_root() / scale)
    hist = jobs.production_history_rebuild(spark, base).where("GAS_PRODUCTION_VOLUME IS NOT NULL")
    from wellhouse.plans.wells import basic_master
    areas = basic_master(Inputs(spark, base)).select("WELL_KEY", "AREA_NAME")
    pdf = hist.join(areas, "WELL_KEY").select("AREA_NAME", F.trunc("DATE_TIME", "month").alias("MONTH"),
                                              "GAS_PRODUCTION_VOLUME").toPandas()
    got = jobs.daily_gas_rate_quantiles(spark, base).collect()
    groups = {k: sorted(g["GAS_PRODUCTION_VOLUME"]) for k, g in pdf.groupby(["AREA_NAME", "MONTH"], dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["AREA_NAME"], r["MONTH"])] if r["AREA_NAME"] is not None else next(
            v for k, v in groups.items() if (pd.isna(k[0]) and k[1] == r["MONTH"]))
        n = len(values)
        assert r["WELL_DAYS"] == n
        for q, v in ((0.5, r["P50_GAS"]), (0.9, r["P90_GAS"])):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_producing_within_five_percent(spark, scale):
    comp, prod = _frames(scale)
    p = prod[prod["GAS_PRODUCTION_VOLUME"] > 0].merge(comp[["WELL_KEY", "AREA_NAME"]], on="WELL_KEY", how="left")
    p["MONTH"] = p["DATE_TIME"].dt.to_period("M").dt.start_time.dt.date
    exact = p.groupby([p["AREA_NAME"].fillna("<null>"), "MONTH"])["WELL_KEY"].nunique().to_dict()
    got = jobs.approx_producing_wells(spark, str(data_root() / scale)).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["AREA_NAME"] if r["AREA_NAME"] is not None else "<null>", r["MONTH"])]
        assert abs(r["PRODUCING_COMPLETIONS"] - e) <= 0.05 * e


@pytest.mark.parametrize("scale", SCALES)
def test_cumulative_and_monthly_laws(spark, scale):
    base = str(data_root() / scale)
    hist = jobs.production_history_rebuild(spark, base).toPandas()
    cum = jobs.cumulative_production_to_date(spark, base).toPandas().sort_values(["WELL_KEY", "DATE_TIME"])
    for well, g in cum.groupby("WELL_KEY"):
        assert (g["CUM_GAS"].diff().dropna() >= -1e-9).all()
        assert math.isclose(g["CUM_GAS"].iloc[-1], hist[hist["WELL_KEY"] == well]["GAS_PRODUCTION_VOLUME"].sum(),
                            rel_tol=1e-9, abs_tol=1e-6)
    monthly = jobs.monthly_well_production(spark, base).toPandas()
    assert math.isclose(monthly["GAS_PRODUCTION_VOLUME"].sum(), hist["GAS_PRODUCTION_VOLUME"].sum(), rel_tol=1e-9, abs_tol=1e-6)
    assert monthly["REPORTED_DAYS"].sum() == len(hist)


def test_prefix_match_mixed_lengths(spark):
    """A 12-character code takes every completion of the parent, a
    15-character code one completion, empty and null codes nothing."""
    readings = spark.createDataFrame(
        [("500000000001.01",), ("500000000001.02",), ("500000000001.02",), ("500000000002.01",), ("5000",)],
        "WELL_KEY string")
    wells = spark.createDataFrame(
        [("W1", "500000000001"), ("W2", "500000000001.02"), ("W3", ""), ("W4", None), ("W5", "500000000001")],
        "WELL_KEY string, ENERTIA_CODE string")
    got = {r["WELL_KEY"]: (r["MATCHED_ROWS"], r["MATCHED_KEYS"])
           for r in ops.prefix_match_counts(readings, wells, code_lengths(wells, "ENERTIA_CODE")).collect()}
    assert got == {"W1": (3, 2), "W2": (2, 1), "W3": (0, 0), "W4": (0, 0), "W5": (3, 2)}


@pytest.mark.parametrize("scale", SCALES)
def test_timestamp_rollup_equals_daily_on_midnight_days(spark, scale):
    base = str(data_root() / scale)
    by_time = jobs.production_rollup_by_timestamp(spark, base)
    midnight_only = by_time.groupBy("WELL_KEY", F.to_date("DATE_TIME").alias("D")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.hour("DATE_TIME") + F.minute("DATE_TIME") + F.second("DATE_TIME")).alias("t"))
    keep = midnight_only.where("n = 1 AND t = 0").select("WELL_KEY", F.col("D").alias("DATE_TIME"))
    left = _as_map(by_time.withColumn("DATE_TIME", F.to_date("DATE_TIME")).join(keep, ["WELL_KEY", "DATE_TIME"]).collect())
    right = _as_map(jobs.production_history_rebuild(spark, base).join(keep, ["WELL_KEY", "DATE_TIME"]).collect())
    assert set(left) == set(right) and len(left) > 0
    assert all(_same(left[k], right[k]) for k in left)


@pytest.mark.parametrize("scale", SCALES)
def test_wells_without_production_are_absent_from_the_rebuild(spark, scale):
    base = str(data_root() / scale)
    from wellhouse.plans.wells import basic_master
    master = {r["WELL_KEY"] for r in basic_master(Inputs(spark, base)).collect()}
    rebuilt = {r[0] for r in jobs.production_history_rebuild(spark, base).select("WELL_KEY").distinct().collect()}
    without = {r["WELL_KEY"] for r in jobs.wells_without_production(spark, base).collect()}
    assert without == master - rebuilt
