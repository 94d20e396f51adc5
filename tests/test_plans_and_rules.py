"""Plan shapes, partition independence, and rules of the configuration,
decline and export jobs."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wellhouse.functions import keys, text
from wellhouse.operators import configs as config_ops
from wellhouse.operators.common import first_per_group, number_rows
from wellhouse.plans import configs, declines, production, wells
from wellhouse.plans.common import Inputs

SCALES = ["sf0.001", "odd", "sf0.01"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rebuild_plan_has_no_nested_loop_or_python(spark):
    df = production.history_frame(Inputs(spark, str(data_root() / "sf0.01")))
    plan = _plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan
    assert "HashJoin" in plan


def test_incremental_plan_has_no_nested_loop(spark):
    inputs = Inputs(spark, str(data_root() / "sf0.01"))
    from wellhouse.operators import production as ops
    from wellhouse.plans.wells import basic_master
    wells_df = basic_master(inputs)
    history = production.history_frame(inputs, "2024-07-01")
    plan = _plan(ops.incremental_rows(inputs.completion_production, wells_df, history, "2024-12-31", [12, 15]))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan and "Python" not in plan


def test_settled_filter_reaches_the_scan(spark):
    df = production.settled_production_rows(spark, str(data_root() / "sf0.01"))
    assert "LessThan(DATE_TIME" in _plan(df)


def test_rank_rules(spark):
    rows = spark.createDataFrame([(k,) for k in
                                  ["500000000001.01", "500000000001.99", "500000000001001", "500000000001.XX",
                                   "500000000001", "500000000001.50", "500000000001.51", "500000000001.07"]], "k string")
    got = [r[0] for r in rows.select(keys.completion_rank("k")).collect()]
    assert got == [1, 0, 0, None, None, 50, 0, 7]


def test_area_rule_ignores_case_and_trailing_blanks(spark):
    rows = spark.createDataFrame([(a,) for a in ["Kenai - KEN", "KENAI - KEN", "Kenai - KEN  ", "kenai - ken",
                                                  " Kenai - KEN", "Kenai", None, "Cook Inlet Offshore - CIO "]], "a string")
    got = [r[0] for r in rows.select(keys.area_in("a", ["Kenai - KEN", "Cook Inlet Offshore - CIO"])).collect()]
    assert got == [True, True, True, True, False, False, False, True]


def test_numeric_text_rule(spark):
    vals = [" 83 ", "5890.3", "1e4", "-2.5", "11,224", "NaN", "-Infinity", "abc", "", None, "+7", "1.", ".5"]
    rows = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r[0], r[1]) for r in rows.select(text.is_numeric_text("v"), text.whole_number("v")).collect()]
    assert [g[0] for g in got] == [True, True, True, True, False, False, False, False, False, False, True, False, False]
    assert [None if g[1] is None else int(g[1]) for g in got[:4]] == [83, 5890, 10000, -3]


def test_first_per_group_is_skew_proof_and_deterministic(spark):
    rows = [("hot", i % 7, f"n{i}") for i in range(3000)] + [("cold", 1, "a"), ("cold", None, "b")]
    df = spark.createDataFrame(rows, "g string, r int, name string")
    for parts in (1, 5, 17):
        best = {r["g"]: (r["r"], r["name"]) for r in first_per_group(
            df.repartition(parts), ["g"], [F.col("r").isNull(), -F.col("r"), F.col("name")]).collect()}
        assert best == {"hot": (6, "n1000"), "cold": (1, "a")}


def test_number_rows_matches_a_sort(spark):
    rows = [(f"k{i:05d}", i % 3 == 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, flag boolean").repartition(7)
    out = sorted(number_rows(df, [F.col("k")], sums={"FLAGS": F.col("flag")}).collect(), key=lambda r: r["POSITION"])
    assert [r["k"] for r in out] == [k for k, _ in rows]
    assert [r["POSITION"] for r in out] == list(range(1, 2001))
    running = 0
    for (k, flag), r in zip(rows, out):
        running += flag
        assert r["FLAGS"] == running


@pytest.mark.parametrize("scale", SCALES)
def test_master_does_not_depend_on_partitioning(spark, scale):
    base = str(data_root() / scale)
    inputs = Inputs(spark, base)

    class Shuffled(Inputs):
        def table(self, name):
            return super().table(name).repartition(5)

    a = sorted(map(tuple, wells.basic_master(inputs).collect()), key=str)
    b = sorted(map(tuple, wells.basic_master(Shuffled(spark, base)).collect()), key=str)
    assert a == b
    keys_ = [r[0] for r in a]
    assert len(keys_) == len(set(keys_))


@pytest.mark.parametrize("scale", SCALES)
def test_accepted_configs_are_the_registered_ones(spark, scale):
    base = str(data_root() / scale)
    report = configs.config_validation_report(spark, base)
    accepted = {r[0] for r in report.where("ACCEPTED").select("request_id").collect()}
    registered = configs.wellbore_config_registration(spark, base).collect()
    assert {r["request_id"] for r in registered} == accepted
    ids = [(r["WELL_KEY"], r["WB_CONFIG_ID"]) for r in registered]
    assert len(ids) == len(set(ids))
    assert report.count() == Inputs(spark, base).config_requests.count()


def test_config_ids_stay_unique_across_batches(spark):
    inputs = Inputs(spark, str(data_root() / "sf0.01"))
    from wellhouse.sources.tables import TableStore
    store = TableStore.for_run(spark, "test")
    store.append(configs.CONFIG_TABLE, inputs.config_registry)
    configs.register_configs(store, inputs)
    configs.register_configs(store, inputs)
    table = store.read(configs.CONFIG_TABLE)
    assert table.groupBy("WELL_KEY", "WB_CONFIG_ID").count().where("count > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_config_union_counts_and_current_pick(spark, scale):
    base = str(data_root() / scale)
    union = configs.wellbore_config_union(spark, base)
    counts = {r["SOURCE"]: r["count"] for r in union.groupBy("SOURCE").count().collect()}
    assert counts.get("existing", 0) == Inputs(spark, base).config_registry.count()
    assert counts.get("form", 0) == configs.wellbore_config_registration(spark, base).count()
    current = configs.current_wellbore_config(spark, base).collect()
    assert len(current) == len({r["WELL_KEY"] for r in current}) == union.select("WELL_KEY").distinct().count()
    top = {r["WELL_KEY"]: r["m"] for r in union.groupBy("WELL_KEY").agg(F.max("WB_CONFIG_ID").alias("m")).collect()}
    assert all(r["WB_CONFIG_ID"] == top[r["WELL_KEY"]] for r in current)


def test_flow_path_codes(spark):
    rows = spark.createDataFrame([(v,) for v in ["Tubing", " annulus ", "BOTH", "Casing", "", None, "Gas lift"]], "v string")
    got = [r[0] for r in rows.select(config_ops.flow_path_code(F.col("v"))).collect()]
    assert got == [0, 1, 2, 3, 0, 0, None]


@pytest.mark.parametrize("scale", SCALES)
def test_export_line_accounting(spark, scale):
    base = str(data_root() / scale)
    from wellhouse.operators import declines as ops
    lines = ops.export_lines(Inputs(spark, base).forecast_exports)
    total = lines.count()
    entries = declines.forecast_export_ingest(spark, base).count()
    bad = declines.forecast_export_quarantine(spark, base).count()
    structural = lines.where(F.col("KIND").isin("api", "section", "blank")).count()
    orphans = declines.forecast_export_quarantine(spark, base).where("REASON = 'orphan' AND LINE RLIKE '^ [^ ]'").count()
    assert entries + bad + structural - orphans == total


def test_export_layout_cases(spark):
    # An export file made up for the test: CRLF endings, a tab-indented line,
    # an orphan entry, a blank line and a truncated last line.
    content = ("  CUMS      1.0 2.0\r\n"
               "500000000001\r\n PRODUCTION\r\n"
               "  START     06/2019" + " " * 63 + "NS0120\r\n"
               "\tGAS       1 X M/D 2 MOS B/0.5 6\r\n\n"
               "  GAS       1644.2 X M/D 111.1 MOS B/0.5000 61.3")
    files = spark.createDataFrame([("seq1.txt", content, dt.datetime(2024, 1, 1))],
                                  "file_name string, content string, modified_at timestamp_ntz")
    from wellhouse.operators import declines as ops
    lines = ops.export_lines(files)
    entries = [(r["LINE_NO"], r["API"], r["SECTION"], r["SEQUENCE"], r["KEYWORD"], r["EXPRESSION"], r["QUALIFIER"])
               for r in ops.export_entries(lines).orderBy("LINE_NO").collect()]
    assert entries == [(4, "500000000001", "PRODUCTION", 1, "START", "06/2019", "NS0120"),
                       (7, "500000000001", "PRODUCTION", 2, "GAS", "1644.2 X M/D 111.1 MOS B/0.5000 61.3", None)]
    bad = {r["LINE_NO"]: r["REASON"] for r in ops.export_quarantine(lines).collect()}
    assert bad == {1: "orphan", 5: "layout"}


def test_number_rows_per_group_splits_a_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(5)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(3)
    out = number_rows(df, [F.col("i")], name="SEQ", group=["g"], partitions=6).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["SEQ"] == (r["i"] + 1 if r["g"] in ("hot", "cold") else r["i"])


def test_no_query_plans_a_nested_loop_or_python_outside_the_fetch(spark):
    from wellhouse.plans import surveys
    base = str(data_root() / "sf0.001")
    jobs = [production.production_history_rebuild, production.incremental_daily_catchup,
            production.parent_well_prefix_match, production.wells_without_production,
            surveys.survey_running_coverage, surveys.survey_classification, configs.current_wellbore_config,
            configs.wellbore_config_registration, declines.forecast_export_ingest, wells.well_master_enriched]
    for job in jobs:
        plan = _plan(job(spark, base))
        for bad in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "InPandas"):
            assert bad not in plan, (job.__name__, bad)


def test_incremental_scan_starts_after_the_lowest_mark(spark):
    from wellhouse.operators import production as ops
    from wellhouse.plans.wells import basic_master
    inputs = Inputs(spark, str(data_root() / "sf0.01"))
    history = production.history_frame(inputs, "2024-07-01")
    rows = ops.incremental_rows(inputs.completion_production, basic_master(inputs), history, "2024-12-31",
                                [12, 15], lowest_mark="2024-06-29")
    import re
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        physical = rows._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in physical.split("\n") if "FileScan" in line and "completion_production" in line]
    assert any(re.search(r"DATE_TIME#\d+ >= 2024-06-30", line) for line in scans), scans


def test_iso_text_takes_the_earlier_offset_around_daylight_saving(spark):
    from wellhouse.functions.time import iso_utc_text
    local = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2020-11-10 00:00:00", "2024-07-01 12:00:00"]
    df = spark.createDataFrame([(t,) for t in local], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(iso_utc_text("t", "America/Anchorage")).collect()]
    assert got == ["2024-03-10T11:30:00.000Z", "2024-11-03T09:30:00.000Z",
                   "2020-11-10T09:00:00.000Z", "2024-07-01T20:00:00.000Z"]
