"""Production jobs in any order on one store, and without any rows."""
import pytest

from wellhouse import DEFAULT_AS_OF
from wellhouse.plans import production as jobs
from wellhouse.plans.common import Inputs
from wellhouse.sources.tables import TableStore

from tests.conftest import data_root


@pytest.fixture
def inputs(spark):
    return Inputs(spark, str(data_root() / "sf0.001"))


def test_a_history_without_rows_can_be_read_and_loaded(spark, inputs):
    store = TableStore.for_run(spark, "empty")
    nothing = jobs.history_frame(inputs, DEFAULT_AS_OF).limit(0)
    assert jobs.load_history(store, nothing).count() == 0
    assert jobs.incremental_load(store, inputs, areas=("no such area",)).count() == 0
    assert jobs.incremental_load(store, inputs).count() > 0


def test_late_merge_after_an_increment_keeps_its_columns(spark, inputs):
    store = TableStore.for_run(spark, "orders")
    loaded = jobs.incremental_load(store, inputs).count()
    assert jobs.merge_late_readings(store, inputs, since="2024-12-01").count() > 0
    history = jobs.read_history(store)
    assert "ENERTIA_CODE" in history.columns and history.count() >= loaded
    assert history.count() == history.select(*jobs.HISTORY_KEYS).distinct().count()


def test_an_upsert_reads_only_the_touched_partitions(spark, monkeypatch):
    store = TableStore.for_run(spark, "pruned")
    rows = [(k, month, 1) for k in range(5) for month in (202401, 202402, 202403)]
    frame = spark.createDataFrame(rows, "k int, month int, v int")
    store.upsert("t", frame, ["k", "month"], "month")
    plans, stage = [], store._stage
    monkeypatch.setattr(store, "_stage", lambda name, df: (plans.append(df._jdf.queryExecution().toString()), stage(name, df))[1])
    store.upsert("t", frame.where("k = 1 and month = 202402").selectExpr("k", "month", "9 as v"), ["k", "month"], "month")
    assert "PartitionFilters: [isnotnull(month" in plans[-1] and "= 202402)" in plans[-1]
    assert {tuple(r) for r in store.read("t").select("k", "month", "v").collect()} == {
        (k, m, 9 if (k, m) == (1, 202402) else 1) for k, m, _ in rows}


def test_an_increment_does_not_shuffle_the_readings_to_match_them(spark, inputs, monkeypatch):
    store = TableStore.for_run(spark, "matched")
    jobs.load_history(store, jobs.history_frame(inputs, "2024-07-01"))
    plans, stage = [], store._stage
    monkeypatch.setattr(store, "_stage", lambda name, df: (plans.append(df._jdf.queryExecution().toString()), stage(name, df))[1])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")  # as if Spark took the wells with their marks for a large table
    try:
        assert jobs.incremental_load(store, inputs).count() > 0
    finally:
        spark.conf.unset(threshold)
    assert "BroadcastHashJoin [_PREFIX" in plans[0] and "SortMergeJoin [_PREFIX" not in plans[0]
