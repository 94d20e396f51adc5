"""Target tables: staged writes, upserts by month partition, replace."""
import datetime as dt

from pyspark.sql import functions as F

from wellhouse.sources.tables import TableStore

KEYS = ["WELL_KEY", "DATE_TIME"]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "WELL_KEY string, DATE_TIME date, V double").withColumn(
        "_M", (F.year("DATE_TIME") * 100 + F.month("DATE_TIME")).cast("int"))


def _table(store):
    return sorted((r["WELL_KEY"], r["DATE_TIME"], r["V"]) for r in store.read("h").collect())


def test_upsert_into_a_new_table_keeps_untouched_rows(spark):
    store = TableStore.for_run(spark, "test")
    jan = [("w1", dt.date(2020, 1, d), 1.0) for d in range(1, 11)]
    feb = [("w1", dt.date(2020, 2, d), 1.0) for d in range(1, 11)]
    store.upsert("h", _rows(spark, jan + feb), KEYS, "_M")
    store.upsert("h", _rows(spark, [("w1", dt.date(2020, 1, 1), 5.0), ("w2", dt.date(2020, 1, 1), 5.0)]), KEYS, "_M")
    got = _table(store)
    assert len(got) == 21
    assert ("w1", dt.date(2020, 1, 1), 5.0) in got and ("w1", dt.date(2020, 1, 2), 1.0) in got


def test_upsert_rerun_changes_nothing(spark):
    store = TableStore.for_run(spark, "test")
    rows = _rows(spark, [("w1", dt.date(2021, 3, 1), 1.0), ("w2", dt.date(2021, 4, 1), 2.0)])
    store.upsert("h", rows, KEYS, "_M")
    first = _table(store)
    store.upsert("h", rows, KEYS, "_M")
    assert _table(store) == first


def test_an_upsert_stages_its_own_rows_only_once(spark, monkeypatch):
    store = TableStore.for_run(spark, "test")
    jan, feb = ([("w1", dt.date(2020, month, d), 1.0) for d in range(1, 11)] for month in (1, 2))
    staged, stage = [], store._stage
    monkeypatch.setattr(store, "_stage", lambda name, df: (staged.append(df.count()), stage(name, df))[1])
    store.upsert("h", _rows(spark, jan), KEYS, "_M")
    store.upsert("h", _rows(spark, [("w1", dt.date(2020, 1, 1), 5.0), *feb]), KEYS, "_M")
    assert staged == [10, 11, 9]  # the last are January's other rows
    assert _table(store) == sorted([("w1", dt.date(2020, 1, 1), 5.0), *jan[1:], *feb])


def test_pending_batch_is_committed_by_the_next_write(spark):
    """A batch staged completely but never committed (a stopped run) is
    committed once by the next upsert."""
    store = TableStore.for_run(spark, "test")
    store.upsert("h", _rows(spark, [("w1", dt.date(2021, 3, 1), 1.0)]), KEYS, "_M")
    store._stage("h", _rows(spark, [("w9", dt.date(2021, 5, 1), 9.0)]))
    assert len(store.pending("h")) == 1
    store.upsert("h", _rows(spark, [("w2", dt.date(2021, 3, 2), 2.0)]), KEYS, "_M")
    assert [r[0] for r in _table(store)] == ["w1", "w2", "w9"]
    assert store.pending("h") == []


def test_replace_reading_its_own_table(spark):
    store = TableStore.for_run(spark, "test")
    store.replace("t", spark.range(5).withColumnRenamed("id", "x"))
    store.replace("t", store.read("t").withColumn("x", F.col("x") * 10))
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 10, 20, 30, 40]


def test_half_finished_append_is_repaired_by_the_next_run(spark):
    """A stopped increment whose rows were partly appended but never marked
    committed ends, after the next run, as exactly one copy of its rows."""
    store = TableStore.for_run(spark, "test")
    store.upsert("h", _rows(spark, [("w1", dt.date(2021, 3, 1), 1.0)]), KEYS, "_M")
    increment = _rows(spark, [("w1", dt.date(2021, 3, 2), 2.0), ("w1", dt.date(2021, 4, 1), 3.0)])
    store._stage("h", increment)
    increment.where("_M = 202103").write.mode("append").partitionBy("_M").parquet(store.path("h"))
    store.append_new_keys("h", _rows(spark, [("w2", dt.date(2021, 5, 1), 4.0)]), KEYS, "_M")
    assert _table(store) == [("w1", dt.date(2021, 3, 1), 1.0), ("w1", dt.date(2021, 3, 2), 2.0),
                             ("w1", dt.date(2021, 4, 1), 3.0), ("w2", dt.date(2021, 5, 1), 4.0)]
