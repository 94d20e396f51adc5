"""Streams over made-up feeds: closed days, replayed batches and late rows."""
import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from wellhouse.operators.production import daily_rollup
from wellhouse.schemas import INPUTS, MEASURES
from wellhouse.sources.tables import TableStore
from wellhouse.streaming.production import accepted_readings, daily_rollup_stream, start_daily_rollup
from wellhouse.streaming.surveys import start_station_loads

READINGS = INPUTS["completion_production"]


def test_closed_days_leave_the_state_and_every_accepted_reading_counts(spark):
    """Made-up readings of one well: each day is recorded two days later, some
    are late, and the first one is dated half a year ahead."""
    start = datetime(2024, 1, 1, 6)
    volumes = [1.0] * len(MEASURES)
    days = [start + timedelta(days=k) for k in range(60)]
    rows = [("A1", day, *volumes, day + timedelta(days=2)) for day in days]
    rows += [("A2", day, *volumes, day + timedelta(days=9)) for day in days[::7]]  # late: ignored
    rows += [("A1", start + timedelta(days=180), *volumes, start)]
    rows += [("A1", None, *volumes, start), ("A1", start, *volumes, None), (None, start, *volumes, start)]
    readings = spark.createDataFrame(rows, READINGS)
    store = TableStore.for_run(spark, "stream")
    feed, wells = store.path("feed"), spark.createDataFrame([("A",)], "WELL_KEY string")
    removed = 0
    for low, high in ((0, 20), (20, 40), (40, 99)):  # a restart for each part of the feed
        recorded = F.coalesce(F.datediff("RECORDED_AT", F.lit(start.date())), F.lit(0))
        readings.where((recorded >= low) & (recorded < high)).coalesce(1).write.mode("append").parquet(feed)
        stream = daily_rollup_stream(spark.readStream.schema(READINGS).parquet(feed), wells, [1])
        query = start_daily_rollup(stream, store, "history", store.path("_checkpoint"))
        query.awaitTermination()
        states = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
        removed += sum(s["numRowsRemoved"] for s in states)
        assert states[-1]["numRowsTotal"] <= 6
        assert not any(s["numRowsDroppedByWatermark"] for s in states)
    want = daily_rollup(accepted_readings(readings.where("WELL_KEY is not null")).withColumn("WELL_KEY", F.lit("A")))
    got = store.read("history").select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 61 and removed >= 55
    assert got.agg(F.max("DATE_TIME")).first()[0] == date(2024, 6, 29)


def test_the_state_has_at_most_two_partitions_for_each_core(spark):
    """One made-up reading, in a session with many shuffle partitions."""
    day = datetime(2024, 1, 1, 6)
    store = TableStore.for_run(spark, "stream")
    feed, wells = store.path("feed"), spark.createDataFrame([("A",)], "WELL_KEY string")
    spark.createDataFrame([("A1", day, *[1.0] * len(MEASURES), day)], READINGS).write.parquet(feed)
    partitions, own = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    many = str(5 * spark.sparkContext.defaultParallelism)
    spark.conf.set(partitions, many)
    try:
        stream = daily_rollup_stream(spark.readStream.schema(READINGS).parquet(feed), wells, [1])
        query = start_daily_rollup(stream, store, "history", store.path("_checkpoint"))
        query.awaitTermination()
        assert spark.conf.get(partitions) == many
    finally:
        spark.conf.set(partitions, own)
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numShufflePartitions"] <= 2 * spark.sparkContext.defaultParallelism
    assert store.read("history").count() == 1


def test_each_survey_is_loaded_once_also_if_a_batch_runs_again(spark):
    """Made-up responses; the second checkpoint replays the first batch."""
    body = lambda *depths: json.dumps({"elements": [{"station_md_uscust": d, "station_tvd_uscust": d} for d in depths]})
    day = lambda n: datetime(2024, 1, n)
    first = [("1", 200, body(20.0, 10.0), day(2)), ("1", 200, body(5.0), day(3)), ("1", 500, body(1.0), day(1)),
             ("2", 200, body(7.0), None), ("2", 200, body(8.0), day(4)), ("x", 200, body(9.0), day(1)),
             ("3", 200, None, day(1)), (None, 200, body(9.0), day(1))]
    later = [("1", 200, body(1.0), day(9)), ("3", 200, body(3.0, None), day(9))]
    store = TableStore.for_run(spark, "stream")
    payloads, feed = INPUTS["survey_payloads"], store.path("feed")
    want = {("1", 1, 10.0), ("1", 2, 20.0), ("2", 1, 8.0)}
    for rows, checkpoint, more in ((first, "a", set()), ([], "b", set()), (later, "b", {("3", 1, 3.0), ("3", 2, None)})):
        spark.createDataFrame(rows, payloads).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(payloads).parquet(feed)
        start_station_loads(stream, store, "stations", store.path(f"_checkpoints/{checkpoint}")).awaitTermination()
        got = [tuple(r) for r in store.read("stations").select("API", "STATION_NO", "DEVIATION_MD").collect()]
        want |= more
        assert len(got) == len(want) and set(got) == want
