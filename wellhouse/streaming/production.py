"""Daily per-well production kept current from the reading feed."""
from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellhouse.operators.production import daily_rollup, match_by_prefix
from wellhouse.sources.tables import TableStore

HISTORY_KEYS = ["WELL_KEY", "DATE_TIME"]
SEVERAL_STATEFUL = "spark.sql.streaming.statefulOperator.allowMultiple"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MONTH = "_MONTH"


CLOSES = "_CLOSES_AT"


def accepted_readings(readings: DataFrame, late_days: int = 3) -> DataFrame:
    """Readings recorded before midnight ``late_days`` after their day; later
    ones are ignored.  That midnight is kept in ``_CLOSES_AT``."""
    closes = F.date_add(F.to_date("DATE_TIME"), late_days).cast("timestamp_ntz")
    return readings.where(F.col("RECORDED_AT") < closes).withColumn(CLOSES, closes.cast("timestamp"))


def daily_rollup_stream(readings: DataFrame, well_keys: DataFrame, lengths: Sequence[int],
                        late_days: int = 3, disorder: str = "1 day") -> DataFrame:
    """Streaming daily rollup of the accepted readings of the wells (a
    stream-static prefix join, then a stateful aggregation).

    A day closes when the feed has reached ``disorder`` past the last time at
    which its readings are accepted.  Closed days leave the state, so it holds
    a few days for each well, however long the stream runs.  Readings may
    arrive up to ``disorder`` after others that were recorded later.
    """
    # Two watermarks: days close by _CLOSES_AT, but the lower watermark rules,
    # and that is the recording time, also if some readings are dated ahead.
    accepted = (accepted_readings(readings, late_days)
                .withColumn("_RECORDED", F.col("RECORDED_AT").cast("timestamp")).withWatermark("_RECORDED", disorder)
                .withWatermark(CLOSES, "0 seconds"))
    return daily_rollup(match_by_prefix(accepted, well_keys, "WELL_KEY", lengths), keys=("WELL_KEY", CLOSES)).drop(CLOSES)


def start_daily_rollup(rollup: DataFrame, store: TableStore, table: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Emit updated well-days each micro-batch and upsert them into
    ``store``'s table on (WELL_KEY, DATE_TIME).  Upserting the full current
    value of a well-day is idempotent, so a replayed batch changes nothing.

    Spark takes the rollup's two watermarks only in queries of one stateful
    operator.  Each partition of the state writes files of its own in every
    micro-batch, however few days it holds, so a new query gets at most two
    for each core.  The query copies both settings when it starts; the session
    keeps its own."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(MONTH, (F.year("DATE_TIME") * 100 + F.month("DATE_TIME")).cast("int"))
        store.upsert(table, rows, HISTORY_KEYS, MONTH, rows.schema)

    writer = (rollup.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint).queryName(f"daily_rollup_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    session = rollup.sparkSession
    own = {name: session.conf.get(name) for name in (SEVERAL_STATEFUL, SHUFFLE_PARTITIONS)}
    session.conf.set(SEVERAL_STATEFUL, "false")
    session.conf.set(SHUFFLE_PARTITIONS, min(int(own[SHUFFLE_PARTITIONS]), 2 * session.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        for name, value in own.items():
            session.conf.set(name, value)
