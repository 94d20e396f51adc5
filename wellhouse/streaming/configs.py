"""Configuration submissions registered continuously in arrival order."""
from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wellhouse.operators.configs import accepted_values, current_ids

OUTPUT_SCHEMA = "request_id long, WELL_KEY string, WB_CONFIG_ID long, SUBMITTED_AT timestamp_ntz"
STATE_SCHEMA = "last_id long"


def _assign_ids(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number one well's accepted submissions of this micro-batch after the
    last id it handed out (kept in the state) or the registry's highest."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["submitted_at", "request_id"], kind="stable")
    if state.exists:
        last = int(state.get[0])
    else:
        base = pdf["_BASE"].dropna()
        last = int(base.iloc[0]) if len(base) else 0
    ids = list(range(last + 1, last + 1 + len(pdf)))
    state.update((ids[-1],))
    yield pd.DataFrame({"request_id": pdf["request_id"].astype("int64").values, "WELL_KEY": key[0],
                        "WB_CONFIG_ID": ids, "SUBMITTED_AT": pdf["submitted_at"].values})


def registration_stream(requests: DataFrame, registry: DataFrame, as_of) -> DataFrame:
    """Accepted submissions of a stream (arriving in submission order),
    numbered per well in arrival order after the registry's highest id.
    The per-well counter lives in the streaming state, so ids are never
    reused after a restart."""
    accepted = accepted_values(requests, as_of).join(current_ids(registry), "WELL_KEY", "left")
    slim = accepted.select("WELL_KEY", "request_id", "submitted_at", F.col("_BASE").cast("long").alias("_BASE"))
    numbered = slim.groupBy("WELL_KEY").applyInPandasWithState(
        _assign_ids, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return numbered.withColumn("WB_CONFIG_ID", F.col("WB_CONFIG_ID").cast("decimal(18,0)"))


def start_to_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   interval: str = "1 minute") -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes each
    micro-batch visible exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
