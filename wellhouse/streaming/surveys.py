"""Survey stations loaded continuously, each API number once."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellhouse.functions import keys
from wellhouse.operators.surveys import ordered_stations, parse_body
from wellhouse.sources.tables import TableStore

BATCH = "_BATCH"
STATIONS = "API string, FETCHED_AT timestamp_ntz, STATION_NO int, DEVIATION_MD double, DEVIATION_TVD double"


def usable_responses(payloads: DataFrame) -> DataFrame:
    """Responses with a numeric request id, status 200 and a body that is
    one JSON object (single quotes allowed, bare names not) with a
    non-empty elements array."""
    p = parse_body(F.col("body"), bare_names=False)
    ok = (keys.all_digits("api") & F.coalesce(F.col("http_status") == 200, F.lit(False))
          & p["PARSED"] & F.coalesce(F.size(p["ITEMS"]) > 0, F.lit(False)))
    return payloads.where(ok)


def first_responses(payloads: DataFrame) -> DataFrame:
    """API, fetch time and ordered stations of each api's earliest usable
    response.  Unknown fetch times come last; of responses fetched at one time
    the one with the lowest stations is taken."""
    stations = ordered_stations(parse_body(F.col("body"), bare_names=False)["ELEMENTS"])
    found = usable_responses(payloads).select(
        F.col("api").alias("API"), F.struct(F.col("fetched_at").isNull().alias("unknown"), "fetched_at",
                                            stations.alias("stations")).alias("response"))
    return found.groupBy("API").agg(F.min("response").alias("response")).select(
        "API", F.col("response.fetched_at").alias("FETCHED_AT"), "response.stations")


def start_station_loads(payloads: DataFrame, store: TableStore, table: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Load the stations of the first usable response of each api, numbered by
    MD, into ``store``'s table; later responses are ignored.

    The table itself tells which apis are loaded, so the stream keeps no state.
    Each micro-batch writes one partition and looks only at earlier ones, so a
    batch that runs again after a stop replaces what it wrote.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        loaded = (store.spark.createDataFrame([], "API string") if not store.exists(table) else
                  store.spark.read.schema(f"{STATIONS}, {BATCH} long").parquet(store.path(table))
                  .where(F.col(BATCH) < batch_id).select("API"))
        new = first_responses(batch).join(loaded, "API", "left_anti")
        rows = new.select("API", "FETCHED_AT", F.posexplode("stations").alias("_i", "_s")).select(
            "API", "FETCHED_AT", (F.col("_i") + 1).cast("int").alias("STATION_NO"),
            F.col("_s.md").alias("DEVIATION_MD"), F.col("_s.tvd").alias("DEVIATION_TVD"))
        rows.write.mode("overwrite").parquet(f"{store.path(table)}/{BATCH}={batch_id}")

    writer = payloads.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(f"stations_{table}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
