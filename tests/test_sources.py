"""Sources and sinks: JDBC round trips (embedded Derby) and the attribute CSV."""
import uuid

from pyspark.sql import functions as F

from tests.conftest import data_root
from wellhouse.plans import wells
from wellhouse.sources import jdbc
from wellhouse.sources.inputs import read_attribute_csv, read_input

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _url():
    return f"jdbc:derby:memory:wh{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_round_trip_keeps_keys_and_nulls(spark):
    url = _url()
    rows = read_input(spark, str(data_root() / "sf0.01"), "config_registry").select(
        "WELL_KEY", "WB_CONFIG_ID", "DATE_TIME", "CONFIG_NAME", "FLOW_PATH")
    types = "WELL_KEY VARCHAR(255), CONFIG_NAME VARCHAR(255)"
    jdbc.write_table(rows, url, "CWB_CONFIG", mode="overwrite", properties=DRIVER, column_types=types)
    back = jdbc.read_table(spark, url, table="CWB_CONFIG", properties=DRIVER)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    jdbc.write_table(rows, url, "CWB_CONFIG", mode="append", properties=DRIVER)
    assert jdbc.read_table(spark, url, table="CWB_CONFIG", properties=DRIVER).count() == 2 * rows.count()
    jdbc.write_table(rows.limit(3), url, "CWB_CONFIG", mode="overwrite", properties=DRIVER, truncate=True)
    assert jdbc.read_table(spark, url, table="CWB_CONFIG", properties=DRIVER).count() == 3


def test_jdbc_partitioned_and_query_reads(spark):
    url = _url()
    df = spark.range(1, 101).select(F.col("id").alias("N"), (F.col("id") % 7).alias("G"))
    jdbc.write_table(df, url, "T", mode="overwrite", properties=DRIVER)
    parts = jdbc.read_table(spark, url, table="T", properties=DRIVER, predicates=["G < 3", "G >= 3"])
    assert parts.rdd.getNumPartitions() == 2 and parts.count() == 100
    ranged = jdbc.read_table(spark, url, table="T", properties=DRIVER, partition_column="N",
                             lower_bound=1, upper_bound=100, num_partitions=4)
    assert ranged.count() == 100
    q = jdbc.read_table(spark, url, query="SELECT G, COUNT(*) AS C FROM T GROUP BY G", properties=DRIVER)
    assert sorted((r[0], r[1]) for r in q.collect()) == sorted(
        (r[0], r[1]) for r in df.groupBy("G").count().collect())


def test_attribute_csv_matches_typed_parquet(spark, tmp_path):
    base = str(data_root() / "odd")
    raw = read_input(spark, base, "well_attributes")
    path = str(tmp_path / "attributes_csv")
    # missing values are written as NA, as the attribute file marks them
    raw.write.csv(path, header=True, quoteAll=True, emptyValue='""', nullValue="NA",
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = sorted(map(tuple, read_attribute_csv(spark, path).collect()), key=str)
    want = sorted(map(tuple, wells.attribute_file_typed(spark, base).collect()), key=str)
    assert got == want


def test_forecast_files_read_like_the_export_table(spark, tmp_path):
    from wellhouse.operators import declines as ops
    from wellhouse.sources.exports import read_forecast_files
    files = read_input(spark, str(data_root() / "sf0.01"), "forecast_exports").collect()
    for r in files:
        (tmp_path / r["file_name"]).write_bytes(r["content"].encode("utf-8"))
    read = read_forecast_files(spark, str(tmp_path))
    got = sorted((r["file_name"], r["content"]) for r in read.collect())
    assert got == sorted((r["file_name"], r["content"]) for r in files)
    a = sorted(map(tuple, ops.export_entries(ops.export_lines(read)).collect()))
    b = sorted(map(tuple, ops.export_entries(ops.export_lines(
        read_input(spark, str(data_root() / "sf0.01"), "forecast_exports"))).collect()))
    assert a == b
