"""Well master: declared layout, location fan-out law, cast failure counts."""
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wellhouse import schemas
from wellhouse.plans import wells
from wellhouse.plans.common import Inputs

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_enriched_master_layout_and_fanout(spark, scale):
    base = str(data_root() / scale)
    enriched = wells.well_master_enriched(spark, base, snapshot_time="2025-01-01 00:00:00")
    assert [(f.name, f.dataType) for f in enriched.schema.fields] == [
        (f.name, f.dataType) for f in schemas.WELL_INFORMATION.fields]
    rows = {r["WELL_KEY"]: r["count"] for r in enriched.groupBy("WELL_KEY").count().collect()}
    master = wells.basic_master(Inputs(spark, base)).collect()
    assert set(rows) == {r["WELL_KEY"] for r in master}
    fan = {r["WELL_KEY"]: r["MATCHES"] for r in wells.location_fanout_wells(spark, base).collect()}
    for key, n in rows.items():
        assert n == fan.get(key, 1)
    relabelled = enriched.where(F.col("FIELD_NAME").contains("Storage")).select("AREA_NAME").distinct().collect()
    assert all(r[0] == "Kenai Gas Storage" for r in relabelled)


@pytest.mark.parametrize("scale", SCALES)
def test_cast_failures_agree_with_the_conformed_table(spark, scale):
    base = str(data_root() / scale)
    failures = {r["COLUMN_NAME"]: (r["SUPPLIED"], r["FAILED"])
                for r in wells.well_layout_cast_failures(spark, base).collect()}
    enriched = wells.enriched_master(Inputs(spark, base))
    total = enriched.count()
    assert failures["WELL_KEY"][0] == total
    for col in ("PRIMARY_FLUID", "KB_ELEVATION", "TOTAL_DEPTH_MD", "SPUD_DATE"):
        supplied, failed = failures[col]
        assert supplied - failed == enriched.where(F.col(col).isNotNull()).count(), col
    for col in ("SANDFACE_LONGITUDE", "WELLHEAD_LATITUDE"):
        assert failures[col] == (enriched.where(F.col(col).isNotNull()).count(), 0)
