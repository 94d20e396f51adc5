"""Wellbore configurations: validation of form submissions, numbering
after each well's existing configurations, and the assembled table."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellhouse.functions.text import is_numeric_text, whole_number
from wellhouse.functions.time import iso_utc_text
from wellhouse.operators.common import first_per_group, number_rows
from wellhouse.schemas import WELLBORE_CONFIG

NAME_LIMIT = 20
# Flow path labels and their stored codes; an empty value means Tubing.
FLOW_PATH_CODES = {"tubing": 0, "annulus": 1, "both": 2, "casing": 3}
NUMERIC_FIELDS = (
    ("DATUM_MD_DEPTH", "datum_depth"),
    ("WELLHEAD_TEMPERATURE", "wellhead_temperature"),
    ("SANDFACE_TEMPERATURE", "sandface_temperature"),
)
SOURCE_PRIORITY = {"form": 0, "survey": 1, "existing": 2}


def _flow_key(col: Column) -> Column:
    key = F.lower(F.trim(col))
    return F.when(col.isNull() | (key == ""), F.lit("tubing")).otherwise(key)


def flow_path_code(col: Column) -> Column:
    """Tubing 0, Annulus 1, Both 2, Casing 3 (case and blanks ignored; empty
    is Tubing); anything else is null."""
    pairs = [x for k, v in FLOW_PATH_CODES.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _flow_key(col))


def rejection_reason(requests: DataFrame) -> Column:
    """The first rule a submission breaks, or null."""
    well, name = F.col("WELL_KEY"), F.col("CONFIG_NAME")
    reason = F.when(well.isNull() | (well == ""), F.lit("well")).when(
        name.isNull() | (name == ""), F.lit("name_empty")).when(
        F.char_length(name) > NAME_LIMIT, F.lit("name_too_long"))
    for col, label in NUMERIC_FIELDS:
        reason = reason.when(~is_numeric_text(col), F.lit(label))
    return reason.when(flow_path_code(F.col("FLOW_PATH")).isNull(), F.lit("flow_path"))


def validation_report(requests: DataFrame) -> DataFrame:
    r = requests.select("request_id", rejection_reason(requests).alias("REASON"))
    return r.select("request_id", F.col("REASON").isNull().alias("ACCEPTED"), "REASON")


def accepted_values(requests: DataFrame, as_of) -> DataFrame:
    """Accepted submissions with typed values (numbers rounded half away
    from zero, date defaulting to ``as_of``)."""
    ok = requests.where(rejection_reason(requests).isNull())
    return ok.select(
        "request_id", "WELL_KEY",
        F.coalesce(F.col("DATE_TIME"), F.lit(str(as_of)).cast("date")).cast("timestamp_ntz").alias("DATE_TIME"),
        "CONFIG_NAME",
        flow_path_code(F.col("FLOW_PATH")).cast("decimal(18,0)").alias("FLOW_PATH"),
        *[whole_number(c).alias(c) for c, _ in NUMERIC_FIELDS],
        *[c for c in requests.columns if c == "submitted_at"])


def current_ids(registry: DataFrame) -> DataFrame:
    """Highest configuration id per well (exact key text)."""
    return registry.groupBy("WELL_KEY").agg(F.max("WB_CONFIG_ID").alias("_BASE"))


def register(requests: DataFrame, registry: DataFrame, as_of) -> DataFrame:
    """Accepted submissions numbered per well after its highest existing id,
    in request_id order."""
    accepted = accepted_values(requests, as_of)
    sequenced = number_rows(accepted, [F.col("request_id")], name="_SEQ", group=["WELL_KEY"])
    numbered = sequenced.join(current_ids(registry), "WELL_KEY", "left").withColumn(
        "WB_CONFIG_ID", (F.coalesce(F.col("_BASE"), F.lit(0)) + F.col("_SEQ")).cast("decimal(18,0)"))
    return numbered.select("request_id", *[f.name for f in WELLBORE_CONFIG.fields])


def config_union(existing: DataFrame, survey_headers: DataFrame, registrations: DataFrame) -> DataFrame:
    """The configuration table as its writers leave it, each source filling
    its own columns (missing ones null), nothing deduplicated."""
    cols = [f.name for f in WELLBORE_CONFIG.fields]

    def tag(df: DataFrame, source: str) -> DataFrame:
        present = [c for c in cols if c in df.columns]
        return df.select(*present).withColumn("SOURCE", F.lit(source))

    out = tag(existing, "existing").unionByName(tag(survey_headers, "survey"), allowMissingColumns=True)
    out = out.unionByName(tag(registrations, "form"), allowMissingColumns=True)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WELLBORE_CONFIG.fields], "SOURCE")


def current_config(assembled: DataFrame) -> DataFrame:
    """Each well's current configuration: highest id, then latest date, then
    form over survey over existing, then smallest name and flow path (nulls
    last).  An aggregate, so a well with many rows is no straggler."""
    prio = F.create_map(*[x for k, v in SOURCE_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    order = [F.col("WB_CONFIG_ID").isNull(), -F.col("WB_CONFIG_ID"),
             F.col("DATE_TIME").isNull(),
             -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("DATE_TIME")),
             F.try_element_at(prio, F.col("SOURCE")), F.col("CONFIG_NAME").isNull(), F.col("CONFIG_NAME"),
             F.col("FLOW_PATH").isNull(), F.col("FLOW_PATH")]
    best = first_per_group(assembled, ["WELL_KEY"], order)
    return best.select(*assembled.columns)


def iso_dates(registry: DataFrame, zone: str) -> DataFrame:
    return registry.select("WELL_KEY", "WB_CONFIG_ID", "DATE_TIME", iso_utc_text("DATE_TIME", zone).alias("ISO_TEXT"))
