"""Directional surveys: saved service responses parsed, classified and
turned into configuration headers and ordered deviation stations."""
from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellhouse import DEFAULT_AREAS
from wellhouse.functions import json as js
from wellhouse.functions import keys
from wellhouse.functions.time import parse_iso_utc, utc_to_local
from wellhouse.operators.common import number_rows

STATION_SCHEMA = "struct<station_md_uscust:double,station_tvd_uscust:double>"
BODY_MEMBERS = {"metadata": "struct<uwi:variant,retrieved:variant,count:variant,source:variant>",
                "elements": "array<string>"}
SURVEY_URL = "https://survey.invalid/stations"
LOCAL_ZONE = "America/Anchorage"


def parse_body(body: Column, bare_names: bool) -> Column:
    """Struct of a response body: PARSED (the whole text is one object),
    METADATA (its fields with their types), ITEMS (raw elements, null unless
    an array) and ELEMENTS (each item read by field name)."""
    ok, members = js.object_members(body, BODY_MEMBERS, bare_names)
    items = members["elements"]
    elements = F.transform(items, lambda e: js.read_struct(e, STATION_SCHEMA))
    return F.struct(
        ok.alias("PARSED"),
        F.when(ok, members["metadata"]).alias("METADATA"),
        F.when(ok, items).alias("ITEMS"),
        F.when(ok, elements).alias("ELEMENTS"),
    )


def parsed_payloads(payloads: DataFrame, bare_names: bool = True) -> DataFrame:
    """Every saved response with its parsed body in column ``P``."""
    return payloads.withColumn("P", parse_body(F.col("body"), bare_names))


def lenient_parse(payloads: DataFrame) -> DataFrame:
    p = parsed_payloads(payloads, bare_names=True)
    return p.select(
        F.col("api").alias("API"), F.col("fetched_at").alias("FETCHED_AT"), F.col("P.PARSED").alias("PARSED"),
        *[js.as_text(F.col(f"P.METADATA.{c}")).alias(c.upper()) for c in ("uwi", "retrieved", "source")],
        js.as_text(F.col("P.METADATA.count")).try_cast("bigint").alias("COUNT"), "P.ELEMENTS")


def quarantine(payloads: DataFrame) -> DataFrame:
    """Responses whose body is missing, a bare scalar, or not JSON."""
    body = F.col("body")
    kind = js.value_kind(body, True)
    reason = (F.when(body.isNull(), F.lit("null"))
              .when(kind == "document", F.lit(None))
              .when(kind == "scalar", F.lit("not_document"))
              .otherwise(F.lit("malformed")))
    return payloads.select(
        F.col("api").alias("API"), F.col("fetched_at").alias("FETCHED_AT"),
        F.col("http_status").alias("HTTP_STATUS"), reason.alias("REASON"), F.col("body").alias("BODY"),
    ).where(F.col("REASON").isNotNull())


def metadata_paths(payloads: DataFrame) -> DataFrame:
    p = parsed_payloads(payloads, bare_names=True)
    return p.select(
        F.col("api").alias("API"), F.col("fetched_at").alias("FETCHED_AT"),
        js.text_only(F.col("P.METADATA.uwi")).alias("META_UWI"),
        js.whole_number_only(F.col("P.METADATA.count")).alias("META_COUNT"),
        F.try_element_at(F.col("P.ELEMENTS"), F.lit(1))["station_md_uscust"].alias("FIRST_MD"),
        F.size(F.col("P.ITEMS")).alias("ELEMENT_COUNT").cast("int"),
    ).withColumn("ELEMENT_COUNT", F.when(F.col("ELEMENT_COUNT") >= 0, F.col("ELEMENT_COUNT")))


def element_records(payloads: DataFrame) -> DataFrame:
    """One row per element of every parsed body, whatever its status."""
    p = parsed_payloads(payloads, bare_names=True)
    return p.select(F.col("api").alias("API"), F.col("fetched_at").alias("FETCHED_AT"),
                    F.posexplode(F.col("P.ELEMENTS")).alias("_pos", "_e")).select(
        "API", "FETCHED_AT", (F.col("_pos") + 1).cast("int").alias("POSITION"),
        F.col("_e.station_md_uscust").alias("MD"), F.col("_e.station_tvd_uscust").alias("TVD"))


def retrieval_times(payloads: DataFrame) -> DataFrame:
    p = parsed_payloads(payloads, bare_names=True).select(
        F.col("api").alias("API"), F.col("fetched_at").alias("FETCHED_AT"),
        js.text_only(F.col("P.METADATA.retrieved")).alias("RETRIEVED_TEXT"))
    return p.where(F.col("RETRIEVED_TEXT").isNotNull()).withColumn("RETRIEVED_UTC", parse_iso_utc(F.col("RETRIEVED_TEXT")))


def retrieval_local_times(payloads: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    t = retrieval_times(payloads).where(F.col("RETRIEVED_UTC").isNotNull())
    return t.select("API", "FETCHED_AT", "RETRIEVED_UTC", utc_to_local("RETRIEVED_UTC", zone).alias("RETRIEVED_LOCAL"))


# -- the survey import ----------------------------------------------------
def survey_rows(enriched: DataFrame, areas: Iterable[str] = DEFAULT_AREAS) -> DataFrame:
    """Rows of the enriched master in the survey areas (storage wells were
    relabelled earlier and fall outside)."""
    return enriched.where(keys.area_in("AREA_NAME", areas))


def survey_well_list(enriched: DataFrame, areas: Iterable[str] = DEFAULT_AREAS) -> DataFrame:
    return survey_rows(enriched, areas).select(
        "WELL_KEY", "WELL_NAME", "API_FM", F.to_date("SPUD_DATE").alias("SPUD_DATE")).distinct()


def resume_list(well_list: DataFrame, start: int) -> DataFrame:
    """Wells from ``start`` onward along (WELL_KEY, SPUD_DATE, WELL_NAME,
    API_FM), nulls first."""
    order = [F.col(c).asc_nulls_first() for c in ("WELL_KEY", "SPUD_DATE", "WELL_NAME", "API_FM")]
    numbered = number_rows(well_list, order)
    return numbered.where(F.col("POSITION") >= start).select("POSITION", "WELL_KEY", "WELL_NAME", "API_FM", "SPUD_DATE")


def survey_wells(enriched: DataFrame, areas: Iterable[str] = DEFAULT_AREAS) -> DataFrame:
    """Each survey well once: API number, earliest spud date, request id."""
    w = survey_rows(enriched, areas).groupBy("WELL_KEY").agg(
        F.min("API_FM").alias("API_FM"), F.min("WELL_NAME").alias("WELL_NAME"),
        F.min(F.to_date("SPUD_DATE")).alias("SPUD_DATE"))
    return w.withColumn("API14", keys.request_id("API_FM"))


def request_urls(wells: DataFrame, base_url: str = SURVEY_URL) -> DataFrame:
    """Request of each well with a valid API number; credentials never appear."""
    valid = wells.where(keys.all_digits("API_FM"))
    url = F.concat(F.lit(base_url + "?$filter=uwi="), F.col("API14"),
                   F.lit("&$select=station_md_uscust,station_tvd_uscust"))
    return valid.select("WELL_KEY", "API14", url.alias("REQUEST_URL"))


def latest_responses(payloads: DataFrame) -> DataFrame:
    """The latest-fetched response per request id (partial aggregation, so a
    request fetched many times costs nothing extra)."""
    best = F.max(F.struct("fetched_at", "http_status", "body")).alias("_r")
    return payloads.groupBy("api").agg(best).select(
        "api", F.col("_r.fetched_at").alias("fetched_at"), F.col("_r.http_status").alias("http_status"),
        F.col("_r.body").alias("body"))


def classify(wells: DataFrame, responses: DataFrame) -> DataFrame:
    """STATUS of each well's response: usable, no_data, missing or error;
    bodies parse with single quotes allowed and bare names not.  Only bodies
    of the given wells are parsed."""
    r = responses.withColumn("_HAVE", F.lit(True))
    j = wells.join(r, wells["API14"] == r["api"], "left").withColumn("P", parse_body(F.col("body"), bare_names=False))
    items = F.col("P.ITEMS")
    status = (F.when(~keys.all_digits("API_FM") | F.col("_HAVE").isNull(), F.lit("missing"))
              .when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("error"))
              .when(~F.col("P.PARSED") | items.isNull(), F.lit("missing"))
              .when(F.size(items) == 0, F.lit("no_data"))
              .otherwise(F.lit("usable")))
    return j.select(wells["*"], status.alias("STATUS"), F.col("P.ELEMENTS").alias("ELEMENTS"), "fetched_at").withColumn(
        "STATIONS", F.when(F.col("STATUS") == "usable", F.size("ELEMENTS")).cast("int"))


def ordered_stations(elements: Column) -> Column:
    """Elements sorted by MD ascending, nulls last, ties by array position;
    each item carries its original 1-based position."""
    tagged = F.transform(elements, lambda e, i: F.struct(
        e["station_md_uscust"].isNull().alias("_null"), e["station_md_uscust"].alias("md"),
        (i + 1).alias("pos"), e["station_tvd_uscust"].alias("tvd")))
    return F.array_sort(tagged)


def stations(classified: DataFrame) -> DataFrame:
    """Deviation stations of usable wells, numbered by MD."""
    usable = classified.where(F.col("STATUS") == "usable")
    return usable.select("WELL_KEY", F.posexplode(ordered_stations(F.col("ELEMENTS"))).alias("_i", "_s")).select(
        "WELL_KEY", (F.col("_i") + 1).cast("int").alias("STATION_NO"), F.lit(4).alias("DATA_GROUP_TYPE"),
        F.col("_s.md").alias("DEVIATION_MD"), F.col("_s.tvd").alias("DEVIATION_TVD"),
        F.lit(1).alias("SECTION_TYPE"), F.lit(1).alias("WB_CONFIG_ID"))


def headers(classified: DataFrame, as_of) -> DataFrame:
    """One 'Initial' configuration (id 1) per usable well, dated at its spud
    date or at ``as_of``."""
    day = F.coalesce(F.col("SPUD_DATE"), F.lit(str(as_of)).cast("date"))
    return classified.where(F.col("STATUS") == "usable").select(
        "WELL_KEY", F.lit(1).cast("decimal(18,0)").alias("WB_CONFIG_ID"),
        day.cast("timestamp_ntz").alias("DATE_TIME"), F.lit("Initial").alias("CONFIG_NAME"))


def _ratio(num: Column, den: Column, digits: int) -> Column:
    exact = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.bround(exact, digits)


def coverage(classified: DataFrame) -> DataFrame:
    """Wells tried, wells without a usable survey, errors, and the ratio."""
    c = classified.agg(F.count(F.lit(1)).alias("TRIED"),
                       F.count_if(F.col("STATUS") != "usable").alias("EMPTY"),
                       F.count_if(F.col("STATUS") == "error").alias("ERRORS"))
    return c.withColumn("RATIO", _ratio(F.col("EMPTY"), F.col("TRIED"), 2).cast("double"))


def running_coverage(classified: DataFrame) -> DataFrame:
    """Progress after each well in WELL_KEY order."""
    out = number_rows(classified.select("WELL_KEY", "STATUS"), [F.col("WELL_KEY")],
                      sums={"EMPTY": F.col("STATUS") != "usable"}, total="_N")
    return out.select(
        "POSITION", "WELL_KEY", F.col("POSITION").alias("TOTAL"), "EMPTY",
        _ratio(F.col("EMPTY"), F.col("POSITION"), 2).cast("double").alias("RATIO"),
        (_ratio(F.col("POSITION"), F.col("_N"), 3) * 100).cast("double").alias("PROGRESS_PCT"))


def station_checks(classified: DataFrame) -> DataFrame:
    """Per usable survey: counts of null depths and of TVD above MD, whether
    MD decreases anywhere in the response's own order, and the deepest MD."""
    usable = classified.where(F.col("STATUS") == "usable")
    md = F.transform("ELEMENTS", lambda e: e["station_md_uscust"])
    tvd_md = F.transform("ELEMENTS", lambda e: F.struct(e["station_md_uscust"].alias("m"), e["station_tvd_uscust"].alias("t")))
    present = F.filter(md, lambda x: x.isNotNull())
    return usable.select(
        "WELL_KEY",
        F.size("ELEMENTS").cast("long").alias("STATIONS"),
        F.size(F.filter(tvd_md, lambda s: s["m"].isNull() | s["t"].isNull())).cast("long").alias("NULL_DEPTHS"),
        F.size(F.filter(tvd_md, lambda s: F.coalesce(s["t"] > s["m"], F.lit(False)))).cast("long").alias("TVD_BELOW_MD"),
        (~present.eqNullSafe(F.array_sort(present))).alias("OUT_OF_ORDER"),
        F.array_max(present).alias("MAX_MD"))


def depth_vs_gis(station_rows: DataFrame, enriched: DataFrame) -> DataFrame:
    survey = station_rows.groupBy("WELL_KEY").agg(F.max("DEVIATION_MD").alias("SURVEY_MAX_MD"))
    gis = enriched.groupBy("WELL_KEY").agg(F.max("TOTAL_DEPTH_MD").cast("double").alias("GIS_TOTAL_DEPTH"))
    j = survey.join(gis, "WELL_KEY", "left")
    return j.withColumn("DIFFERENCE", F.col("SURVEY_MAX_MD") - F.col("GIS_TOTAL_DEPTH"))


def perforation_depths(completions: DataFrame, station_rows: DataFrame) -> DataFrame:
    """True vertical depth of each completion's perforations, by linear
    interpolation between the well's neighbouring stations and the surface.

    Stations without a possible depth are left out.  Depths below the last
    station, impossible ones, and those of wells without stations are null."""
    md, tvd = F.col("DEVIATION_MD"), F.col("DEVIATION_TVD")
    known = station_rows.where(~F.isnan(md) & (md >= 0) & (tvd >= 0) & (tvd <= md)).select(
        F.col("WELL_KEY").alias("_WELL"), md.alias("_MD"), tvd.alias("_TVD"))
    surface = known.select("_WELL").distinct().select("_WELL", F.lit(0.0).alias("_MD"), F.lit(0.0).alias("_TVD"))
    known = known.union(surface).groupBy("_WELL", "_MD").agg(F.min("_TVD").alias("_TVD"))
    ends = {"TOP": F.col("TOP_PERF_MD").cast("double"), "BOTTOM": F.col("BOTTOM_PERF_MD").cast("double")}
    out = completions.select("WELL_KEY", keys.parent_key("WELL_KEY").alias("_WELL"),
                             *[c.alias(f"{end}_PERFORATION_MD") for end, c in ends.items()])
    asked = out.select("_WELL", F.explode(F.array(*[f"{end}_PERFORATION_MD" for end in ends])).alias("_MD")).where(
        ~F.isnan("_MD") & (F.col("_MD") >= 0)).distinct()
    well = Window.partitionBy("_WELL").orderBy("_MD")
    station = F.when(F.col("_TVD").isNotNull(), F.struct("_MD", "_TVD"))
    both = known.unionByName(asked.withColumn("_ASKED", F.lit(True)), allowMissingColumns=True).select(
        "_WELL", "_MD", "_ASKED",
        F.last(station, ignorenulls=True).over(well.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_UP"),
        F.first(station, ignorenulls=True).over(well.rangeBetween(Window.currentRow, Window.unboundedFollowing)).alias("_LOW"))
    share = F.try_divide(F.col("_MD") - F.col("_UP._MD"), F.col("_LOW._MD") - F.col("_UP._MD"))
    depth = F.when(F.col("_UP._MD") == F.col("_MD"), F.col("_UP._TVD")).otherwise(
        F.col("_UP._TVD") + share * (F.col("_LOW._TVD") - F.col("_UP._TVD")))
    depths = both.where("_ASKED").select("_WELL", "_MD", depth.alias("_TVD"))
    for end in ends:
        names = {"_MD": f"{end}_PERFORATION_MD", "_TVD": f"{end}_PERFORATION_TVD"}
        out = out.join(depths.withColumnsRenamed(names), ["_WELL", names["_MD"]], "left")
    return out.select("WELL_KEY", *[f"{end}_PERFORATION_{d}" for end in ends for d in ("MD", "TVD")])


def stations_json(classified: DataFrame) -> DataFrame:
    """One JSON document per usable well with its stations in order; null
    depths are written as null."""
    usable = classified.where(F.col("STATUS") == "usable")
    st = F.transform(ordered_stations(F.col("ELEMENTS")), lambda s: F.struct(s["md"].alias("md"), s["tvd"].alias("tvd")))
    doc = js.to_json_text(F.struct(F.col("WELL_KEY").alias("well_key"), st.alias("stations")), keep_nulls=True)
    return usable.select("WELL_KEY", doc.alias("DOC"))
