"""Well master: completions reduced to one row per parent well and enriched
with the attribute file and the GIS locations."""
from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellhouse import DEFAULT_AREAS, schemas
from wellhouse.functions import keys
from wellhouse.functions.text import longer_than, parse_date, to_double, whole_number
from wellhouse.operators.common import first_per_group

STORAGE_AREA = "Kenai Gas Storage"
ATTRIBUTE_COLUMNS = ("PrimaryFluid", "ENERTIA_CODE", "SubLayer", "Formation")


def in_scope_completions(completions: DataFrame, areas: Iterable[str] = DEFAULT_AREAS) -> DataFrame:
    """Completions whose area is one of ``areas``, ignoring case and trailing blanks."""
    return completions.where(keys.area_in("AREA_NAME", areas))


def with_key_parts(completions: DataFrame) -> DataFrame:
    """Adds PARENT_KEY and COMPLETION_RANK."""
    return (completions.withColumn("PARENT_KEY", keys.parent_key("WELL_KEY"))
            .withColumn("COMPLETION_RANK", keys.completion_rank("WELL_KEY")))


def completion_key_parts(completions: DataFrame) -> DataFrame:
    """Parent key, rank, 12-digit API number and 14-digit request id per completion."""
    api = keys.normalize_api("WELLHEAD_UWI")
    return completions.select(
        "WELL_KEY",
        keys.parent_key("WELL_KEY").alias("PARENT_KEY"),
        keys.completion_rank("WELL_KEY").alias("COMPLETION_RANK"),
        api.alias("API_FM"),
        keys.api14(api).alias("API14"),
        keys.all_digits(keys.api14(api)).alias("API14_VALID"),
    )


def latest_completion(completions: DataFrame) -> DataFrame:
    """One completion per parent: highest rank (nulls last), ties to the
    smallest (AREA_NAME, FIELD_NAME, WELL_KEY) with nulls first.  Adds
    PARENT_KEY and COMPLETION_RANK; wells whose ranks are all null stay."""
    ranked = with_key_parts(completions)
    order = [F.col("COMPLETION_RANK").isNull(), -F.col("COMPLETION_RANK"),
             F.col("AREA_NAME"), F.col("FIELD_NAME"), F.col("WELL_KEY")]
    return first_per_group(ranked, ["PARENT_KEY"], order)


def tied_top_completions(completions: DataFrame) -> DataFrame:
    """Every completion sharing its parent's highest rank, with the tie count."""
    ranked = with_key_parts(completions)
    top = ranked.groupBy("PARENT_KEY").agg(F.max("COMPLETION_RANK").alias("_top"))
    tied = ranked.join(top, "PARENT_KEY").where(
        F.col("COMPLETION_RANK").eqNullSafe(F.col("_top")))
    counts = tied.groupBy("PARENT_KEY").agg(F.count(F.lit(1)).alias("TOP_COUNT"))
    return tied.join(counts, "PARENT_KEY").select("WELL_KEY", "PARENT_KEY", "COMPLETION_RANK", "TOP_COUNT")


def one_attribute_row_per_key(attrs: DataFrame) -> DataFrame:
    """The smallest (ENERTIA_CODE, PrimaryFluid, SubLayer, Formation) per key,
    nulls first, so a key given twice cannot duplicate a well."""
    order = [F.col(c) for c in ("ENERTIA_CODE", "PrimaryFluid", "SubLayer", "Formation")]
    return first_per_group(attrs.select("WELL_KEY", *ATTRIBUTE_COLUMNS), ["WELL_KEY"], order)


def well_master_basic(completions: DataFrame, attributes: DataFrame,
                      areas: Iterable[str] = DEFAULT_AREAS) -> DataFrame:
    """One row per in-scope parent well from its latest completion, with the
    attribute row of that completion's full key (``attributes`` already
    typed, the marker turned into null)."""
    chosen = latest_completion(in_scope_completions(completions, areas))
    attrs = one_attribute_row_per_key(attributes)
    return chosen.join(attrs, "WELL_KEY", "left").select(
        F.col("PARENT_KEY").alias("WELL_KEY"),
        keys.normalize_api("WELLHEAD_UWI").alias("API_FM"),
        F.col("STATE").alias("PROVINCE_STATE"),
        "COUNTY_PARRISH", "AREA_NAME", "FIELD_NAME", "WELL_NAME",
        "PrimaryFluid", "ENERTIA_CODE", "SubLayer", "Formation",
    )


def relabel_storage(df: DataFrame, text: str = "Storage", label: str = STORAGE_AREA) -> DataFrame:
    """AREA_NAME becomes ``label`` when FIELD_NAME contains ``text`` (case kept)."""
    hit = F.coalesce(F.col("FIELD_NAME").contains(text), F.lit(False))
    return df.withColumn("AREA_NAME", F.when(hit, F.lit(label)).otherwise(F.col("AREA_NAME")))


def locations_with_sources(bottom: DataFrame, surface: DataFrame, state_text: str = "ak") -> DataFrame:
    """Bottom holes of the state joined to their surface holes, with the raw
    source text kept beside each typed value (``_SRC_*`` columns)."""
    b = bottom.where(keys.contains_ignore_case("state", state_text)).alias("b")
    s = surface.alias("s")
    joined = b.join(s, F.col("s.API") == F.col("b.API").try_cast("bigint"), "left")
    return joined.select(
        F.col("b.API").alias("API_FM"),
        F.col("b.HISTOPER").alias("ORIGINAL_OPERATOR"),
        to_double(F.col("b.SYMCODE")).alias("_PRIMARY_FLUID_NUM"),
        F.col("b.SYMCODE").alias("PRIMARY_FLUID"),
        F.col("b.SYMCODE").alias("WELL_STATUS"),
        F.col("b.FMATTD").alias("POOL_NAME"),
        whole_number(F.col("b.ELEV_KB_")).alias("KB_ELEVATION"),
        whole_number(F.col("b.TD_")).alias("TOTAL_DEPTH_MD"),
        parse_date(F.col("b.SPUD_DATE_"), "yyyy-MM-dd", "MM/dd/yyyy").alias("SPUD_DATE"),
        F.col("b.Shape.x").alias("SANDFACE_LONGITUDE"),
        F.col("b.Shape.y").alias("SANDFACE_LATITUDE"),
        F.col("s.Shape.x").alias("WELLHEAD_LONGITUDE"),
        F.col("s.Shape.y").alias("WELLHEAD_LATITUDE"),
        F.col("b.ELEV_KB_").alias("_SRC_KB_ELEVATION"),
        F.col("b.TD_").alias("_SRC_TOTAL_DEPTH_MD"),
        F.col("b.SPUD_DATE_").alias("_SRC_SPUD_DATE"),
    )


LOCATION_COLUMNS = (
    "API_FM", "ORIGINAL_OPERATOR", "PRIMARY_FLUID", "WELL_STATUS", "POOL_NAME", "KB_ELEVATION",
    "TOTAL_DEPTH_MD", "SPUD_DATE", "SANDFACE_LONGITUDE", "SANDFACE_LATITUDE",
    "WELLHEAD_LONGITUDE", "WELLHEAD_LATITUDE",
)


def well_locations(bottom: DataFrame, surface: DataFrame) -> DataFrame:
    """Alaska well locations with typed depth, elevation, spud date and points."""
    return locations_with_sources(bottom, surface).select(*LOCATION_COLUMNS)


def enriched_before_conform(master: DataFrame, locations: DataFrame) -> DataFrame:
    """Basic master, storage relabel, then every location row of the same API
    number (a repeated API number repeats the well)."""
    loc = locations.drop("PRIMARY_FLUID").withColumnRenamed("_PRIMARY_FLUID_NUM", "PRIMARY_FLUID_NUM")
    loc = loc.withColumn("_SRC_PRIMARY_FLUID", F.col("WELL_STATUS"))
    return relabel_storage(master).join(loc, "API_FM", "left")


def conform(df: DataFrame, schema: StructType = schemas.WELL_INFORMATION,
            sources: dict[str, str] | None = None) -> DataFrame:
    """Columns in the declared order and type; missing ones are typed nulls.
    ``sources`` names the column feeding a target column of another name."""
    sources = sources or {}
    cols = []
    for f in schema.fields:
        if f.name in sources:
            c = F.col(sources[f.name])
        elif f.name in df.columns:
            c = F.col(f.name)
        else:
            c = F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


ENRICHED_SOURCES = {"PRIMARY_FLUID": "PRIMARY_FLUID_NUM"}


def well_master_enriched(master: DataFrame, locations_src: DataFrame) -> DataFrame:
    """The well table in its declared 65-column layout."""
    return conform(enriched_before_conform(master, locations_src), sources=ENRICHED_SOURCES)


# Target columns that receive a value, each with the source column it comes
# from and whether the target keeps it as text.
_LAYOUT_CHECKS = (
    ("WELL_KEY", "WELL_KEY", "text"), ("WELL_NAME", "WELL_NAME", "text"),
    ("API_FM", "API_FM", "text"), ("PROVINCE_STATE", "PROVINCE_STATE", "text"),
    ("COUNTY_PARRISH", "COUNTY_PARRISH", "text"), ("AREA_NAME", "AREA_NAME", "text"),
    ("FIELD_NAME", "FIELD_NAME", "text"), ("ORIGINAL_OPERATOR", "ORIGINAL_OPERATOR", "text"),
    ("PRIMARY_FLUID", "_SRC_PRIMARY_FLUID", "PRIMARY_FLUID_NUM"),
    ("WELL_STATUS", "WELL_STATUS", "text"), ("POOL_NAME", "POOL_NAME", "text"),
    ("KB_ELEVATION", "_SRC_KB_ELEVATION", "KB_ELEVATION"),
    ("TOTAL_DEPTH_MD", "_SRC_TOTAL_DEPTH_MD", "TOTAL_DEPTH_MD"),
    ("SPUD_DATE", "_SRC_SPUD_DATE", "SPUD_DATE"),
    ("SANDFACE_LONGITUDE", "SANDFACE_LONGITUDE", None), ("SANDFACE_LATITUDE", "SANDFACE_LATITUDE", None),
    ("WELLHEAD_LONGITUDE", "WELLHEAD_LONGITUDE", None), ("WELLHEAD_LATITUDE", "WELLHEAD_LATITUDE", None),
)


def layout_cast_failures(enriched_raw: DataFrame) -> DataFrame:
    """Per target column: values supplied and values lost when conformed
    (unreadable numbers and dates, text over the column width).  One pass
    over the rows, then an unpivot of the counters."""
    aggs = []
    for target, source, typed in _LAYOUT_CHECKS:
        supplied = F.col(source).isNotNull()
        if typed == "text":
            failed = supplied & longer_than(source, schemas.WELL_TEXT_LIMIT)
        elif typed is None:
            failed = F.lit(False)
        else:
            failed = supplied & F.col(typed).isNull()
        aggs += [F.count_if(supplied).alias(f"s_{target}"), F.count_if(failed).alias(f"f_{target}")]
    counts = enriched_raw.agg(*aggs)
    stack = ", ".join(f"'{t}', s_{t}, f_{t}" for t, _, _ in _LAYOUT_CHECKS)
    return counts.selectExpr(f"stack({len(_LAYOUT_CHECKS)}, {stack}) as (COLUMN_NAME, SUPPLIED, FAILED)")


def location_fanout(master: DataFrame, locations: DataFrame) -> DataFrame:
    """In-scope wells whose API number matches more than one location row."""
    per_api = locations.where(F.col("API_FM").isNotNull()).groupBy("API_FM").agg(
        F.count(F.lit(1)).alias("MATCHES"))
    return master.join(per_api, "API_FM").where(F.col("MATCHES") > 1).select("WELL_KEY", "API_FM", "MATCHES")


def completion_master_checks(completions: DataFrame) -> DataFrame:
    """Completion rows the well table cannot take or that contradict themselves."""
    text_cols = [f.name for f in completions.schema.fields if f.dataType.simpleString() == "string"]
    uwi = F.trim(F.translate(F.col("WELLHEAD_UWI"), "-", ""))
    no_uwi = F.col("WELLHEAD_UWI").isNull() | ~F.coalesce(uwi.rlike("^[0-9]{14}$"), F.lit(False))
    checks = completions.select(
        "WELL_KEY",
        (~F.coalesce(F.col("WELL_KEY").rlike(r"^[0-9]{12}\.[0-9]{2}$"), F.lit(False))).alias("BAD_SUFFIX"),
        F.coalesce(F.col("TOP_PERF_MD") > F.col("BOTTOM_PERF_MD"), F.lit(False)).alias("PERF_SWAPPED"),
        F.greatest(*[longer_than(c, schemas.WELL_TEXT_LIMIT) for c in text_cols]).alias("TEXT_TOO_LONG"),
        no_uwi.alias("NO_UWI"),
        (~no_uwi & ~uwi.startswith(keys.parent_key("WELL_KEY"))).alias("UWI_MISMATCH"),
    )
    flags = ["BAD_SUFFIX", "PERF_SWAPPED", "TEXT_TOO_LONG", "NO_UWI", "UWI_MISMATCH"]
    return checks.where(F.greatest(*[F.col(c) for c in flags]))


def attribute_key_conflicts(raw_attrs: DataFrame, completions: DataFrame) -> DataFrame:
    """Attribute keys given more than once, whether their values differ, and
    whether the key names a completion (exact text)."""
    values = F.struct(*[F.col(c) for c in ATTRIBUTE_COLUMNS])
    dup = raw_attrs.groupBy("WELL_KEY").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count_distinct(values).alias("_versions")
    ).where(F.col("ROWS") > 1)
    known = completions.select("WELL_KEY").distinct().withColumn("KNOWN", F.lit(True))
    return dup.join(known, "WELL_KEY", "left").select(
        "WELL_KEY", "ROWS", (F.col("_versions") > 1).alias("CONFLICTING"),
        F.coalesce(F.col("KNOWN"), F.lit(False)).alias("KNOWN"))


def bootstrap_sample(completions: DataFrame, area_text: str = "kenai", size: int = 200) -> DataFrame:
    """The ``size`` completions with the smallest WELL_KEY among those whose
    area contains ``area_text`` (any case): a fixed, reproducible sample."""
    return (completions.where(keys.contains_ignore_case("AREA_NAME", area_text))
            .orderBy("WELL_KEY").limit(size))


BOOTSTRAP_WELL_COLUMNS = (
    "WELL_KEY", "WELLHEAD_UWI", "API_FM", "AREA_NAME", "FIELD_NAME", "WELL_NAME",
    "WELLHEAD_LATITUDE", "WELLHEAD_LONGITUDE", "SANDFACE_LATITUDE", "SANDFACE_LONGITUDE",
    "RESERVOIR_NAME", "OPERATOR", "TOP_PERF_MD", "BOTTOM_PERF_MD", "STATE", "COUNTY_PARRISH",
)


def bootstrap_wells(sample: DataFrame) -> DataFrame:
    """One row per sampled parent from its latest sampled completion."""
    chosen = latest_completion(sample)
    return chosen.withColumn("WELL_KEY", F.col("PARENT_KEY")).select(*BOOTSTRAP_WELL_COLUMNS)


def source_crosswalk(identifiers: dict[str, DataFrame]) -> DataFrame:
    """One row per well that any source names, with each source's number of
    rows for it and SOURCES, how many sources know it.

    ``identifiers`` holds a one-column table of identifiers for each source.
    A well is the first 12 characters of one without outer blanks, if they are
    digits; other rows count nowhere."""
    def named(source: str, rows: DataFrame) -> DataFrame:
        return rows.select(keys.parent_key(F.trim(F.col(rows.columns[0]))).alias("WELL_KEY"), F.lit(source).alias("_SOURCE"))

    rows = reduce(DataFrame.union, [named(*item) for item in identifiers.items()])
    counts = rows.where(F.col("WELL_KEY").rlike("^[0-9]{12}$")).groupBy("WELL_KEY").agg(
        *[F.count_if(F.col("_SOURCE") == source).alias(source) for source in identifiers])
    known = reduce(Column.__add__, [(F.col(source) > 0).cast("int") for source in identifiers])
    return counts.withColumn("SOURCES", known)
