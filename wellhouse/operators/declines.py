"""Decline-forecast lines: import for the planning scenarios, typed
expressions, coverage, and the forecast export files."""
from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellhouse.functions import keys
from wellhouse.functions.text import to_double

# Economics areas, reserve category and planning scenarios of the import.
DECLINE_AREAS = ("KEN", "CIO")
PROVED_PRODUCING = "1PDP"
PLANNING_SCENARIOS = (
    "PLAN23", "NS0118", "NS0119", "NS0120", "NS0121", "NS0122",
    "NS0718", "NS0719", "NS0720", "NS0721", "NS0722",
)


def proved_producing(properties: DataFrame, areas: Iterable[str] = DECLINE_AREAS,
                     category: str = PROVED_PRODUCING) -> DataFrame:
    """Properties of the areas and reserve category (case and trailing blanks ignored)."""
    return properties.where(keys.area_in("AREA", areas) & keys.area_in("RSV_CAT", [category]))


def decline_analyses(properties: DataFrame, lines: DataFrame, areas: Iterable[str] = DECLINE_AREAS,
                     scenarios: Iterable[str] = PLANNING_SCENARIOS, category: str = PROVED_PRODUCING) -> DataFrame:
    """Forecast lines of proved producing properties for the scenarios, keyed
    to the parent well of the property's operations code.  Every line is
    kept, so lines loaded twice stay twice and completions share a key."""
    props = proved_producing(properties, areas, category).select("propnum", "ENERTIA_CODE")
    wanted = lines.where(keys.area_in("QUALIFIER", scenarios))
    joined = wanted.join(props, wanted["WELL_KEY"] == props["propnum"])
    return joined.select(
        keys.parent_key(props["ENERTIA_CODE"]).alias("WELL_KEY"),
        "SECTION", "SEQUENCE", "QUALIFIER", "KEYWORD", "EXPRESSION")


def _tokens(expression: Column) -> Column:
    return F.split(F.trim(expression), " +")


def _token(tokens: Column, i: int) -> Column:
    return F.try_element_at(tokens, F.lit(i))


def month_start(text: Column) -> Column:
    """``MM/yyyy`` to the first day of that month, null when unreadable."""
    return F.try_to_timestamp(text, F.lit("MM/yyyy")).cast("date")


def typed_expressions(lines: DataFrame) -> DataFrame:
    """Tokens of CUMS, START and GAS (or continuation) expressions as typed
    columns; tokens that do not read give null."""
    t = _tokens(F.col("EXPRESSION"))
    kw = F.col("KEYWORD")
    is_cums, is_start = kw == "CUMS", kw == "START"
    is_rate = kw.isin("GAS", '"')

    def num(i: int) -> Column:
        return to_double(_token(t, i))

    b = _token(t, 6)
    exponent = F.when(b.startswith("B/"), to_double(b.substr(F.lit(3), F.length(b))))
    return lines.select(
        "WELL_KEY", "QUALIFIER", "SEQUENCE", "KEYWORD", "EXPRESSION",
        F.when(is_cums, num(1)).alias("CUM_1"),
        F.when(is_cums, num(2)).alias("CUM_2"),
        F.when(is_start, month_start(_token(t, 1))).alias("START_MONTH"),
        F.when(is_rate, num(1)).alias("RATE_START"),
        F.when(is_rate & (_token(t, 2) != "X"), num(2)).alias("RATE_END"),
        F.when(is_rate, _token(t, 3)).alias("RATE_UNIT"),
        F.when(is_rate, num(4)).alias("DURATION"),
        F.when(is_rate, _token(t, 5)).alias("DURATION_UNIT"),
        F.when(is_rate, exponent).alias("B_EXPONENT"),
        F.when(is_rate, num(7)).alias("DECLINE_PCT"),
    )


def scenario_coverage(imported: DataFrame) -> DataFrame:
    """Per well and scenario: lines, whether a gas segment exists, first start month."""
    start = F.when(F.col("KEYWORD") == "START", month_start(_token(_tokens(F.col("EXPRESSION")), 1)))
    return imported.groupBy("WELL_KEY", F.upper(F.rtrim("QUALIFIER")).alias("SCENARIO")).agg(
        F.count(F.lit(1)).alias("LINES"),
        F.coalesce(F.max(F.col("KEYWORD") == "GAS"), F.lit(False)).alias("HAS_GAS"),
        F.min(start).alias("START_MONTH"))


def unmatched_properties(properties: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines pointing at no property, and proved producing properties with no line."""
    per_key = lines.groupBy("WELL_KEY").agg(F.count(F.lit(1)).alias("LINES"))
    orphans = per_key.join(properties.select(F.col("propnum").alias("WELL_KEY")), "WELL_KEY", "left_anti")
    keys_with_lines = per_key.select(F.col("WELL_KEY").alias("propnum"))
    bare = proved_producing(properties).join(keys_with_lines, "propnum", "left_anti")
    return orphans.select(F.lit("orphan_lines").alias("KIND"), F.col("WELL_KEY").alias("KEY"), "LINES").unionByName(
        bare.select(F.lit("no_lines").alias("KIND"), F.col("propnum").alias("KEY"), F.lit(0).cast("long").alias("LINES")))


def property_completion_match(properties: DataFrame, completions: DataFrame) -> DataFrame:
    """Whether each property's operations code names a completion, a parent, or nothing."""
    full = completions.select(F.col("WELL_KEY").alias("_K")).distinct().withColumn("_FULL", F.lit(True))
    parents = completions.select(keys.parent_key("WELL_KEY").alias("_P")).distinct().withColumn("_PARENT", F.lit(True))
    p = (properties.join(full, properties["ENERTIA_CODE"] == full["_K"], "left")
         .join(parents, F.col("ENERTIA_CODE") == parents["_P"], "left"))
    match = (F.when(F.col("_FULL"), F.lit("completion")).when(F.col("_PARENT"), F.lit("parent"))
             .otherwise(F.lit("none")))
    return p.select("propnum", "ENERTIA_CODE", match.alias("MATCH"),
                    F.when(match != "none", keys.parent_key("ENERTIA_CODE")).alias("PARENT_KEY"))


# -- forecast export files ------------------------------------------------
API_LINE = r"^[0-9]{12}$"
SECTION_LINE = r"^ [^\s]"
ENTRY_LINE = r"^  [^\s]"
BLANK_LINE = r"^\s*$"


def export_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file (split at LF, one trailing CR dropped),
    classified by layout, with the current API and section carried down.
    A file is one input row, so the window over its lines never spans files."""
    lines = files.select(
        F.col("file_name").alias("FILE_NAME"),
        F.posexplode(F.split(F.col("content"), "\n")).alias("_pos", "_raw"))
    lines = lines.select(
        "FILE_NAME", (F.col("_pos") + 1).cast("int").alias("LINE_NO"),
        F.regexp_replace("_raw", r"\r\z", "").alias("LINE"))
    kind = (F.when(F.col("LINE").rlike(BLANK_LINE), F.lit("blank"))
            .when(F.col("LINE").rlike(API_LINE), F.lit("api"))
            .when(F.col("LINE").rlike(SECTION_LINE), F.lit("section"))
            .when(F.col("LINE").rlike(ENTRY_LINE), F.lit("entry"))
            .otherwise(F.lit("layout")))
    lines = lines.withColumn("KIND", kind)
    upto = Window.partitionBy("FILE_NAME").orderBy("LINE_NO").rowsBetween(Window.unboundedPreceding, 0)
    api_at = F.last(F.when(F.col("KIND") == "api", F.col("LINE_NO")), ignorenulls=True).over(upto)
    api = F.last(F.when(F.col("KIND") == "api", F.col("LINE")), ignorenulls=True).over(upto)
    sec_at = F.last(F.when(F.col("KIND") == "section", F.col("LINE_NO")), ignorenulls=True).over(upto)
    sec = F.last(F.when(F.col("KIND") == "section", F.trim("LINE")), ignorenulls=True).over(upto)
    lines = lines.select("*", api_at.alias("_API_AT"), api.alias("API"), sec_at.alias("_SEC_AT"), sec.alias("_SEC"))
    section_live = F.col("_SEC_AT").isNotNull() & (F.col("_API_AT").isNull() | (F.col("_SEC_AT") > F.col("_API_AT")))
    return lines.withColumn("SECTION", F.when(section_live, F.col("_SEC")))


def _cut(line: Column, start: int, length: int | None = None) -> Column:
    """Trimmed characters of a line, to its end without a length; null if empty."""
    v = F.trim(line.substr(F.lit(start), F.length(line) if length is None else F.lit(length)))
    return F.when(v != "", v)


def export_entries(lines: DataFrame) -> DataFrame:
    """Entry lines under a current API and section, cut by column."""
    entries = lines.where((F.col("KIND") == "entry") & F.col("API").isNotNull() & F.col("SECTION").isNotNull())
    w = Window.partitionBy("FILE_NAME", "API", "SECTION").orderBy("LINE_NO")
    return entries.select(
        "FILE_NAME", "LINE_NO", "API", "SECTION",
        F.row_number().over(w).cast("int").alias("SEQUENCE"),
        _cut(F.col("LINE"), 3, 10).alias("KEYWORD"),
        _cut(F.col("LINE"), 13, 70).alias("EXPRESSION"),
        _cut(F.col("LINE"), 83).alias("QUALIFIER"))


def export_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that give no entry: orphans and unknown layouts."""
    orphan = (((F.col("KIND") == "section") & F.col("API").isNull())
              | ((F.col("KIND") == "entry") & (F.col("API").isNull() | F.col("SECTION").isNull())))
    reason = F.when(F.col("KIND") == "layout", F.lit("layout")).when(orphan, F.lit("orphan"))
    return lines.select("FILE_NAME", "LINE_NO", "LINE", reason.alias("REASON")).where(F.col("REASON").isNotNull())


def export_reconciliation(entries: DataFrame, properties: DataFrame, lines: DataFrame) -> DataFrame:
    """Exported forecast lines against the decline lines of the economics
    database, counted per well and scenario.  Lines that differ only in
    blanks are alike and count once on each side."""
    wells = properties.select("propnum", keys.parent_key("ENERTIA_CODE").alias("_WELL")).distinct()
    loaded = lines.join(wells, lines["WELL_KEY"] == wells["propnum"]).select(
        F.col("_WELL").alias("WELL_KEY"), "QUALIFIER", "KEYWORD", "EXPRESSION", F.lit(False).alias("_EXPORTED"))
    exported = entries.select(F.col("API").alias("WELL_KEY"), "QUALIFIER", "KEYWORD", "EXPRESSION",
                              F.lit(True).alias("_EXPORTED"))
    both = exported.union(loaded).where("WELL_KEY is not null and QUALIFIER is not null")
    alike = both.groupBy("WELL_KEY", F.upper(F.rtrim("QUALIFIER")).alias("SCENARIO"), F.trim("KEYWORD").alias("_K"),
                         F.regexp_replace(F.trim("EXPRESSION"), " +", " ").alias("_E")).agg(
        F.bool_or("_EXPORTED").alias("_OUT"), F.bool_or(~F.col("_EXPORTED")).alias("_IN"))
    counts = alike.groupBy("WELL_KEY", "SCENARIO").agg(
        F.count_if("_OUT").alias("EXPORTED_LINES"), F.count_if("_IN").alias("LOADED_LINES"),
        F.count_if(F.col("_OUT") & F.col("_IN")).alias("COMMON_LINES"))
    status = (F.when(F.col("LOADED_LINES") == 0, "not_loaded").when(F.col("EXPORTED_LINES") == 0, "not_exported")
              .when((F.col("EXPORTED_LINES") == F.col("COMMON_LINES")) & (F.col("LOADED_LINES") == F.col("COMMON_LINES")), "same")
              .otherwise("different"))
    return counts.withColumn("STATUS", status)


def forecast_vs_actual(properties: DataFrame, lines: DataFrame, history: DataFrame,
                       areas: Iterable[str] = DECLINE_AREAS, scenarios: Iterable[str] = PLANNING_SCENARIOS) -> DataFrame:
    """Per well, scenario and start month: the initial gas rate forecast for
    the well beside its actual average daily gas over the reported days of
    that month, and their ratio.

    A property's rate is RATE_START of its first GAS line by SEQUENCE.  The
    history adds up a well's completions, so the rates of its properties that
    start in the same month are added up too.  Forecasts and actuals are
    aggregated before they are joined."""
    per_line = typed_expressions(lines.where(keys.area_in("QUALIFIER", scenarios))).select(
        F.col("WELL_KEY").alias("propnum"), F.upper(F.rtrim("QUALIFIER")).alias("SCENARIO"),
        "SEQUENCE", "KEYWORD", "EXPRESSION", "START_MONTH", "RATE_START")
    first_gas = F.when(F.col("KEYWORD") == "GAS", F.struct(
        F.col("SEQUENCE").isNull().alias("n"), "SEQUENCE", "EXPRESSION", "RATE_START"))
    per_property = per_line.groupBy("propnum", "SCENARIO").agg(
        F.min("START_MONTH").alias("START_MONTH"), F.min(first_gas)["RATE_START"].alias("RATE"))
    wells = proved_producing(properties, areas).select("propnum", keys.parent_key(F.col("ENERTIA_CODE")).alias("WELL_KEY"))
    forecasts = per_property.join(wells, "propnum").groupBy("WELL_KEY", "SCENARIO", "START_MONTH").agg(
        F.sum("RATE").alias("FORECAST_RATE"))
    monthly = history.groupBy("WELL_KEY", F.trunc("DATE_TIME", "month").alias("START_MONTH")).agg(
        F.avg("GAS_PRODUCTION_VOLUME").alias("ACTUAL_RATE"))
    out = forecasts.join(monthly, ["WELL_KEY", "START_MONTH"], "left")
    return out.select("WELL_KEY", "SCENARIO", "START_MONTH", "FORECAST_RATE", "ACTUAL_RATE",
                      F.try_divide(F.col("ACTUAL_RATE"), F.col("FORECAST_RATE")).alias("ACTUAL_TO_FORECAST"))
