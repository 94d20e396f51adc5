"""Declared schemas of the raw inputs and of the target tables.

Identifiers are always strings; volumes, pressures and coordinates doubles;
reading times ``timestamp_ntz`` (no zone).
"""
from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()
TS, DT, DEC = TimestampNTZType(), DateType(), DecimalType(18, 0)


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


POINT = _struct(("x", D), ("y", D))

VOLUMES = (
    "GAS_PRODUCTION_VOLUME", "OIL_PRODUCTION_VOLUME", "WATER_PRODUCTION_VOLUME",
    "WATER_INJECTION_VOLUME", "GAS_INJECTION_VOLUME", "GAS_LIFT_INJECTION_VOLUME",
)
PRESSURES = ("TUBING_PRESSURE", "CASING_PRESSURE")
MEASURES = VOLUMES + PRESSURES

INPUTS = {
    "completions": _struct(
        ("WELL_KEY", S), ("WELLHEAD_UWI", S), ("STATE", S), ("COUNTY_PARRISH", S),
        ("AREA_NAME", S), ("FIELD_NAME", S), ("WELL_NAME", S), ("API_FM", S),
        ("RESERVOIR_NAME", S), ("OPERATOR", S), ("WELLHEAD_LATITUDE", D),
        ("WELLHEAD_LONGITUDE", D), ("SANDFACE_LATITUDE", D), ("SANDFACE_LONGITUDE", D),
        ("TOP_PERF_MD", D), ("BOTTOM_PERF_MD", D),
    ),
    "completion_production": _struct(
        ("WELL_KEY", S), ("DATE_TIME", TS), *[(m, D) for m in MEASURES], ("RECORDED_AT", TS),
    ),
    "well_attributes": _struct(
        ("WELL_KEY", S), ("PrimaryFluid", S), ("ENERTIA_CODE", S), ("SubLayer", S), ("Formation", S),
    ),
    "bottom_holes": _struct(
        ("API", S), ("state", S), ("HISTOPER", S), ("SYMCODE", S), ("FMATTD", S),
        ("ELEV_KB_", S), ("TD_", S), ("SPUD_DATE_", S), ("Shape", POINT),
    ),
    "surface_holes": _struct(("API", L), ("Shape", POINT)),
    "econ_properties": _struct(
        ("propnum", S), ("ENERTIA_CODE", S), ("AREA", S), ("RSV_CAT", S), ("LEASE", S),
    ),
    "decline_lines": _struct(
        ("WELL_KEY", S), ("SECTION", I), ("SEQUENCE", I), ("QUALIFIER", S), ("KEYWORD", S),
        ("EXPRESSION", S),
    ),
    "forecast_exports": _struct(("file_name", S), ("content", S), ("modified_at", TS)),
    "survey_payloads": _struct(("api", S), ("http_status", I), ("body", S), ("fetched_at", TS)),
    "config_requests": _struct(
        ("request_id", L), ("WELL_KEY", S), ("CONFIG_NAME", S), ("FLOW_PATH", S),
        ("DATUM_MD_DEPTH", S), ("WELLHEAD_TEMPERATURE", S), ("SANDFACE_TEMPERATURE", S),
        ("DATE_TIME", DT), ("submitted_at", TS),
    ),
    "config_registry": _struct(
        ("WELL_KEY", S), ("WB_CONFIG_ID", DEC), ("DATE_TIME", TS), ("CONFIG_NAME", S),
        ("FLOW_PATH", DEC), ("DATUM_MD_DEPTH", DEC), ("WELLHEAD_TEMPERATURE", DEC),
        ("SANDFACE_TEMPERATURE", DEC),
    ),
}

# Daily production per well, as loaded into the production target; only
# increments fill the code that matched their readings.
PRODUCTION_HISTORY = _struct(("WELL_KEY", S), ("DATE_TIME", DT), *[(m, D) for m in MEASURES], ("ENERTIA_CODE", S))

# Decline-forecast lines keyed to the parent well.
DECLINE_ANALYSES = _struct(
    ("WELL_KEY", S), ("SECTION", I), ("SEQUENCE", I), ("QUALIFIER", S), ("KEYWORD", S), ("EXPRESSION", S),
)

# Wellbore configuration table (header rows).
WELLBORE_CONFIG = _struct(
    ("WELL_KEY", S), ("WB_CONFIG_ID", DEC), ("DATE_TIME", TS), ("CONFIG_NAME", S),
    ("FLOW_PATH", DEC), ("DATUM_MD_DEPTH", DEC), ("WELLHEAD_TEMPERATURE", DEC),
    ("SANDFACE_TEMPERATURE", DEC),
)

# Deviation stations of a configuration.
WELLBORE_CONFIG_DETAILS = _struct(
    ("WELL_KEY", S), ("STATION_NO", I), ("DATA_GROUP_TYPE", I), ("DEVIATION_MD", D),
    ("DEVIATION_TVD", D), ("SECTION_TYPE", I), ("WB_CONFIG_ID", I),
)

# The well table; its text columns hold at most 50 characters.
WELL_TEXT_LIMIT = 50
WELL_INFORMATION = _struct(
    ("WELL_KEY", S), ("WELL_NAME", S), ("WELLHEAD_LATITUDE", D), ("WELLHEAD_LONGITUDE", D),
    ("SANDFACE_LATITUDE", D), ("SANDFACE_LONGITUDE", D), ("SANDFACE_DLS", S), ("SANDFACE_NTS", S),
    ("API_FM", S), ("COUNTRY", S), ("PROVINCE_STATE", S), ("FIELD_NAME", S), ("FIELD_CODE", D),
    ("POOL_NAME", S), ("POOL_CODE", D), ("FORMATION_NAME", S), ("FORMATION_CODE", D), ("COUNTY_PARRISH", S),
    ("AREA_NAME", S), ("NAD", S), ("KB_ELEVATION", D), ("GROUND_ELEVATION", D),
    ("CASING_FLANGE_ELEVATION", D), ("WELL_STATUS", S), ("ENTITY_NO", S), ("PRIMARY_FLUID", D),
    ("CURRENT_STATUS", D), ("STATUS_DATE", TS), ("UNIT", S), ("UNIT_CODE", S), ("NUM_OF_FRACS", D),
    ("WELL_ALIAS", S), ("BASIN", S), ("BASIN_CODE", S), ("BATTERY", S), ("BATTERY_CODE", S),
    ("BOTTOM_PERFORATION_MD", D), ("BOTTOM_PERFORATION_TVD", D), ("DISTRICT", S), ("ENTITY_LOCATION", S),
    ("GAS_GATHERER", S), ("LATERAL_CODE", S), ("LATERAL_NAME", S), ("LICENSE_DATE", TS), ("METER_NUMBER", S),
    ("OIL_CONDENSATE_GATHERER", S), ("ONSHORE_OFFSHORE", D), ("ORIGINAL_OPERATOR", S),
    ("ORIGINAL_OPERATOR_CODE", S), ("PLANT_CODE", S), ("PLANT_NAME", S), ("PLANT_TYPE", S),
    ("PLANT_TYPE_DESCRIPTION", S), ("PLUGBACK_DEPTH_MD", D), ("PLUGBACK_DEPTH_TVD", D),
    ("RIG_RELEASE_DATE", TS), ("SPUD_DATE", TS), ("TOP_PERFORATION_MD", D), ("TOP_PERFORATION_TVD", D),
    ("TOTAL_DEPTH_MD", D), ("TOTAL_DEPTH_TVD", D), ("WELL_TYPE", D), ("USER_SPECIFIED_CUSTOM_ATTR_1", D),
    ("USER_SPECIFIED_CUSTOM_ATTR_2", D), ("USER_SPECIFIED_CUSTOM_ATTR_N", D),
)

SURVEY_STATION = _struct(("station_md_uscust", D), ("station_tvd_uscust", D))
SURVEY_ELEMENTS = ArrayType(SURVEY_STATION)
