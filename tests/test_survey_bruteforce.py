"""Survey jobs recomputed row by row in Python from the saved responses."""
import ast
import json
import math

import pytest

from tests.conftest import data_root
from wellhouse.plans import surveys as jobs
from wellhouse.plans.common import Inputs

SCALES = ["sf0.001", "odd", "sf0.01"]
UNPARSED = object()


def py_parse(body):
    """Strict JSON, or single-quoted JSON read as a Python literal; bare
    names are not accepted.  Returns UNPARSED when neither reads it."""
    if body is None:
        return UNPARSED
    try:
        return json.loads(body)
    except ValueError:
        pass
    try:
        text = body.replace("true", "True").replace("false", "False").replace("null", "None")
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return UNPARSED


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _latest(payloads):
    best = {}
    for r in payloads:
        if r["api"] not in best or r["fetched_at"] > best[r["api"]]["fetched_at"]:
            best[r["api"]] = r
    return best


def _status(api_fm, resp):
    if api_fm is None or not api_fm.isdigit() or resp is None:
        return "missing", None
    if resp["http_status"] != 200:
        return "error", None
    doc = py_parse(resp["body"])
    if doc is UNPARSED or not isinstance(doc, dict) or not isinstance(doc.get("elements"), list):
        return "missing", None
    if not doc["elements"]:
        return "no_data", None
    return "usable", doc["elements"]


@pytest.mark.parametrize("scale", SCALES)
def test_classification_and_station_checks(spark, scale):
    base = str(data_root() / scale)
    wells = jobs.survey_wells(Inputs(spark, base)).collect()
    latest = _latest(spark.read.parquet(f"{base}/survey_payloads.parquet").collect())
    got = {r["WELL_KEY"]: r for r in jobs.survey_classification(spark, base).collect()}
    checks = {r["WELL_KEY"]: r for r in jobs.survey_station_validation(spark, base).collect()}
    assert set(got) == {w["WELL_KEY"] for w in wells}
    usable = 0
    for w in wells:
        status, elements = _status(w["API_FM"], latest.get(w["API14"]))
        assert got[w["WELL_KEY"]]["STATUS"] == status, w["WELL_KEY"]
        if status != "usable":
            assert w["WELL_KEY"] not in checks
            continue
        usable += 1
        assert got[w["WELL_KEY"]]["STATIONS"] == len(elements)
        md = [_num(e.get("station_md_uscust")) if isinstance(e, dict) else None for e in elements]
        tvd = [_num(e.get("station_tvd_uscust")) if isinstance(e, dict) else None for e in elements]
        c = checks[w["WELL_KEY"]]
        present = [m for m in md if m is not None]
        assert c["STATIONS"] == len(elements)
        assert c["NULL_DEPTHS"] == sum(m is None or t is None for m, t in zip(md, tvd))
        assert c["TVD_BELOW_MD"] == sum(m is not None and t is not None and t > m for m, t in zip(md, tvd))
        assert c["OUT_OF_ORDER"] == any(a > b for a, b in zip(present, present[1:]))
        assert (c["MAX_MD"] is None and not present) or math.isclose(c["MAX_MD"], max(present))
    assert usable == len(checks)


@pytest.mark.parametrize("scale", SCALES)
def test_element_records_and_paths(spark, scale):
    base = str(data_root() / scale)
    payloads = spark.read.parquet(f"{base}/survey_payloads.parquet").collect()
    records = {}
    for r in jobs.survey_element_records(spark, base).collect():
        records.setdefault((r["API"], r["FETCHED_AT"]), []).append(r)
    paths = {(r["API"], r["FETCHED_AT"]): r for r in jobs.survey_metadata_paths(spark, base).collect()}
    for p in payloads:
        doc = py_parse(p["body"])
        key = (p["api"], p["fetched_at"])
        if doc is UNPARSED:
            continue
        elements = doc.get("elements") if isinstance(doc, dict) else None
        rows = sorted(records.get(key, []), key=lambda r: r["POSITION"])
        if isinstance(elements, list):
            assert [r["POSITION"] for r in rows] == list(range(1, len(elements) + 1))
            for r, e in zip(rows, elements):
                e = e if isinstance(e, dict) else {}
                assert (r["MD"], r["TVD"]) == (_num(e.get("station_md_uscust")), _num(e.get("station_tvd_uscust")))
            assert paths[key]["ELEMENT_COUNT"] == len(elements)
        else:
            assert rows == [] and paths[key]["ELEMENT_COUNT"] is None
        meta = doc.get("metadata") if isinstance(doc, dict) else None
        uwi = meta.get("uwi") if isinstance(meta, dict) else None
        assert paths[key]["META_UWI"] == (uwi if isinstance(uwi, str) else None)
