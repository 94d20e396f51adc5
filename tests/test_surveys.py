"""Survey response handling checked against Python's json module and
hand-written cases."""
import datetime as dt
import json

import pytest

from tests.conftest import data_root
from wellhouse.operators import surveys as ops
from wellhouse.plans import surveys as jobs

SCALES = ["sf0.001", "odd", "sf0.01"]


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "api string, http_status int, body string, fetched_at timestamp_ntz")


T0 = dt.datetime(2024, 1, 1)

# Bodies made up for the test: strict, lax and broken JSON responses.
CASES = [
    ('{"metadata":{"uwi":"5001","count":2,"source":"svc"},"elements":[{"station_md_uscust":10.5,"station_tvd_uscust":10.0},{"station_tvd_uscust":20.0,"station_md_uscust":5.0}]}',
     True, "5001", 2, [(10.5, 10.0), (5.0, 20.0)]),
    ("{'metadata':{'uwi':'5002'},'elements':[]}", True, "5002", None, []),
    ('{metadata:{uwi:"5003"},elements:[{station_md_uscust:1}]}', True, "5003", None, [(1.0, None)]),
    ('{"metadata":{"uwi":"a"},"metadata":{"uwi":"b"}}', True, "b", None, None),
    ('{"metadata":{"uwi":"5004"}} trailing', False, None, None, None),
    ('{"metadata":{"uwi":"5005"', False, None, None, None),
    ("<html><body>Bad gateway</body></html>", False, None, None, None),
    ("{}", True, None, None, None),
    (None, False, None, None, None),
    ('"just text"', False, None, None, None),
]


def test_lenient_parse_cases(spark):
    rows = [(f"{i:012d}00", 200, c[0], T0) for i, c in enumerate(CASES)]
    got = {r["API"]: r for r in ops.lenient_parse(_payloads(spark, rows)).collect()}
    for i, (_, parsed, uwi, count, elements) in enumerate(CASES):
        r = got[f"{i:012d}00"]
        assert r["PARSED"] is parsed, i
        assert r["UWI"] == uwi, i
        assert r["COUNT"] == count, i
        els = None if r["ELEMENTS"] is None else [(e["station_md_uscust"], e["station_tvd_uscust"]) for e in r["ELEMENTS"]]
        assert els == elements, i


def test_quarantine_reasons(spark):
    rows = [(f"{i:012d}00", 200, c[0], T0) for i, c in enumerate(CASES)]
    got = {r["API"]: r["REASON"] for r in ops.quarantine(_payloads(spark, rows)).collect()}
    assert got == {"00000000000400": "malformed", "00000000000500": "malformed",
                   "00000000000600": "malformed", "00000000000800": "null", "00000000000900": "not_document"}


@pytest.mark.parametrize("scale", SCALES)
def test_parse_agrees_with_python_json(spark, scale):
    """Bodies Python's strict parser reads as an object parse the same; bodies
    it rejects parse only when they use single quotes or bare names."""
    base = str(data_root() / scale)
    payloads = jobs.survey_body_parse_lenient(spark, base).collect()
    raw = spark.read.parquet(f"{base}/survey_payloads.parquet").collect()
    assert len(payloads) == len(raw)
    by_key = {}
    for r in payloads:
        by_key.setdefault((r["API"], r["FETCHED_AT"]), []).append(r)
    for r in raw:
        out = by_key[(r["api"], r["fetched_at"])][0]
        try:
            doc = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            doc = "bad"
        if isinstance(doc, dict):
            assert out["PARSED"], r["body"][:80]
            meta = doc.get("metadata") or {}
            assert out["UWI"] == meta.get("uwi")
            elements = doc.get("elements")
            if isinstance(elements, list):
                want = [(e.get("station_md_uscust"), e.get("station_tvd_uscust")) for e in elements]
                got = [(e["station_md_uscust"], e["station_tvd_uscust"]) for e in out["ELEMENTS"]]
                assert got == [tuple(None if v is None else float(v) for v in w) for w in want]
        elif doc is None or doc == "bad":
            lax = r["body"] is not None and ("'" in r["body"] or r["body"].lstrip().startswith("{") and '{"' not in r["body"])
            if not lax:
                assert not out["PARSED"], r["body"][:80] if r["body"] else r["body"]


@pytest.mark.parametrize("scale", SCALES)
def test_quarantined_plus_parsed_is_everything(spark, scale):
    base = str(data_root() / scale)
    parsed = jobs.survey_body_parse_lenient(spark, base).where("PARSED").count()
    bad = jobs.survey_body_quarantine(spark, base).count()
    assert parsed + bad == spark.read.parquet(f"{base}/survey_payloads.parquet").count()


def test_iso_times(spark):
    texts = ["2003-01-15T12:05:06.789+02:00", "2024-01-21T00:22:11Z", "2024-01-20T15:04-08",
             "2024-01-20", "2024-01-20T15:04:50.123456+00:00", "2024-01-20T15:04:50-0930", "yesterday",
             "2024-01-20T15:04:50.999"]
    want = [dt.datetime(2003, 1, 15, 10, 5, 6), dt.datetime(2024, 1, 21, 0, 22, 11), dt.datetime(2024, 1, 20, 23, 4),
            dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 20, 15, 4, 50), dt.datetime(2024, 1, 21, 0, 34, 50), None,
            dt.datetime(2024, 1, 20, 15, 4, 50)]
    rows = [(f"{i:014d}", 200, json.dumps({"metadata": {"retrieved": t}}), T0) for i, t in enumerate(texts)]
    got = {r["API"]: r["RETRIEVED_UTC"] for r in ops.retrieval_times(_payloads(spark, rows)).collect()}
    assert [got[f"{i:014d}"] for i in range(len(texts))] == want


@pytest.mark.parametrize("scale", SCALES)
def test_retrieval_times_match_python(spark, scale):
    out = jobs.survey_retrieval_times(spark, str(data_root() / scale)).collect()
    for r in out:
        text = r["RETRIEVED_TEXT"]
        try:
            parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            continue
        if parsed.tzinfo is not None:
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r["RETRIEVED_UTC"] == parsed.replace(microsecond=0), text


@pytest.mark.parametrize("scale", SCALES)
def test_local_time_round_trip(spark, scale):
    from zoneinfo import ZoneInfo
    zone = ZoneInfo("America/Anchorage")
    for r in jobs.survey_retrieval_local_time(spark, str(data_root() / scale)).collect():
        local = r["RETRIEVED_UTC"].replace(tzinfo=dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
        assert r["RETRIEVED_LOCAL"] == local


@pytest.mark.parametrize("scale", SCALES)
def test_station_numbering_and_json_export(spark, scale):
    base = str(data_root() / scale)
    stations = jobs.deviation_survey_import(spark, base).collect()
    per_well = {}
    for s in stations:
        per_well.setdefault(s["WELL_KEY"], []).append(s)
    for well, rows in per_well.items():
        rows.sort(key=lambda s: s["STATION_NO"])
        assert [s["STATION_NO"] for s in rows] == list(range(1, len(rows) + 1))
        mds = [s["DEVIATION_MD"] for s in rows if s["DEVIATION_MD"] is not None]
        assert mds == sorted(mds)
        assert all(s["DEVIATION_MD"] is None for s in rows[len(mds):])
    docs = {r["WELL_KEY"]: json.loads(r["DOC"]) for r in jobs.wellbore_survey_json_export(spark, base).collect()}
    assert set(docs) == set(per_well)
    for well, doc in docs.items():
        assert doc["well_key"] == well
        assert [(s["md"], s["tvd"]) for s in doc["stations"]] == [
            (s["DEVIATION_MD"], s["DEVIATION_TVD"]) for s in sorted(per_well[well], key=lambda s: s["STATION_NO"])]


@pytest.mark.parametrize("scale", SCALES)
def test_coverage_is_consistent(spark, scale):
    base = str(data_root() / scale)
    cls = jobs.survey_classification(spark, base).collect()
    summary = jobs.survey_coverage_summary(spark, base).collect()[0]
    assert summary["TRIED"] == len(cls)
    assert summary["EMPTY"] == sum(r["STATUS"] != "usable" for r in cls)
    running = sorted(jobs.survey_running_coverage(spark, base).collect(), key=lambda r: r["POSITION"])
    keys = sorted(r["WELL_KEY"] for r in cls)
    assert [r["WELL_KEY"] for r in running] == keys
    status = {r["WELL_KEY"]: r["STATUS"] for r in cls}
    empty = 0
    for i, r in enumerate(running, 1):
        empty += status[r["WELL_KEY"]] != "usable"
        assert (r["POSITION"], r["TOTAL"], r["EMPTY"]) == (i, i, empty)
    heads = jobs.survey_headers(spark, base).count()
    assert heads == sum(r["STATUS"] == "usable" for r in cls)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_survey_import_rerun_loads_nothing_new(spark, scale):
    from wellhouse.plans.common import Inputs
    from wellhouse.sources.tables import TableStore
    store = TableStore.for_run(spark, "test")
    inputs = Inputs(spark, str(data_root() / scale))
    first = jobs.import_surveys(store, inputs)
    n_stations, n_heads = first["stations"].count(), first["headers"].count()
    second = jobs.import_surveys(store, inputs)
    assert second["stations"].count() == 0 and second["headers"].count() == 0
    assert store.read(jobs.DETAILS_TABLE).count() == n_stations
    assert store.read(jobs.CONFIG_TABLE).count() == n_heads
    report = store.read("survey_coverage_report").first()
    assert report["TRIED"] >= 0 and (report["RATIO"] is None or 0 <= report["RATIO"] <= 1)


class FakeService:
    """Answers like the survey service from the saved responses (made up for
    the test): 503 on the first call for some wells, then the saved body."""

    def __init__(self, saved):
        self.saved = saved

    def __call__(self, url):
        api = url.split("uwi=")[1].split("&")[0]
        if api not in self.saved:
            return 404, '{"error": "not found"}'
        status, body = self.saved[api]
        if status is None:
            raise TimeoutError("read timed out")
        return status, body


def test_fetch_with_a_fake_service(spark):
    base = str(data_root() / "sf0.01")
    rows = spark.read.parquet(f"{base}/survey_payloads.parquet").collect()
    saved = {r["api"]: (r["http_status"], r["body"]) for r in rows}
    got = jobs.survey_service_fetch(spark, base, transport=FakeService(saved), concurrency=3, attempts=2).collect()
    urls = {r["API14"] for r in jobs.survey_request_urls(spark, base).collect()}
    assert sorted(r["api"] for r in got) == sorted(urls)
    for r in got:
        status, body = saved.get(r["api"], (404, '{"error": "not found"}'))
        if status is None:
            assert r["http_status"] is None and "TimeoutError" in r["error"]
        else:
            assert (r["http_status"], r["body"], r["error"]) == (status, body, None)
    assert all("Authorization" not in (r["body"] or "") for r in got)


def test_retries_stop_at_the_first_good_answer():
    from wellhouse.sources.survey_service import _get_with_retries
    calls = []

    def flaky(url):
        calls.append(url)
        return (503, "busy") if len(calls) < 2 else (200, "{}")

    assert _get_with_retries(flaky, "u", attempts=3, backoff_s=0) == (200, "{}", None)
    assert len(calls) == 2


def test_requests_to_repeat_wait_together(monkeypatch):
    from wellhouse.sources import survey_service
    pauses, calls = [], []
    monkeypatch.setattr(survey_service.time, "sleep", pauses.append)

    def down(url):
        calls.append(url)
        if url == "good":
            return 200, "{}"
        raise ConnectionError("no route")

    urls = [f"u{i}" for i in range(50)] + ["good"]
    got = survey_service._get_all_with_retries(down, urls, attempts=3, backoff_s=0.5)
    assert pauses == [0.5, 1.0]
    assert [calls.count(u) for u in urls] == [3] * 50 + [1]
    assert [g[:3] for g in got] == [(None, None, "ConnectionError: no route")] * 50 + [(200, "{}", None)]
