"""URL verdicts, and archives written, normalised and read back."""
import gzip
import hashlib
import io
import re

from wellhouse.llm.urls import HOST_RULES, fit_url_classifier, judge_urls, labelled_urls
from wellhouse.llm.warc import archive_pages, inflated_records, normalise, record

URLS = ["https://Example.COM/en/1?x#y", "http://www.example.com/en/2", "http://a.www.example.com/en/", "http://b.net/es/9", "http://net/fr/",
        "http://bnet/es/9", "http://x.org/en#a", "http://x.com", "http://x.com?a=/", "no scheme", None, "", "a://b://c/d",
        "http://casino-jackpot.example.org/free-spins", "http://x.com/" + "a/" * 5000, "http://x.com/1", "http://x.com/1"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for r, v in HOST_RULES for d, p in [r.split("/", 1)]
            if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return host, path, max(fits, default=(0, None, None))[1:]


def test_rules_come_first_and_the_classifier_judges_the_rest(spark):
    model = fit_url_classifier(labelled_urls(spark))
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    rows = judge_urls(pages, model).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        host, path, (rule, verdict) = expected(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.spam_score >= 0.5 else "allow"))
    assert rows[13].verdict == "block" and judge_urls(pages.limit(0), model).count() == 0


# Made up for the test; none is a training example.
UNSEEN_GOOD = """https://www.volcano-observatory.example.org/eruptions/history http://sewing.example.net/patterns/coat
https://airport.example.org/arrivals/terminal-2 https://linguistics.example.net/papers/vowels.pdf http://lighthouse.example.org/visit
https://www.firebrigade.example.net/safety/smoke-alarms https://beekeeping.example.org/hives/winter https://algebra.example.net/proofs/rings
https://canal-boats.example.org/routes/locks http://www.theatre.example.net/programme/autumn""".split()
UNSEEN_SPAM = """http://mega-casino.example.org/slots/free https://viagra-pills-cheap.example.net/order http://xxx-webcam-girls.example.org/live
https://payday-cash.example.net/loans/instant http://replica-rolex.example.org/buy-cheap https://jackpot-winner.example.net/claim
http://sports-betting-bonus.example.org/win https://free-keygen.example.net/crack http://adult-sex-dating.example.org/hot
https://cheap-pharmacy-rx.example.net/discount-meds""".split()


def test_urls_that_were_not_trained_on_are_judged_right(spark):
    labelled = labelled_urls(spark)
    urls = UNSEEN_GOOD + UNSEEN_SPAM
    assert not {r.url for r in labelled.collect()} & set(urls)
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), fit_url_classifier(labelled)).collect()
    right = [r.verdict == ("allow" if r.page_id < len(UNSEEN_GOOD) else "block") for r in rows]
    assert sum(right) >= 0.9 * len(urls)


def test_a_monolithic_stream_becomes_members_that_open_alone():
    records = [record(k, f"http://x/{k}\n", b"\r\n\r\n" * k + b"text" * 1000 * k, "d", 1 if k == 3 else None) for k in range(6)]
    target = io.BytesIO()
    index = normalise(io.BytesIO(gzip.compress(b"".join(records))), target)
    assert [gzip.decompress(target.getvalue()[o:o + n]) for o, n in index] == records
    target.seek(0)
    assert list(inflated_records(target)) == records


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/5", long), (3, None, long), (9, "u", long), (7, "u", "short"), (8, "u", "short"), (1, "u", None), (2, "u", ""),
             (None, "u", long), (4, "u", "x" * 300_000), (3, "u", long)]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, size int")
    rows = archive_pages(frame, str(tmp_path)).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    want = sorted((i or 0, len(b), hashlib.sha256(b).hexdigest(), *(("revisit", 3) if h == long and i != 3 else ("response", None)))
                  for i, _, h in pages for b in [(h or "").encode()])
    assert [tuple(map(str, g)) for g in got] == [tuple(map(str, w)) for w in want]
    assert list(tmp_path.glob("*.idx")) and archive_pages(frame.limit(0), str(tmp_path)).count() == 0
