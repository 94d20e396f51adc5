"""Quality, personal data, decontamination and likelihood on small texts.
All texts, names and numbers here are made up for the tests."""
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellhouse.llm import language_model
from wellhouse.llm.decontamination import contaminated
from wellhouse.llm.language_model import score_documents
from wellhouse.llm.personal_data import estimate_labels, find_personal_data, redact
from wellhouse.llm.quality import good_documents, score_quality

WORDS = "the of and river stone bread light morning window garden letter winter road market music paper".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_quality_is_learnt_and_held_out_rows_are_judged_right(spark):
    rng = random.Random(1)
    docs = [(i, prose(rng, rng.randint(20, 80)) if i % 2 else "$$$ WIN!! " * rng.randint(5, 40), 9) for i in range(200)]
    odd = [(900, None, 1), (901, "", 1), (None, "text without an id", 1), (1, docs[1][1], 9)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, 1), (2, None), (3, 0)], "doc_id long, quality int")
    held = F.col("doc_id") % 3 == 1
    rows = score_quality(frame, labels, held).collect()
    assert len(rows) == 204 and all(0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and r.doc_id < 200]
    assert sum(r.predicted == r.doc_id % 2 for r in judged) >= 0.97 * len(judged)
    kept = good_documents(frame, labels, held)
    assert kept.columns == frame.columns and kept.count() == sum(r.predicted for r in rows)
    assert {r.score for r in score_quality(frame, labels.limit(0), held).collect()} == {0.5}
    assert score_quality(frame.limit(0), labels, held).count() == 0


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


DIGITS = lambda m: re.sub("[^0-9]", "", m)
STRICT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(DIGITS(m)) <= 19 and luhn(DIGITS(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(DIGITS(m)) <= 15)}
PERSONAL = ["a@b.com_x@d.com y", "x@y z@@a.b", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112",
            "+1 (437) 555-0689.", "a@1.2.3.4", "😀 a.b@c.d-e.f 😀 +12345678", "", None, "+1 (2) 3", "call (212) 555-0134 now",
            "write joe [at] example [dot] com", "00001.2.3.4 256.1.1.1", "a" * 5000 + "1" * 5000, "same@x.org", "same@x.org",
            "41 11 11 11 11 11 11 11", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "4-1-1-1 11 11 11 11 11 11"]


def test_strict_spans_match_plain_patterns_and_are_redacted(spark):
    frame = spark.createDataFrame([(i, t, "s", "r") for i, t in enumerate(PERSONAL)], "doc_id long, text string, strict string, row string")
    for row in find_personal_data(frame).collect():
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, PERSONAL[row.doc_id] or "") if ok(m[0])]
                 for k, (p, ok) in STRICT.items()}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(v) for v in spans.values()]
        base = ",".join(sum(spans.values(), []))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))
    clean = {r.doc_id: r for r in redact(frame).collect()}
    assert clean[0].text == "[EMAIL][EMAIL] y" and clean[6].text == "😀 [EMAIL] 😀 [PHONE]" and clean[8].text is None
    assert clean[1].text == PERSONAL[1] and clean[0].strict == "s" and clean[0].row == "r"
    assert find_personal_data(frame.limit(0)).count() == 0 and redact(frame.limit(0)).count() == 0


def test_reliable_voters_outweigh_others():
    belief = estimate_labels({("phone", "1111"): 500, ("phone", "0000"): 500, ("phone", "x110"): 10, ("phone", "x001"): 10})
    assert belief["phone", "1111"] > 0.99 > 0.5 > belief["phone", "x001"] and belief["phone", "x110"] > 0.5


def test_items_are_found_with_other_names_and_numbers(spark):
    item = ("Every morning the baker Marta sells 12 loaves and 5 cakes near the old bridge, and then Marta walks 3 km home. "
            "How many loaves does the baker sell in 12 days of hard work?")
    other = item.replace("Marta", "Jonas").replace("12", "40").replace("5 cakes", "7 cakes")
    mixed = item.replace("Marta", "Jonas", 1).replace("12 loaves", "40 loaves").replace("12 days", "9 days").replace("5 c", "40 c")
    rng = random.Random(2)
    rows = [(1, prose(rng, 50) + "\n" + item), (2, other + " " + prose(rng, 30)), (3, prose(rng, 300)), (4, None), (5, ""),
            (6, "\n".join(["Intro text here.", item.lower()])), (None, item), (1, prose(rng, 9) + "\n" + item), (7, "12 34 56 78 " * 20)]
    docs = spark.createDataFrame([(*r, "w") for r in rows], "doc_id long, text string, window string")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "short item")], "item_id long, text string")
    found = contaminated(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 10), (1, 10), (1, 10), (2, 10), (6, 10)]
    assert not [r for r in contaminated(docs.limit(0), items).collect()]
    assert contaminated(docs, items.limit(0)).count() == 0
    changed = spark.createDataFrame([(1, mixed)], "doc_id long, text string")
    assert contaminated(changed, items, consistency=0.95).count() == 0


def test_a_copy_is_found_beside_one_with_other_values(spark):
    item = "A farmer packs 12 boxes with apples and 5 boxes with pears, so how many boxes are there in the barn now?"
    docs = spark.createDataFrame([(1, item + "\n" + item.replace("12", "31").replace("5", "44"))], "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    assert [(r.doc_id, r.coverage, r.slot_consistency) for r in contaminated(docs, items).collect()] == [(1, 1.0, 1.0)]


def test_short_items_are_found_in_longer_texts(spark):
    rng = random.Random(3)
    items = spark.createDataFrame([(10, "What is the capital of France?"), (11, "Who wrote this letter?")], "item_id long, text string")
    rows = [(1, f"{prose(rng, 20)} What is the capital of France? {prose(rng, 20)}"), (2, prose(rng, 40)), (3, "Who wrote this letter?")]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (3, 11)]


def test_items_of_numbers_and_names_are_found_word_by_word(spark):
    texts = ["2 3 5 7 11 13 17 19 23 29 31", "Anna Berta Clara Dora Emma Frida Greta Hanna Ida", "What is 17 plus 25?",
             "The Great River Of The Northern Valley And Its Old Stone Bridges"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(i, f"so we read {t} and went on to the next page") for i, t in enumerate(texts)]
    rows += [(8, "4 6 8 9 10 12 14 15 16 18 20"), (9, "What is 18 plus 26? Karl Ludwig Max Nils Otto Paul Rolf Sven Theo")]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(4)]


@pytest.fixture(scope="module")
def likelihoods(spark):
    rng = random.Random(4)
    german = "der die und fluss stein brot licht morgen fenster garten brief winter weg markt musik papier".split()
    texts = [" ".join(rng.choice(WORDS if i % 2 else german) for _ in range(60)) for i in range(600)]
    texts += [None, "", "Never SEEN wörter\x85here\tÀB", texts[0]]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    return texts, score_documents(docs, F.col("doc_id") % 10 == 0).collect()


def test_base_scores_follow_the_counts(likelihoods):
    texts, rows = likelihoods
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [re.findall("[^\x20\x09-\x0d]+", (t or "").translate(lower)) + [None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 10 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own), rel_tol=1e-9)


def test_the_network_beats_word_frequencies_on_held_out_texts(likelihoods):
    held = [r for r in likelihoods[1] if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_the_network_trains_on_every_training_document(spark, monkeypatch):
    seen, train = [], language_model.train_model
    monkeypatch.setattr(language_model, "train_model", lambda docs, *a: seen.append(
        [r.text for r in docs.select("text").collect()]) or train(docs, *a))
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text number ', id) as text")
    score_documents(docs, F.col("doc_id") % 10 == 0)
    rounds = [text for part in seen[1:] for text in part]  # after the first pass over a sample
    assert sorted(rounds) == sorted(f"text number {i}" for i in range(4000) if i % 10)


def test_short_batches_are_learnt(spark):
    counted = spark.createDataFrame([(language_model.END, 1), (language_model.code_of(b"word"), 1)], "code long, n long")
    model = language_model.GatedModel(language_model.Vocabulary.of(counted))
    before = model.flat()
    model.train(np.array([1, 0]))
    assert (model.flat() != before).any()


def test_no_training_documents(spark):
    docs = spark.createDataFrame([(10, "some words")], "doc_id long, text string")
    row = score_documents(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and abs(row.base_score) < 1e-9
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0
