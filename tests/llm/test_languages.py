"""Languages of documents written from made-up syllables."""
import random

import numpy as np
from pyspark.sql import functions as F

from wellhouse.llm import languages
from wellhouse.llm.languages import identify_languages, language_shares, mixture

SYLLABLES = {"aa": "ka lo mi ne ru ta".split(), "bb": "sch ung ein ach lich ver".split(), "cc": "ção nho lha ssa que ê".split()}
SCHEMA = "doc_id long, text string, lang string, cell int, score string"


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))


def test_held_out_and_mixed_documents(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, lang, rng.randint(5, 60)) + " 12, 7!", lang) for i in range(150) for lang in [rng.choice("aa bb cc".split())]]
    rows += [(150, words(rng, "aa", 60) + " " + words(rng, "bb", 30), None), (155, words(rng, "cc", 40).upper(), None)]
    held = F.col("doc_id") % 5 == 0
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in identify_languages(frame, held).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang_pred == lang and got[i].held_out == (i % 5 == 0) and 0 < got[i].score <= 1 for i, _, lang in rows[:150])
    assert got[150].languages == ["aa", "bb"] and np.allclose(got[150].shares, [2 / 3, 1 / 3], atol=0.05)
    assert got[155].languages == ["cc"] and got[155].score == 1


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(languages, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(languages, "KEPT_WORDS", 20)
    rng = random.Random(5)
    rows = [(i, words(rng, lang, 30), lang, 1, "x") for i in range(1, 9) for lang in SYLLABLES]
    odd = [(10, None, "aa"), (15, "", "aa"), (20, "12 $$ ²³́", None), (None, words(rng, "bb", 9), None),
           (25, words(rng, "cc", 20_000), None), (30, "x" * 100_000, None), (35, words(rng, "aa", 9), None), (35, words(rng, "aa", 9), None)]
    frame = spark.createDataFrame(rows + [(*r, 1, "x") for r in odd], SCHEMA)
    held = F.col("doc_id") % 5 == 0
    found = identify_languages(frame, held).where("doc_id is null or doc_id > 9").collect()
    assert len(found) == len(odd)
    got = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert got[10] == got[15] == got[20] == ("und", 0.0)
    assert (got[None][0], got[25][0], got[35][0]) == ("bb", "cc", "aa") and got[30][0] in SYLLABLES
    assert identify_languages(frame.limit(0), held).count() == 0
    assert {r.lang_pred for r in identify_languages(frame.withColumn("lang", F.lit(None).cast("string")), held).collect()} == {"und"}
    only = identify_languages(frame.where("lang = 'aa' or doc_id = 35"), held).where("doc_id = 35").collect()
    assert [r.lang_pred for r in only] == ["aa", "aa"]


def test_mixture_is_the_best_of_a_grid():
    rng = np.random.default_rng(1)
    logs = -rng.exponential(2, (300, 2))
    logs -= logs.max(1, keepdims=True)
    grid = np.linspace(0, 1, 2001)[1:-1]
    best = grid[np.log(np.exp(logs) @ np.stack([grid, 1 - grid])).sum(0).argmax()]
    shares = np.array([[0.5, 0.5]])
    for _ in range(30):  # go on from where the last call stopped
        shares, _ = mixture(np.exp(logs), np.array([0]), np.array([300]), shares)
    assert abs(shares[0, 0] - best) < 2e-3
    assert (language_shares(np.array([[0.0, -9.0]] * 20 + [[-9.0, 0.0]] * 20 + [[0.0, -9.0]]), np.array([40, 1])) > 0).tolist() == [
        [True, True], [True, False]]
