"""The whole chain of stages on odd rows.  All texts are made up for the test."""
import random

import pytest

import corpus_pipeline
from tests.llm.test_texts import prose

ITEM = "How many apples does the baker sell in a week if he sells nineteen baskets every single day of it"


@pytest.fixture
def corpus(spark, tmp_path):
    def write(documents, empty=False):
        rng = random.Random(7)
        good = [(i, prose(rng, 60)) for i in range(60)]
        bad = [(i, "$$$ WIN!! " * rng.randint(5, 40)) for i in range(60, 120)]
        docs = [] if empty else good + bad + documents
        columns = "doc_id long, text string, lang string, n_chars long, _doc_id string, _text_key int, window int, label int"
        spark.createDataFrame([(i, t, "en", len(t or ""), "x", 1, 2, 3) for i, t in docs], columns).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def test_stages_in_a_row(spark, corpus):
    rng = random.Random(8)
    twice, long = prose(rng, 80), prose(rng, 30_000)
    odd = [(200, twice), (201, twice), (202, twice), (202, twice), (203, long), (204, None), (205, ""), (None, prose(rng, 70)),
           (206, f"{prose(rng, 50)} {ITEM} {prose(rng, 50)}"), (207, f"{prose(rng, 70)} Write to jane.roe@example.org soon.")]
    folder = corpus(odd)
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert name == "packing" or docs.columns == columns
        docs = docs.checkpoint()
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(range(60)) | {None, 203, 206, 207} <= left["quality"] and not left["quality"] & set(range(60, 120))
    assert len(left["near_duplicates"] & {200, 201, 202}) == 1
    assert 206 in left["near_duplicates"] and 206 not in left["decontamination"]
    assert left["packing"] == left["personal_data"] == left["decontamination"]
    assert docs.where("doc_id = 203").count() > 10
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_no_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], empty=True)).count() == 0
