"""Near duplicates of texts and vectors against brute force."""
import random

import numpy as np
import pytest

from wellhouse.llm import embeddings
from wellhouse.llm import near_duplicates as nd
from wellhouse.llm.components import components
from wellhouse.llm.embeddings import linked_vectors
from wellhouse.llm.shingles import WordHashes, shingle_set


def classes_of(pairs, ids):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_stars_and_repeats(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    links = spark.createDataFrame(pairs, "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    good = [(a, b) for a, b in pairs if a is not None and a != b]
    assert got == classes_of(good, {i for p in good for i in p})
    assert components(links.limit(0)).count() == 0


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(3)
    elements = rng.integers(1, 2 ** 62, 200).astype(np.uint64)
    a, b = rng.random(200) * 6, rng.random(200) * 6
    signature = nd.dart_signatures(np.tile(elements, 2), np.append(a, b), np.repeat([0, 1], 200), 2, k=4096)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


@pytest.fixture
def texts():
    """Made-up texts: copies, near copies with a few words changed, and others."""
    random.seed(5)
    word = lambda: random.choice("ka lo mi ne ru ta vo xi".split()) + random.choice("bar dol fen gim pol rus".split()) + str(random.randint(0, 9)) * random.randint(0, 1)
    out = []
    for _ in range(12):
        base = [word() for _ in range(120)]
        for _ in range(random.randint(1, 9)):
            near = list(base)
            for _ in range(random.randint(0, 5)):
                near[random.randrange(120)] = word()
            out.append(" ".join(near))
    return out + [out[0], out[0].upper() + "!", "", None, "one two", "One two.", "word " * 3000]


@pytest.mark.parametrize("group", [256, 4])
def test_classes_match_all_pairs(spark, texts, monkeypatch, group):
    monkeypatch.setattr(nd, "GROUP", group)  # small groups take the way of large buckets
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, size int")
    hashes = WordHashes()
    sets = [set(shingle_set(t, hashes).tolist()) for t in texts]
    alike = lambda a, b: a == b or (a and len(a & b) >= 0.8 * len(a | b) - 1e-9)
    want = classes_of([(i, j) for i in range(len(sets)) for j in range(i) if alike(sets[i], sets[j])], range(len(sets)))
    assert {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()} == want
    assert sorted(r.doc_id for r in nd.one_of_each(docs).collect()) == sorted(set(want.values()))


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words than those before"), (None, "p q r s t u"), (None, "p q r s t u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert nd.near_duplicates(docs).count() == 5
    assert sorted(nd.one_of_each(docs).collect(), key=str) == sorted(set(docs.collect()), key=str)
    assert nd.one_of_each(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(25):
        centre = rng.normal(size=24)
        rows += [(centre + rng.normal(size=24) * rng.choice([0.02, 0.2])).tolist() for _ in range(rng.integers(1, 12))]
    rows += [rows[0], rows[0], [0.0] * 24, None, [None] * 24, [float("nan")] * 24, []]
    frame = spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, node int")
    usable = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([rows[i] for i in usable])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    pairs = [(usable[a], usable[b]) for a, b in np.argwhere(near) if a != b]
    low = classes_of(pairs, range(len(rows)))
    links = np.zeros(len(rows), int)
    np.add.at(links, [a for a, _ in pairs], 1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(frame).collect()}
    assert got == {i: (links[i], low[i], low[i] == i) for i in range(len(rows))}
    assert linked_vectors(frame.limit(0)).count() == 0
    assert linked_vectors(frame.where("vec_id >= 1000 or embedding is null")).first().n_links == 0


def test_a_large_group_of_near_copies_is_compared_in_small_lots(spark, monkeypatch):
    compare = embeddings.compare_lot

    def compare_small(lot, threshold):
        assert len(lot) <= 1000, f"{len(lot)} rows in one lot"
        return compare(lot, threshold)

    monkeypatch.setattr(embeddings, "CELL", 8)
    monkeypatch.setattr(embeddings, "LOT", 200)
    monkeypatch.setattr(embeddings, "compare_lot", compare_small)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    rows = [(i, (centre + rng.normal(size=16) * 0.001).tolist()) for i in range(120)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(119, 0)}
