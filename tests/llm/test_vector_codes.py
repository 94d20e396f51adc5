"""Vector codes against plain k-means that compares every part with every entry."""
import hashlib

import numpy as np
import pytest

from wellhouse.llm import vector_codes
from wellhouse.llm.vector_codes import assign_subtrees, compress_vectors, cover_tree

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def plain(rows):
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0))
    width = -(-max(len(r[1]) for r in rows) // 4)
    x = np.zeros((len(rows), 4 * width), np.int64)
    for k, r in enumerate(rows):
        x[k, :len(r[1])] = np.floor(np.array(r[1], np.float32).astype(float) * 1024)
    codes, errors, books = [""] * len(rows), np.zeros(len(rows), int), []
    for part in np.split(x, 4, axis=1):
        book = part[:256].copy()
        nearest = lambda: np.array([np.square(book - p).sum(1).argmin() for p in part])
        for _ in range(4):
            own = nearest()
            for entry in set(own.tolist()):
                book[entry] = part[own == entry].sum(0) // (own == entry).sum()
        own = nearest()
        codes = [c + f"{k:02x}" for c, k in zip(codes, own)]
        errors += np.square(part - book[own]).sum(1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()
    labels = [r[2] for r in rows]
    return [(r[0], c, int(e), int(sum(f for f, label in zip(errors, labels) if label == r[2])), digest)
            for r, c, e in zip(rows, codes, errors)]


@pytest.mark.parametrize("block", [2048, 50])
def test_codes_equal_plain_k_means(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 12))
    rows = [(int(i), (centres[rng.integers(40)] + rng.choice([0, 0.001, 0.3]) * rng.normal(size=12)).tolist(), int(i % 3) or None, 0)
            for i in rng.permutation(600)]
    odd = [(700, None), (701, [None] * 12), (702, [float("nan")] * 12), (703, [float("inf")] + [0.0] * 11), (704, []), (None, [0.5] * 12),
           (705, [1.0] * 5), (706, [-1.0] * 12), (706, [-1.0] * 12)]
    rows += [(i, v, 1, 0) for i, v in odd]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(rows), key=str)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(3, [0.1, 0.2, 0.3, 0.4], None, 0), (4, None, 1, 0), (5, [1e30] * 4, 1, 0)], SCHEMA)
    assert [(r.vec_id, r.code, r.error) for r in compress_vectors(frame).orderBy("vec_id").collect()] == [(3, "00000000", 0), (5, "01010101", 0)]
    assert compress_vectors(frame.where("vec_id = 4")).count() == 0
    assert compress_vectors(frame.limit(0)).count() == 0


def test_whole_subtrees_are_assigned_to_the_nearest_entry():
    rng = np.random.default_rng(9)
    points = np.floor(rng.normal(size=(30, 1, 4)) * 5000 + rng.normal(size=(30, 20, 4)) * 20).reshape(-1, 4)
    tree, entries = cover_tree(points), np.floor(rng.normal(size=(16, 4)) * 5000)
    nodes, nearest = assign_subtrees(tree, entries)
    assert len(nodes) < 0.5 * len(points)
    found = np.full(len(points), -1)
    for node, entry in zip(nodes, nearest):
        members = tree.order[tree.start[node]:tree.end[node]]
        assert (found[members] == -1).all()
        found[members] = entry
    assert (found == np.square(points[:, None] - entries).sum(2).argmin(1)).all()
