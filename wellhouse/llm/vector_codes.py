"""Product codes of vectors by k-means on cover trees.

Vectors are cut into parts, and each part is replaced by the nearest entry of
its position's codebook.  Each block of vectors is held in cover trees, one for
each part: every node covers its members within a radius, its children within
half of it.  If an entry is nearest to a node's centre by more than twice the
radius, it is nearest to all members, so the whole subtree is assigned at once
and adds its stored sums.  Only other nodes are opened, down to single points,
which are compared exactly.
"""
from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, sent_whole_if_small, table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK = 2048  # vectors that share trees
SCALE = 1024
LARGEST = 1 << 21  # squared distances of parts of up to 512 such numbers are exact in doubles


@dataclass(frozen=True)
class CoverTree:
    """Points in tree order, so that each node is a range that begins with its
    centre, and their running sums.  Nodes come before their children."""
    order: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def cover_tree(points: np.ndarray) -> CoverTree:
    """Build the tree level by level.  Each node's members are dealt to
    centres: the first that no centre covers yet becomes the next one."""
    order = np.arange(len(points))
    start, end = np.zeros(1, np.int64), np.array([len(points)])
    radius = np.array([np.sqrt(np.square(points - points[0]).sum(1)).max()])
    nodes = [(start, end, radius)]
    links = []
    made = 1
    while len(start):
        opened = np.flatnonzero(radius > 0)
        first_child, children = np.zeros((2, len(start)), np.int64)
        sizes = (end - start)[opened]
        place = _spread(start[opened], sizes)
        group, own = np.repeat(np.arange(len(opened)), sizes), points[order[place]]
        child, distance = np.zeros(len(place), np.int64), np.zeros(len(place))
        left, count = np.arange(len(place)), 0
        while len(left):
            heads = np.diff(group[left], prepend=-1) > 0
            which = np.cumsum(heads) - 1
            away = np.sqrt(np.square(own[left] - own[left[heads]][which]).sum(1))
            near = away <= radius[opened][group[left]] / 2
            child[left[near]], distance[left[near]] = count + which[near], away[near]
            count += heads.sum()
            left = left[~near]
        sorted_ = np.lexsort((child, group))
        order[place] = order[place][sorted_]
        heads = np.flatnonzero(np.diff(child[sorted_], prepend=-1) != 0)
        sizes = np.diff(np.append(heads, len(place)))
        children[opened] = np.bincount(group[sorted_][heads], minlength=len(opened))
        first_child[opened] = made + np.cumsum(children[opened]) - children[opened]
        links.append((first_child, children))
        start = place[heads]
        end = start + sizes
        radius = np.maximum.reduceat(distance[sorted_], heads) if len(heads) else distance
        made += len(start)
        nodes.append((start, end, radius))
    points = points[order]
    sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points, axis=0)])
    return CoverTree(order, points, sums, *map(np.concatenate, zip(*nodes)), *map(np.concatenate, zip(*links)))


def assign_subtrees(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that cover all points once, and the entry nearest to all of each
    node's members; of equally near ones the first."""
    nodes, nearest = [], []
    open_ = np.zeros(1, np.int64)
    norms = np.square(entries).sum(1)
    while len(open_):
        centres = tree.points[tree.start[open_]]
        squared = np.square(centres).sum(1)[:, None] - 2 * centres @ entries.T + norms
        best = squared.argmin(1)
        done = tree.radius[open_] == 0
        if len(entries) > 1:
            first, second = np.sqrt(np.partition(squared, 1, axis=1)[:, :2]).T
            # A little more than twice, as roots are rounded.
            done |= second - first > 2.000001 * tree.radius[open_] + 1e-6
        else:
            done[:] = True
        nodes.append(open_[done])
        nearest.append(best[done])
        left = open_[~done]
        open_ = _spread(tree.first_child[left], tree.children[left])
    return np.concatenate(nodes), np.concatenate(nearest)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and a tree for each part."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at:at + BLOCK]
                x = np.zeros((len(rows), PARTS * width))
                for k, own in enumerate(rows["scaled"]):
                    x[k, :len(own)] = own
                trees = [cover_tree(part) for part in np.split(x, PARTS, axis=1)]
                yield pd.DataFrame({"ids": [rows["vec_id"].astype(object).where(rows["vec_id"].notna(), None).tolist()],
                                    "labels": [rows["label"].tolist()], "trees": [pickle.dumps(trees)]})

    return vectors.select("vec_id", "label", "scaled").mapInPandas(build, "ids array<long>, labels array<string>, trees binary")


def _improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each used entry becomes its parts' floored mean.
    The driver gets one row for each entry."""
    width = books.shape[2]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((PARTS, books.shape[1], width + 1), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees)):
                    nodes, nearest = assign_subtrees(tree, books[part])
                    start, end = tree.start[nodes], tree.end[nodes]
                    np.add.at(total[part], nearest, np.column_stack([end - start, tree.sums[end] - tree.sums[start]]).astype(np.int64))
        part, entry = np.nonzero(total[:, :, 0])
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "sums": list(total[part, entry])})

    sums = F.array(*[F.sum(F.col("sums")[k]) for k in range(width + 1)])
    books = books.copy()
    for part, entry, total in (blocks.select("trees").mapInPandas(add, "part int, entry int, sums array<long>")
                               .groupBy("part", "entry").agg(sums).collect()):
        books[part, entry] = np.array(total[1:]) // total[0]
    return books


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of four parts with 256 entries each, after four rounds of k-means.

    Components of ``vectors`` (``vec_id``, ``embedding``, ``label``) become whole
    numbers, floor(1024 x); those beyond 2**21 count as that.  The codebooks start
    as the parts of the vectors with the smallest ids, of equal ids those with
    the smallest components.  Returns ``vec_id``, ``code`` (two hex digits a part),
    ``error``, the squared distance to the coded vector, ``label_error``, the errors of
    all vectors with the same label added up, and ``codebooks_sha256`` of all
    entries.  Vectors that are null or hold nulls or non-finite numbers are
    dropped; shorter ones count as filled up with zeros, up to a multiple of
    four.  Null ids are kept and come last, null labels are one label, repeated rows count
    each, other columns are ignored, and no vectors give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")
    usable = vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("string").alias("label"), F.transform("embedding", whole).alias("scaled"))
    width = -(-max(1, usable.agg(F.max(F.size("scaled"))).first()[0] or 0) // PARTS)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "scaled").limit(ENTRIES).select("scaled").collect()
    books = np.zeros((len(first), PARTS * width))
    for k, (own,) in enumerate(first):
        books[k, :len(own)] = own
    books = books.reshape(len(first), PARTS, width).transpose(1, 0, 2)

    blocks = checkpointed(_blocks(usable, width))
    for _ in range(ROUNDS if len(first) else 0):
        books = _improved(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(pickle.loads(trees)):
                    nodes, nearest = assign_subtrees(tree, books[part])
                    sizes = tree.end[nodes] - tree.start[nodes]
                    place, entry = _spread(tree.start[nodes], sizes), np.repeat(nearest, sizes)
                    codes[tree.order[place], part] = entry
                    error[tree.order[place]] += np.square(tree.points[place] - books[part][entry]).sum(1).astype(np.int64)
                yield pd.DataFrame({"vec_id": pd.array(ids, "Int64"), "label": labels,
                                    "code": [own.tobytes().hex() for own in codes], "error": error})

    coded = checkpointed(blocks.mapInPandas(encode, "vec_id long, label string, code string, error long"))
    errors = sent_whole_if_small(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors."""
    return compress_vectors(table(spark, sf_dir, "embeddings", "vec_id", "embedding", "label"))
