"""Near-duplicate vectors by iterative quantisation and multi-index tables.

A rotation is learnt that brings the vectors close to the corners of a cube,
so the signs of the rotated coordinates are balanced codes that keep angles.
Slices of the codes index hash tables.  Codes that meet in a table are compared
first, as two numbers a row; only vectors whose codes are near are fetched, to be
compared by the exact cosine.  Longer slices and more tables are used for more
vectors, so buckets stay small while recall stays the same.
"""
from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, sent_whole_if_small, table
from wellhouse.llm.components import components

SAMPLE = 10_000  # vectors that the rotations are fitted to, at most
MISSED = 1e-3  # wanted share of links at the threshold that no table brings together
CELL = 1024  # members of a bucket in one block; larger buckets are compared block by block
LOT = 20_000  # rows compared in one call, about
SPREAD = 6  # standard deviations by which the codes of linked vectors may differ more than expected


def learn_rotations(sample: np.ndarray, bits: int, steps: int = 30, seed: int = 7) -> np.ndarray:
    """Iterative quantisation: directions (dimensions x ``bits``) whose signs are codes.

    Each rotation alternates between the nearest cube corners of the rotated
    sample and the best rotation towards them.  One rotation gives a bit for
    each dimension; more bits come from further random starts.
    """
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    directions = []
    for _ in range(math.ceil(bits / dimensions)):
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        for _ in range(steps):
            corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ corners)
            rotation = left @ right
        directions.append(rotation)
    return np.hstack(directions)[:, :bits]


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a table and number of tables for so many vectors."""
    bits = min(30, max(4, math.ceil(math.log2(max(rows, 1) / 8 + 1))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and direction of each usable vector; nulls for the others."""
    for batch in batches:
        out = []
        for vector in batch["embedding"]:
            x = np.array([] if vector is None else vector, np.float64)
            size = np.linalg.norm(x) if np.isfinite(x).all() else 0.0
            if 0 < size < np.inf:
                while len(x) and x[-1] == 0:
                    x = x[:-1]
                out.append((hashlib.blake2b((x / size).tobytes(), digest_size=16).digest(), x / size))
            else:
                out.append((None, None))
        yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "node": [d for d, _ in out],
                            "direction": [x for _, x in out]})


def _pairs(cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with equal cells, in batches; ``cell`` is sorted."""
    first = np.arange(len(cell))
    for step in range(1, len(cell)):
        first = first[first + step < len(cell)]
        first = first[cell[first] == cell[first + step]]
        if not len(first):
            return
        yield first, first + step


def most_different(bits: int, threshold: float) -> int:
    """How many of ``bits`` signs differ between linked vectors, at most."""
    share = math.acos(threshold) / math.pi
    return math.ceil(bits * share + SPREAD * math.sqrt(bits * share * (1 - share)))


def sketches(values: np.ndarray, bits: int) -> np.ndarray:
    """Two numbers for each row, of as many leading slices as they hold."""
    each = 63 // bits
    return np.stack([(part << (np.arange(part.shape[1]) * bits)).sum(1)
                     for part in (values[:, :each], values[:, each:2 * each])], 1)


def near_codes(lot: pd.DataFrame, bits: int, most: int) -> pd.DataFrame:
    """The members of each cell whose sketch differs from another member's in
    at most ``most`` bits, unless an earlier slice in the sketches already
    brought the two together."""
    lot = lot.sort_values("cell", kind="stable")
    part, across, which = (lot[c].to_numpy() for c in ("part", "across", "which"))
    codes = lot[["low", "high"]].to_numpy()
    each, near = 63 // bits, np.zeros(len(lot), bool)
    for i, j in _pairs(lot["cell"].to_numpy()):
        differ = codes[i] ^ codes[j]
        ok = (np.bitwise_count(differ).sum(1) <= most) & ((part[i] != part[j]) | ~across[i])
        i, j, differ = i[ok], j[ok], differ[ok]
        new = np.ones(len(i), bool)
        for k in range(2 * each):
            new &= (which[i] <= k) | (differ[:, k // each] >> (k % each * bits) & (1 << bits) - 1 != 0)
        near[i[new]] = near[j[new]] = True
    return lot.loc[near, ["place", "which", "part", "across", "cell"]]


def compare_lot(lot: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the members of each cell: per node the rows it links to,
    and a node of the same linked group.

    A pair counts in the first table that brings it together.  In a cell of
    two blocks, only pairs across the blocks count.
    """
    lot = lot.sort_values("cell", kind="stable")
    cell, part = lot["cell"].to_numpy(), lot["part"].to_numpy()
    across, which = lot["across"].to_numpy(), lot["which"].to_numpy()
    values, copies = np.array(lot["values"].tolist()), lot["copies"].to_numpy()
    longest = max(map(len, lot["direction"]))
    directions = np.zeros((len(lot), longest))
    for k, x in enumerate(lot["direction"]):
        directions[k, :len(x)] = x
    node, name = pd.factorize(lot["node"])
    links, root = np.zeros(len(name), np.int64), np.arange(len(name))
    lefts, rights = [], []
    for i, j in _pairs(cell):
        near = np.einsum("ij,ij->i", directions[i], directions[j]) >= threshold
        i, j = i[near], j[near]
        ok = ((values[i] == values[j]).argmax(1) == which[i]) & ((part[i] != part[j]) | ~across[i])
        i, j = i[ok], j[ok]
        np.add.at(links, node[i], copies[j])
        np.add.at(links, node[j], copies[i])
        lefts.append(node[i])
        rights.append(node[j])
    if lefts:
        a, b = np.concatenate(lefts), np.concatenate(rights)
        before = None
        while before is None or (root != before).any():
            before = root.copy()
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
    linked = np.flatnonzero(links)
    return pd.DataFrame({"a": name[linked], "b": name[root[linked]], "links": links[linked]})


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``.

    Returns for each row of ``vectors`` (``vec_id``, ``embedding``) ``n_links``,
    the other rows linked to it, ``component_id``, the smallest ``vec_id``
    reachable by links, and ``kept``, whether that is its own.  Vectors that
    are null, zero, or hold nulls or non-finite numbers link with nothing;
    shorter vectors count as filled up with zeros.  Equal rows are linked to
    each other, null ids are kept, other columns are ignored.
    """
    rows = checkpointed(vectors.select("vec_id", "embedding").mapInPandas(
        _unit_vectors, "vec_id long, node binary, direction array<double>"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("direction").alias("direction"), F.count(F.lit(1)).alias("copies"))
    count, dimensions = nodes.agg(F.count(F.lit(1)), F.max(F.size("direction"))).first()
    links = _links(nodes, count, dimensions, threshold) if count else None
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = links.groupBy("a").agg(F.sum("links").alias("links")).join(
        components(links).withColumnRenamed("id", "a"), "a", "left")
    found = (rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left")
             .join(linked.withColumnRenamed("a", "node"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = found.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("lowest"))
    return found.join(lowest, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(nodes: DataFrame, count: int, dimensions: int, threshold: float) -> DataFrame:
    sample = np.zeros((min(count, SAMPLE), dimensions))
    for k, (x,) in enumerate(nodes.orderBy(F.xxhash64("node")).select("direction").limit(SAMPLE).collect()):
        sample[k, :len(x)] = x
    bits, tables = tables_for(count, threshold)
    directions = learn_rotations(sample, bits * tables)

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = 1 << np.arange(bits)
        for batch in batches:
            x = np.zeros((len(batch), dimensions))
            for k, own in enumerate(batch["direction"]):
                x[k, :len(own)] = own
            signs = (x @ directions >= 0).reshape(len(batch), tables, bits)
            values = signs @ powers
            low, high = sketches(values, bits).T
            yield batch.assign(values=list(values), low=low, high=high)

    coded = checkpointed(nodes.mapInPandas(
        slices, "node binary, direction array<double>, copies long, values array<long>, low long, high long")
        .withColumn("place", F.monotonically_increasing_id()))
    met = coded.select("place", "low", "high", F.posexplode("values").alias("which", "value"))
    large = checkpointed(met.groupBy("which", "value").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > CELL))
    blocks = F.coalesce(F.ceil(F.col("size") / CELL), F.lit(1)).cast("int")
    repeated = large.agg(F.sum(F.col("size") * (blocks - 1))).first()[0] or 0  # each row comes once for each block of its bucket
    cells = (met.join(sent_whole_if_small(large), ["which", "value"], "left")
             .withColumn("part", F.pmod(F.xxhash64("place"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("place", "low", "high", "which", "part", (F.col("part") != F.col("other")).alias("across"), F.xxhash64(
                 "which", "value", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))
    most = most_different(min(tables, 63 // bits * 2) * bits, threshold)
    near = checkpointed(_in_lots(cells, count * tables + repeated).applyInPandas(
        lambda lot: near_codes(lot, bits, most), "place long, which int, part int, across boolean, cell long"))
    return checkpointed(_in_lots(near.join(coded.drop("low", "high"), "place"), near.count()).applyInPandas(
        lambda lot: compare_lot(lot, threshold), "a binary, b binary, links long"))


def _in_lots(cells: DataFrame, rows: int) -> GroupedData:
    """Whole cells in groups of about ``LOT`` of the ``rows``."""
    return cells.withColumn("lot", F.pmod("cell", F.lit(1 + rows // LOT))).groupBy("lot")


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link counts and components of all embeddings at a cosine of 0.95."""
    return linked_vectors(table(spark, sf_dir, "embeddings", "vec_id", "embedding"))
