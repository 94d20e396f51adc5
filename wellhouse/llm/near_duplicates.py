"""Near-duplicate documents by DartMinHash signatures and banded joins.

A signature's coordinates agree for two weighted sets as often as the sets
are similar.  Instead of hashing every element once per coordinate, darts are
thrown at the region below each element's weight; a coordinate keeps its
earliest dart.  Only about ``k log k`` darts fall early enough to matter,
however large the set is.

Documents whose signatures agree in a band are compared by their whole sets
of shingles, so bands only propose and never decide.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, sent_whole_if_small, table, text_key, without
from wellhouse.llm.components import components
from wellhouse.llm.shingles import WordHashes, mix, shingle_set

COORDINATES, BANDS = 64, 16
GROUP = 256  # documents of one bucket that are compared at once, at most,
SHINGLES = 500_000  # and about how many shingles they may have together
ANCHORS = 4  # documents of a large bucket that all its groups share


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper bits of hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int,
                    k: int = COORDINATES) -> np.ndarray:
    """Signatures (``sets`` x ``k`` hashes) of weighted sets given end to end.

    ``owner`` tells each element's set.  Darts of an element arrive as a
    Poisson process seeded by the element alone, one process for each slice
    (0-1, 1-2, 2-4, ...) of its weight, so equal elements throw equal darts
    in all sets.  Empty sets get zeros.
    """
    signature = np.zeros((sets, k), np.uint64)
    total = np.bincount(owner, weights, sets)
    patience = np.log(k) + 2.0  # darts expected for each coordinate before giving up
    todo = total > 0
    while todo.any():
        until = np.where(todo, patience / np.maximum(total, 1e-300), -1.0)
        earliest = np.full(sets * k, np.inf)
        ids = np.zeros(sets * k, np.uint64)
        low, width = 0.0, 1.0
        while True:
            live = np.flatnonzero((weights > low) & todo[owner])
            if not len(live):
                break
            seed = mix(elements[live] + np.uint64(int(low) * 2 + 1))
            whose, weight, time = owner[live], weights[live], np.zeros(len(live))
            while len(seed):
                seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_unit(seed)) / (k * width)
                early = time <= until[whose]
                seed, whose, weight, time = seed[early], whose[early], weight[early], time[early]
                dart = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
                below = low + width * _unit(mix(dart)) <= weight
                cell = (whose * k + (dart % np.uint64(k)).astype(np.int64))[below]
                np.minimum.at(earliest, cell, time[below])
                won = earliest[cell] == time[below]
                ids[cell[won]] = dart[below][won]
            low, width = low + width, max(1.0, low + width)
        full = todo & np.isfinite(earliest.reshape(sets, k)).all(1)
        signature[full] = ids.reshape(sets, k)[full]
        todo &= ~full
        patience *= 2
    return signature


def _slices(texts: pd.Series, size: int = 300_000) -> Iterator[slice]:
    """Runs of rows with about ``size`` characters, or one longer text."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text or "") > size:
            yield slice(start, k)
            start, held = k, 0
        held += len(text or "")
    yield slice(start, len(texts))


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, a digest of the shingle set, its ``length``, and band hashes."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for rows in _slices(batch["text"]):
                own = batch.iloc[rows]
                sets = [shingle_set(t, hashes) for t in own["text"]]
                sizes = np.array([len(s) for s in sets], np.int64)
                elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                signature = dart_signatures(elements, np.ones(len(elements)), np.repeat(np.arange(len(sets)), sizes), len(sets))
                joined = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for column in np.split(signature.reshape(len(sets), BANDS, -1), COORDINATES // BANDS, axis=2):
                    joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + column[:, :, 0])
                yield pd.DataFrame({
                    "doc_id": own["doc_id"].astype("Int64"), "text_key": own["text_key"],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], "length": sizes,
                    "bands": [b if n else None for b, n in zip(joined.view(np.int64), sizes)]})

    return (docs.select("doc_id", "text").withColumn("text_key", text_key("text"))
            .mapInPandas(compute, "doc_id long, text_key long, digest binary, length long, bands array<long>"))


def linked_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the first set of its group of linked ones.  Sets are
    linked if their Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    root = np.full(len(sets), -1)
    for first in range(len(sets)):
        queue = [first] if root[first] < 0 else []
        root[queue] = first
        while queue and (root < 0).any():
            one = queue.pop()
            own = np.zeros(element.max() + 1, bool)
            own[element[ends[one] - sizes[one]:ends[one]]] = True
            common = np.bincount(owner, own[element], len(sets))
            found = np.flatnonzero((root < 0) & (common >= threshold * (sizes + sizes[one] - common) - 1e-9))
            root[found] = first
            queue += found.tolist()
    return root


def _links_in_groups(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links found among the members of each (``bucket``, ``part``)."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        digests = group["digest"].to_numpy()
        root = linked_sets([np.frombuffer(s, np.uint64) for s in group["shingles"]], threshold)
        other = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": digests[other], "b": digests[root[other]]})

    return (members.join(texts, "digest").select("bucket", "part", "digest", "shingles")
            .groupBy("bucket", "part").applyInPandas(compare, "a binary, b binary"))


def _groups() -> Column:
    """Over how many groups documents are dealt, for their number and their length."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / GROUP, F.sum("length") / SHINGLES)).cast("int")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Classes of documents linked by similarity of their five-word shingles.

    Returns for each row of ``docs`` (``doc_id``, ``text``) its ``class_id``,
    the smallest ``doc_id`` of its class, ``class_size`` in rows, and ``kept``,
    true for one row of each class (for equal rows, for all of them), with
    ``text_key``, which tells rows of one id apart.  Texts are linked directly
    at a Jaccard similarity of ``threshold``; case and punctuation don't
    count.  Texts without words, null ones included, are copies of each other.
    Null ids are kept; other columns are ignored.

    Rows with equal shingles are one document until the end.  A bucket of any
    size is compared in groups: all share a few documents, and what is still
    apart afterwards is compared with the whole bucket.
    """
    sketches = checkpointed(sketch(docs))
    distinct = sketches.where("bands is not null").groupBy("digest").agg(
        F.min("bands").alias("bands"), F.min("length").alias("length"))
    banded = checkpointed(distinct.select("digest", "length", F.explode("bands").alias("bucket")))
    # Bands that hold the same documents propose nothing new.
    buckets = (banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), _groups().alias("parts"),
                                            F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("who"))
               .where("size > 1").groupBy("size", "parts", "who").agg(F.min("bucket").alias("bucket")))
    members = checkpointed(banded.join(sent_whole_if_small(buckets.select("bucket", "size", "parts")), "bucket"))
    texts = checkpointed(_shingles_of(docs, sketches, members))

    spread = members.withColumn("order", F.xxhash64("bucket", "digest"))
    own = spread.select("bucket", "digest", F.pmod("order", "parts").cast("int").alias("part"))
    large = checkpointed(spread.where("parts > 1"))
    # About ANCHORS of a large bucket's documents, by their hash, are in all its groups.
    anchors = (large.where(F.pmod(F.xxhash64("order"), F.col("size")) < ANCHORS)
               .select("bucket", "digest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    links = checkpointed(_links_in_groups(own.union(anchors).distinct(), texts, threshold))
    classes = components(links)
    if large.take(1):
        links = links.union(_links_left(large, classes, texts, threshold))
        classes = components(links)

    found = sketches.join(classes.select(F.col("id").alias("digest"), "component"), "digest", "left").select(
        "doc_id", "text_key", F.coalesce("component", "digest").alias("component"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    summary = found.groupBy("component").agg(first, F.count(F.lit(1)).alias("class_size"))
    return found.join(summary, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_key") == F.col("first.text_key"))).alias("kept"), "text_key")


def _shingles_of(docs: DataFrame, sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Shingle sets of one row for each digest among ``members``."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for rows in _slices(batch["text"]):
                own = batch.iloc[rows]
                yield pd.DataFrame({"digest": own["digest"],
                                    "shingles": [shingle_set(t, hashes).tobytes() for t in own["text"]]})

    one = (sketches.join(members.select("digest").distinct(), "digest", "left_semi").groupBy("digest")
           .agg(F.min(F.struct("text_key", "doc_id")).alias("row")).select("digest", "row.*"))
    texts = docs.select("doc_id", "text", text_key("text").alias("text_key"))
    one = sent_whole_if_small(one.withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key"))
    chosen = texts.join(one, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    return (chosen.select("digest", "text").mapInPandas(compute, "digest binary, shingles binary")
            .dropDuplicates(["digest"]))


def _links_left(large: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between a large bucket's main class and its other members.

    The others, usually few, are compared with every group of the bucket.
    """
    named = checkpointed(large.join(classes.select(F.col("id").alias("digest"), "component"), "digest", "left")
                         .withColumn("component", F.coalesce("component", "digest")))
    main = (named.groupBy("bucket", "component").count().groupBy("bucket")
            .agg(F.max(F.struct("count", "component")).alias("top")).select("bucket", "top.component"))
    rest = named.join(main, ["bucket", "component"], "left_anti")
    sizes = rest.groupBy("bucket").agg(_groups().alias("rests"))
    parts = F.col("parts")
    place = F.pmod(F.xxhash64("order", F.lit(1)), parts).cast("int")
    share = F.pmod(F.xxhash64("order", F.lit(2)), F.col("rests")).cast("int")
    all_rows = named.join(sizes, "bucket").select(
        "bucket", "digest", F.explode(F.transform(F.sequence(F.lit(0), F.col("rests") - 1),
                                                  lambda r: r * parts + place)).alias("part"))
    others = rest.join(sizes, "bucket").select(
        "bucket", "digest", F.explode(F.transform(F.sequence(F.lit(0), parts - 1),
                                                  lambda p: share * parts + p)).alias("part"))
    return _links_in_groups(all_rows.union(others).distinct(), texts, threshold)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one row left of each near-duplicate class."""
    classes = checkpointed(near_duplicates(docs))
    equal = (classes.where("kept").groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
             .where("rows > 1").drop("rows"))
    if not equal.take(1):
        return without(docs, classes.where("not kept"))
    # Rows alike in id and text are one document too; only they are shuffled.
    once = without(docs, classes.join(equal, (classes["text_key"] == equal["text_key"]) & classes["doc_id"].eqNullSafe(
        equal["doc_id"]), "left_anti"))
    key = F.struct("doc_id", text_key("text"))
    once = once.select(F.struct("*").alias("row"), key.alias("key")).dropDuplicates(["key"]).select("row.*")
    return without(docs, classes.where("not kept").select("doc_id", "text_key").union(equal)).union(once)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(table(spark, sf_dir, "documents", "doc_id", "text"))
