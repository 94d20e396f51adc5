"""Packing documents into training sequences by fitted length patterns.

How documents share sequences depends only on how many there are of each
length.  So the plan is made on the histogram of lengths, whose size is
bounded by the capacity: patterns of a few lengths that fill a sequence get
repeat counts by non-negative least squares, the counts are rounded down,
and best fit packs what is left.  The documents of one length then take the
places for that length in the order of their numbers.
"""
from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellhouse.llm.common import checkpointed, table
from wellhouse.llm.tokens import byte_bpe_path, word_ids

END = b"\0\0\0\0"  # id 0 ends a document
Group = tuple[tuple[int, ...], int]  # the lengths in a sequence, and how many sequences are like it


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token ids of each document, cut where it is longer than a sequence.

    A long document's first piece takes the remainder, the others are full.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = ids_of.whole(text or "") + END
                total = len(ids) // 4
                end, start, piece = total % capacity or capacity, 0, 0
                while start < total:
                    rows.append((None if doc is pd.NA else int(doc), piece, start, end - start,
                                 zlib.crc32(ids[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def full_patterns(lengths: np.ndarray, capacity: int, partners: int = 6) -> np.ndarray:
    """Patterns of two or three of the lengths that fill a sequence exactly;
    rows are padded with zeros.  Each length leads ``partners`` triples."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    pairs = [(a, capacity - a, 0) for a in lengths if 2 * a >= capacity > a and present[capacity - a]]
    triples = set()
    for a in lengths[lengths < capacity - 1]:
        rest = capacity - a
        seconds = lengths[(lengths < rest)]
        seconds = seconds[present[rest - seconds]]
        if len(seconds):
            for b in seconds[np.linspace(0, len(seconds) - 1, partners).astype(int)]:
                triples.add(tuple(sorted((int(a), int(b), int(rest - b)), reverse=True)))
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of the patterns whose lengths come
    closest to the histogram, by multiplicative updates, which keep zeros and signs."""
    used = patterns > 0
    wanted = (counts[patterns] * used).sum(1).astype(float)
    repeats = np.full(len(patterns), counts.sum() / max(1, len(patterns)) / 3, float)
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        repeats *= wanted / np.maximum((made[patterns] * used).sum(1), 1e-9)
    return repeats


def best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Best-fit decreasing on a histogram: equal sequences stay one group."""
    rooms: dict[int, list[Group]] = {}
    done: list[Group] = []

    def put(lengths: tuple[int, ...], repeats: int, room: int) -> None:
        if repeats:
            (rooms.setdefault(room, []) if room else done).append((lengths, repeats))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = min((r for r in rooms if r >= length), default=None)
            if fitting is None:
                many = min(capacity // length, left)
                put((length,) * many, left // many, capacity - length * many)
                left %= many
                continue
            lengths, repeats = rooms[fitting].pop()
            if not rooms[fitting]:
                del rooms[fitting]
            many = min(fitting // length, -(-left // repeats))
            taken = min(repeats, left // many)
            put(lengths + (length,) * many, taken, fitting - length * many)
            put(lengths, repeats - taken, fitting)
            left -= taken * many
    return done + [group for groups in rooms.values() for group in groups]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Group]:
    """Groups of equal sequences that hold exactly ``counts[l]`` pieces of each length l."""
    left = counts.copy()
    groups: list[Group] = []
    patterns = full_patterns(np.flatnonzero(left[:capacity]), capacity)
    if len(patterns):
        repeats = fit_repeats(patterns, np.where(np.arange(len(left)) < capacity, left, 0))
        for k in np.argsort(-repeats, kind="stable"):
            lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = int(min(np.floor(repeats[k]), (left[lengths] // each).min()))
            if times > 0:
                left[lengths] -= each * times
                groups.append((tuple(patterns[k][patterns[k] > 0].tolist()), times))
    return groups + best_fit(left, capacity)


def places(groups: list[Group], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length in order, runs of places: the first number that a run
    serves (as ``length << 44 | number``), and its sequence and offset."""
    runs, sequence = [], 0
    for lengths, repeats in groups:
        offset = 0
        for length in lengths:
            runs.append((length, repeats, sequence, offset))
            offset += length
        sequence += repeats
    table_ = np.array(runs, np.int64).reshape(-1, 4)
    table_ = table_[np.argsort(table_[:, 0], kind="stable")]
    before = np.cumsum(table_[:, 1]) - table_[:, 1]
    first = np.searchsorted(table_[:, 0], table_[:, 0])
    keys = (table_[:, 0] << 44) + before - before[first] if len(table_) else before
    return keys, table_[:, 2:]


def number_within_length(pieces: DataFrame, rows_a_share: int = 100_000) -> DataFrame:
    """Number the pieces of each length from 0.

    One length may hold any share of the rows, so each length is dealt into
    shares that are numbered apart, after the rows of the shares before them.
    """
    shares = 32 + pieces.count() // rows_a_share
    dealt = pieces.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    return (dealt.withColumn("number", F.row_number().over(inside) - 1).join(sizes, ["length", "share"])
            .withColumn("number", F.col("number") + F.col("before")).drop("share", "before"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns a row for each piece of a document (``doc_id``, ``text``):
    ``piece`` from 0, ``start`` and ``length`` in the document's ids (its end
    id included), ``ids_crc32`` of its ids, and its place, ``sequence_id`` and
    ``offset``.  A null text is empty, null ids are kept, repeated rows are
    packed each, other columns are ignored; no documents give no rows.
    """
    pieces = checkpointed(cut_pieces(docs, tokenizer, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, rows in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = rows
    keys, to = places(plan_sequences(counts, capacity), capacity)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = (batch["length"].to_numpy() << 44) + batch["number"].to_numpy()
            run = np.searchsorted(keys, wanted, "right") - 1
            batch["sequence_id"] = to[run, 0] + wanted - keys[run]
            batch["offset"] = to[run, 1]
            yield batch.drop(columns="number").astype({"doc_id": "Int64"})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return number_within_length(pieces).select(*columns, "number").mapInPandas(
        place, pieces.select(columns).schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, sf_dir, "documents", "doc_id", "text"), byte_bpe_path())
