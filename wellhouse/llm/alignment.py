"""Alignment of two tokenizers' tokens by the bytes they cover.

Tokens of both are intervals of the same bytes.  Sorted by start, they fall
into groups: a new one begins wherever a start reaches the furthest end so
far, so both tokenizers cut there.  Within a group, tokens that overlap are
linked, and links counted over the corpus tell which tokens stand for each
other.

Neither tokenizer merges across a space that follows other text.  So texts are
cut there, and each different piece is encoded and aligned once in a task.
"""
from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wellhouse.llm.common import checkpointed, most_frequent, table
from wellhouse.llm.numbers import Numbers, grown
from wellhouse.llm.tokens import LESS_COMMON, PIECES, byte_bpe_path, bytes_of_symbols

# A space after anything that isn't white space.  Python counts the four
# separators as white space, the byte-level tokenizer doesn't.
CUTS = re.compile(r"(?<=[\S\x1c-\x1f]) ")
LEAD = "."  # the sentence model sees pieces of a text behind this mark
KNOWN_PAIRS = 500_000  # pairs whose counts every task holds
KEPT_PIECES, NEW_PIECES = 200_000, 20_000  # pieces in memory, and those aligned at once
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def piece_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Tokenizers:
    """A byte-level BPE file (A) and a sentence-piece model (B), with the bytes of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True  # their strings are plain text
        letters, added = bytes_of_symbols(), self.a.get_added_tokens_decoder()
        names = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        a_bytes = {i: s.encode() if i in added else bytes(map(letters.__getitem__, s)) for s, i in names}
        # Gives the same ids for common letters, several times faster.
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=PIECES, special_tokens={}, mergeable_ranks={
            spelled: i for i, spelled in a_bytes.items() if i not in added})
        self.b = SentencePieceProcessor(model_file=piece_bpe)
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        b_bytes = [bytes([int(byte[1], 16)]) if (byte := _BYTE.fullmatch(s)) else s.replace("\u2581", " ").encode()
                   for s in names]
        self.spelled = [[a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)], b_bytes]
        self.lengths = [np.array(list(map(len, spelled))) for spelled in self.spelled]
        self.lead = len(self.b.encode(LEAD))

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of pieces behind a space; none where the tokens' bytes aren't the piece's own."""
        a = [self.a.encode(" " + piece, add_special_tokens=False).ids if LESS_COMMON.search(piece)
             else self.fast.encode_ordinary(" " + piece) for piece in pieces]
        b = [ids[self.lead:] for ids in self.b.encode([f"{LEAD} {piece}" for piece in pieces], num_threads=1)]
        whole = [b" " + piece.encode() for piece in pieces]
        for ids, spelled in zip((a, b), self.spelled):
            joined = [b"".join(map(spelled.__getitem__, own)) for own in ids]
            if joined != whole:
                for k in [k for k, own in enumerate(joined) if own != whole[k]]:
                    a[k], b[k] = [], []
        return a, b


@dataclass(frozen=True)
class Alignment:
    """Groups and links of tokens; tokens of A come before those of B."""
    order: np.ndarray  # tokens by start
    group: np.ndarray  # of each token in that order
    link_a: np.ndarray
    link_b: np.ndarray


def align_intervals(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
    """Align two rows of tokens that cover the same bytes, given their lengths."""
    a_end, b_end = np.cumsum(a_lengths), np.cumsum(b_lengths)
    a_start, b_start = a_end - a_lengths, b_end - b_lengths
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((np.arange(len(start)) >= len(a_end), start))
    furthest = np.maximum.accumulate(end[order])
    opens = np.append(True, start[order][1:] >= furthest[:-1])[:len(order)]
    # Of both rows, the overlapping tokens of the other lie side by side.
    first, last = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
    count = last - first
    link_a = np.repeat(np.arange(len(a_end)), count)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(count) - count - first, count)
    return Alignment(order, np.cumsum(opens) - 1, link_a, link_b)


class AlignedPieces:
    """Pieces of text by number, with their groups, links and sizes."""

    def __init__(self, tokenizers: Tokenizers, with_groups: bool):
        self.tokenizers, self.with_groups = tokenizers, with_groups
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, links
        self.pairs = np.zeros(0, np.int64)  # a << 32 | b for each link, piece by piece

    def runs(self, texts: Iterable[str | None]) -> Iterator[list[np.ndarray | None]]:
        """Numbers of each text's pieces, run by run.  A run ends with the text
        that brings enough new pieces; by then they are aligned."""
        run: list[np.ndarray | None] = []
        for text in texts:
            run.append(self.numbers.of(CUTS.split(text)) if text else None)
            if len(self.numbers) - len(self.sizes) >= NEW_PIECES:
                self.align()
                yield run
                run = []
        self.align()
        yield run

    def align(self) -> None:
        """Align all new pieces at once."""
        encoded = self.tokenizers.encode(self.numbers.fresh())
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in encoded)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded)
        found = align_intervals(*(lengths[ids] for lengths, ids in zip(self.tokenizers.lengths, (a, b))))
        piece = np.concatenate([np.repeat(np.arange(len(n)), n) for n in (n_a, n_b)])
        opens = np.diff(found.group, prepend=-1) > 0
        n_groups = np.bincount(piece[found.order][opens], minlength=len(n_a))
        n_links = np.bincount(piece[found.link_a], minlength=len(n_a))
        if self.with_groups:
            self.groups += _spelled(np.concatenate([a, b]), np.arange(len(piece)) >= len(a), found, n_a + n_b)
        self.sizes = grown(self.sizes, np.column_stack([n_a, n_b, n_groups, n_links]))
        self.pairs = grown(self.pairs, a[found.link_a] << 32 | b[found.link_b])


def _spelled(ids: np.ndarray, of_b: np.ndarray, found: Alignment, sizes: np.ndarray) -> list[str]:
    """The groups of each piece, as ``a1,a2|b1;a3|b2,b3``."""
    by_group = found.order[np.lexsort((of_b[found.order], found.group))]  # first A's, then B's tokens
    marks = np.full(len(ids), ",")
    marks[np.diff(of_b[by_group].astype(int), prepend=0) > 0] = "|"
    marks[np.diff(found.group, prepend=0) > 0] = ";"
    parts = [mark + str(i) for mark, i in zip(marks.tolist(), ids[by_group].tolist())]
    ends = np.cumsum(sizes).tolist()
    return ["".join(parts[start:end])[1:] for start, end in zip([0, *ends], ends)]


def count_links(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """How often tokens are linked in all ``docs`` (``text``): ``pair`` (the id
    of A times 2**32, plus that of B), ``n``, and ``best``, whether no other
    pair with this token of B is linked more often."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, times = AlignedPieces(Tokenizers(byte_bpe, piece_bpe), False), np.zeros(0, np.int64)

        def rows() -> pd.DataFrame:
            pair, which = np.unique(pieces.pairs, return_inverse=True)
            n = np.bincount(which, np.repeat(times, pieces.sizes[:, 3]), len(pair))
            return pd.DataFrame({"pair": pair, "n": n.astype(np.int64)})

        for batch in batches:
            for run in pieces.runs(batch["text"]):
                good = [own for own in run if own is not None and pieces.sizes[own, 0].all()]
                times = grown(times, np.zeros(len(pieces.sizes) - len(times)))
                if good:
                    times += np.bincount(np.concatenate(good), minlength=len(times))
                if len(times) > KEPT_PIECES:
                    yield rows()
                    pieces.clear()
                    times = times[:0]
        yield rows()

    counted = docs.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(2 ** 32 - 1))  # one row for each id of A at most
    return counted.withColumn("best", F.col("n") == F.max("n").over(same_b))


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_bpe: str, keep_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE file and a sentence-piece model.

    Returns for each row of ``docs`` (``doc_id``, ``text``), encoded with a
    space before it: the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, the links that no other token of A has more often with the same
    token of B in all ``docs``, ``count_sum``, the corpus-wide counts of its
    links added up, and ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``, with ``keep_groups`` also this text as ``groups``.
    Null and empty texts, and those that the tokens don't spell exactly, have
    no tokens, so zeros and empty strings.  Null ids are kept, repeated rows
    count each, and other columns are ignored.
    """
    links = checkpointed(count_links(docs, byte_bpe, piece_bpe))
    known = most_frequent(links, KNOWN_PAIRS).toPandas().sort_values("pair")
    # One more that equals no pair, so that every search ends inside.
    known_pairs, known_n, known_best = (np.append(known[c], last) for c, last in (("pair", 2 ** 63 - 1), ("n", 0), ("best", False)))
    known_best = known_best.astype(bool)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = AlignedPieces(Tokenizers(byte_bpe, piece_bpe), True)
        sums = np.zeros((0, 3), np.int64)  # for each piece: links that are best, counts, links of other pairs
        others = np.zeros(0, np.int64)
        for batch in batches:
            rows = []
            for run in pieces.runs(batch["text"]):
                new = pieces.sizes[len(sums):, 3]
                pairs = pieces.pairs[len(pieces.pairs) - new.sum():]
                at = np.searchsorted(known_pairs, pairs)
                seen = known_pairs[at] == pairs
                running = np.zeros((len(pairs) + 1, 3), np.int64)
                np.cumsum(np.column_stack([known_best[at] & seen, known_n[at] * seen, ~seen]), axis=0, out=running[1:])
                stops = np.cumsum(new)
                sums = grown(sums, running[stops] - running[stops - new])
                others = np.concatenate([others, pairs[~seen]])
                ends = np.cumsum(sums[:, 2])
                for own in run:
                    if own is None or not pieces.sizes[own, 0].all():
                        rows.append((0, 0, 0, 0, 0, 0, "", "", []))
                        continue
                    text = ";".join(map(pieces.groups.__getitem__, own.tolist()))
                    rare = [others[ends[k] - sums[k, 2]:ends[k]] for k in own[sums[own, 2] > 0].tolist()]
                    rows.append((*pieces.sizes[own].sum(0).tolist(), *sums[own, :2].sum(0).tolist(),
                                 hashlib.sha256(text.encode()).hexdigest(), text if keep_groups else "",
                                 np.concatenate(rare) if rare else []))
                if len(sums) > KEPT_PIECES:
                    pieces.clear()
                    sums, others = sums[:0], others[:0]
            out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              "groups_sha256", "groups", "others"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
            yield out

    aligned = checkpointed(docs.select("doc_id", "text").mapInPandas(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string, groups string, others array<long>")).withColumn("row", F.monotonically_increasing_id())
    # Pairs outside the list are rare, so no key of this join is hot.
    others = (aligned.select("row", F.explode("others").alias("pair")).join(links, "pair").groupBy("row")
              .agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best")))
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return aligned.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"), added("count_sum", "more"),
        "groups_sha256", *["groups"] * keep_groups)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligned tokens of all documents under both tokenizers."""
    return align_tokenizers(table(spark, sf_dir, "documents", "doc_id", "text"), byte_bpe_path(), piece_bpe_path())
