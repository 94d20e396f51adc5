"""Byte-level BPE at corpus speed, and exact token counts of every prefix.

A byte-level tokenizer never merges across the place where white space
follows other text.  So a text is cut there into chunks, and the ids of the
text are the ids of its chunks in a row.  Most chunks repeat, so each task
encodes a chunk once and keeps the result.

Within a chunk, counts at every prefix come from dynamic programming: the
encoding of a prefix ends in exactly one token that is compatible with the
encoding of what stands before it, so each prefix takes its count from a
shorter one.
"""
from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wellhouse.llm.common import table
from wellhouse.llm.numbers import Kept

# White space as the tokenizer sees it: Python's, without the four separators.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
SPACE = re.compile(r"[^\S\x1c-\x1f]*")
# How byte-level files split a text before merging, and characters for which
# versions of Unicode may disagree about it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT = regex.compile(PIECES)
LESS_COMMON = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\u024f]")
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
# White space before a space makes one run with it.
BEFORE_SPACE = [s + " " for s in " \n\t\r\x0b\x0c"]
RARE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Words(Kept):
    """Results for words that follow a space, from those of chunks."""

    def __init__(self, chunks: Callable[[str], bytes]):
        super().__init__(lambda word: chunks(" " + word))
        self.chunks = chunks

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:  # rarely the same again
            first, *others = CHUNKS.findall(" " + word)
            known = self.chunks(first) if "\n" in first else self[first[1:]]
            return known + b"".join(map(self.chunks, others))
        return super().__missing__(word)

    def whole(self, text: str) -> bytes:
        """The results of a text's chunks in a row."""
        if any(s in text for s in BEFORE_SPACE) or not text.isascii() and any(s in text for s in RARE_SPACES):
            return b"".join(map(self.chunks, CHUNKS.findall(text)))
        first, *others = text.split(" ")
        return b"".join(map(self.chunks, CHUNKS.findall(first))) + b"".join(map(self.__getitem__, others))


class ByteBpe:
    """A byte-level BPE file: the library's tokenizer, and its merges as tables.

    Short Latin chunks go through ``tiktoken``, which gives the same ids from
    the same merges several times faster; all others through the library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters, added = bytes_of_symbols(), self.tokenizer.get_added_tokens_decoder()
        vocabulary = {s: i for s, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if i not in added}
        spelled = {s: bytes(map(letters.__getitem__, s)) for s in vocabulary}
        self.id_of = {spelled[s]: i for s, i in vocabulary.items()}
        self.special = re.compile("|".join(re.escape(t.content) for t in added.values()) or "(?!)")
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=self.id_of, special_tokens={})

    def plain(self, chunk: str) -> bool:
        return not LESS_COMMON.search(chunk) and not self.special.search(chunk)

    def ids(self, chunk: str) -> bytes:
        """Little-endian 32-bit ids of a chunk."""
        ids = (self.fast.encode_ordinary(chunk) if self.plain(chunk)
               else self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return array("I", ids).tobytes()

    def pieces(self, chunk: str) -> list[str]:
        if self.plain(chunk):
            return SPLIT.findall(chunk)
        return [chunk[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]

    @cached_property
    def merged(self) -> dict[tuple[int, int], int]:
        """The token that each pair of tokens merges to."""
        letters, found = bytes_of_symbols(), {}
        spelled = lambda symbols: bytes(map(letters.__getitem__, symbols))
        for pair in json.loads(self.tokenizer.to_str())["model"]["merges"]:
            left, right = map(spelled, pair.split(" ") if isinstance(pair, str) else pair)
            found[self.id_of[left], self.id_of[right]] = self.id_of[left + right]
        return found

    @cached_property
    def parts(self) -> dict[int, tuple[int, int]]:
        return {whole: pair for pair, whole in self.merged.items()}

    @cached_property
    def tokens(self) -> ahocorasick.Automaton:
        """Finds every token (id and length) in bytes written as Latin-1 text."""
        found = ahocorasick.Automaton()
        for spelled, token in self.id_of.items():
            found.add_word(spelled.decode("latin-1"), (token, len(spelled)))
        found.make_automaton()
        return found


def bytes_of_symbols() -> dict[str, int]:
    """The printable symbol by which byte-level files write each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def word_ids(path: str) -> Words:
    """``whole(text)`` gives a text's ids as little-endian 32-bit numbers."""
    return Words(byte_bpe(path).ids)


class PrefixCounter:
    """Token count of every prefix of a chunk, as steps from prefix to prefix.

    A step fits one signed byte: one more character adds at most four tokens,
    and removes at most as many as the longest token has bytes.
    """

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known = Kept(self._piece, 300_000)

    def compatible(self, before: int, token: int) -> bool:
        """Whether two tokens that meet stay as they are.

        Merges run in the order of their ids.  The two tokens change if, at
        some stage of their own making, the parts that touch would merge
        before the next merge inside either of them.
        """
        key = (before, token)
        if key not in self.pairs:
            if len(self.pairs) >= 500_000:
                self.pairs.clear()
            self.pairs[key] = self._stay_apart(before, token)
        return self.pairs[key]

    def _stay_apart(self, left: int, right: int) -> bool:
        merged, parts = self.bpe.merged, self.bpe.parts
        until_left = until_right = float("inf")  # ids of the merges that use up each side
        while True:
            whole = merged.get((left, right))
            # A tie goes to the pair further left.
            if whole is not None and whole < until_left and whole <= until_right:
                return False
            if left in parts and (left >= right or right not in parts):
                until_left, left = left, parts[left][1]
            elif right in parts:
                until_right, right = right, parts[right][0]
            else:
                return True

    def _piece(self, text: str) -> bytes:
        """Steps of one piece."""
        data = text if text.isascii() else text.encode("utf-8", "surrogatepass").decode("latin-1")
        pairs = self.pairs
        last, count = [-1], [0]
        done = -1
        for end, (token, length) in self.bpe.tokens.iter(data):  # by end, longest first
            if end == done:
                continue
            start = end + 1 - length
            before = last[start]
            if not start or pairs.get((before, token)) or self.compatible(before, token):
                last.append(token)
                count.append(count[start] + 1)
                done = end
        if len(data) > len(text):
            ends = accumulate((len(c.encode("utf-8", "surrogatepass")) for c in text), initial=0)
            count = [count[e] for e in ends]
        if text in CONTRACTIONS and len(text) == 3:  # cut short, it is two pieces
            count[1:3] = 1, 2
        return array("b", map(sub, count[1:], count)).tobytes()

    def steps(self, chunk: str) -> bytes:
        """Steps of a chunk, a signed byte for each character."""
        if self.bpe.special.search(chunk):
            counts = [len(self.bpe.tokenizer.encode(chunk[:k], add_special_tokens=False).ids)
                      for k in range(len(chunk) + 1)]
            return array("b", map(sub, counts[1:], counts)).tobytes()
        steps = b"".join(map(self.known.__getitem__, self.bpe.pieces(chunk)))
        blank = SPACE.match(chunk).end()
        if 1 < blank < len(chunk):
            # A prefix that ends in white space holds the run as one piece.
            run = self.known[chunk[:blank]]
            steps = run + array("b", [sum(array("b", steps[:blank + 1])) - sum(array("b", run))]).tobytes() + steps[blank + 1:]
        return steps


def word_steps(path: str) -> Words:
    """``whole(text)`` gives the steps of a text's counts as signed bytes."""
    return Words(PrefixCounter(byte_bpe(path)).steps)


def prefix_counts(text: str, path: str) -> np.ndarray:
    """Token count of ``text[:k]`` for k = 1, 2, ... up to the whole text."""
    return np.cumsum(np.frombuffer(word_steps(path).whole(text), np.int8), dtype=np.int64)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int = 512, keep_index: bool = False) -> DataFrame:
    """Exact token counts, answered from the counts at every prefix.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``): ``n_bytes``
    (UTF-8), ``n_tokens``, ``over_limit`` (more than ``budget`` tokens) and
    ``fit_chars``, the length of the longest prefix within the budget.  With
    ``keep_index``, ``prefix_steps`` holds a signed byte for each character:
    their running sum is the count at each prefix.  A null text is empty, null
    ids are kept, repeated rows are counted each, other columns are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps_of = word_steps(tokenizer)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                steps = steps_of.whole(text)
                counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int32)
                n = int(counts[-1]) if len(counts) else 0
                fits = len(counts) if n <= budget else int(np.flatnonzero(counts <= budget)[-1:].sum()) + 1
                rows.append((len(text.encode()), n, n > budget, fits, steps if keep_index else None))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "over_limit", "fit_chars", "prefix_steps"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
            yield out if keep_index else out.drop(columns="prefix_steps")

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    return docs.select("doc_id", "text").mapInPandas(count, schema + ", prefix_steps binary" * keep_index)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and how much of each fits 512 tokens."""
    return count_tokens(table(spark, sf_dir, "documents", "doc_id", "text"), byte_bpe_path())
