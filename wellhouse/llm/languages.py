"""Language identification for documents that may mix languages.

Each word has a likelihood under each language, from how often its letter
triples occur in that language's training text.  Expectation-maximisation
estimates which shares of a document's words each language wrote.  Languages
join a document's set one by one, as long as the likelihood gains more than
the penalty for one more.
"""
from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import id_remainder, table
from wellhouse.llm.numbers import Numbers, grown
from wellhouse.llm.shingles import mix

CELLS = 1 << 16  # letter triples are counted by hash
SMOOTHING = 0.5
UNLIKELY = 10.0  # a word speaks against a language by at most this many natural logs
PENALTY = 3.0  # for one more language, times the log of the document's words
STEPS = 12  # of expectation-maximisation
WORDS_AT_ONCE = 500_000
KEPT_WORDS = 400_000
UNDETERMINED = "und"
_NO_LETTERS = regex.compile(r"\P{L}+")


def letter_triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the triples around every letter of the words, and whose they are.
    Case doesn't count; everything that is no letter is a gap."""
    plain = [f" {_NO_LETTERS.sub(' ', word.lower())} " for word in words]
    letters = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(plain)), [len(p) for p in plain])
    middle = np.flatnonzero(letters != 32)  # never at an edge
    triple = letters[middle - 1] << np.uint64(42) | letters[middle] << np.uint64(21) | letters[middle + 1]
    return (mix(triple) % np.uint64(CELLS)).astype(np.int64), owner[middle]


@dataclass(frozen=True)
class LanguageModel:
    """Natural logs of the cells' frequencies: a column for each language."""
    languages: list[str]
    logs: np.ndarray

    def word_logs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word, its log-likelihood by language against the best one,
        and whether it has letters."""
        cells, owner = letter_triples(words)
        total = np.column_stack([np.bincount(owner, column[cells], len(words)) for column in self.logs.T])
        total -= total.max(1, keepdims=True)
        return np.maximum(total, -UNLIKELY), np.bincount(owner, minlength=len(words)) > 0


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count letter triples of all ``docs`` (``text``, ``lang``) by language.
    The driver gets at most ``CELLS`` numbers for each language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter[str]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, counts in words.items():
                cells, owner = letter_triples(list(counts))
                n = np.bincount(cells, np.fromiter(counts.values(), float, len(counts))[owner], CELLS)
                used = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "cell": used, "n": n[used].astype(np.int64)})
            words.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words.setdefault(lang, Counter()).update(text.split())
                if sum(map(len, words.values())) > KEPT_WORDS:
                    yield from rows()
        yield from rows()

    counted = (docs.select("text", "lang").where("text is not null and lang is not null")
               .mapInPandas(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
               .toPandas())
    languages, column = np.unique(counted["lang"].to_numpy(str), return_inverse=True)
    table_ = np.zeros((CELLS, len(languages)))
    table_[counted["cell"], column] = counted["n"]
    table_ += SMOOTHING
    return LanguageModel(languages.tolist(), np.log(table_ / table_.sum(0)))


def mixture(likelihood: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of documents by expectation-maximisation, and the
    log-likelihoods reached.  Documents are runs of rows of ``likelihood``;
    only ``allowed`` languages get a share."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        parts = likelihood * shares[owner]
        parts /= parts.sum(1, keepdims=True)
        shares = np.add.reduceat(parts, starts) / sizes[:, None]
    return shares, np.add.reduceat(np.log((likelihood * shares[owner]).sum(1)), starts)


def language_shares(logs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares of the languages of each document's best set; others get 0.

    ``logs`` holds the words' log-likelihoods, document by document, none
    of them empty.  The first language is the one that explains the whole
    document best; others follow in the order of their shares in a mixture of
    all languages.
    """
    starts = np.cumsum(sizes) - sizes
    likelihood, rows = np.exp(logs), np.arange(len(sizes))
    alone = np.add.reduceat(logs, starts)
    best = alone.argmax(1)
    chosen = np.zeros_like(alone)
    chosen[rows, best] = 1.0
    reached, shares = alone[rows, best], chosen.copy()
    if logs.shape[1] == 1:
        return shares
    order, _ = mixture(likelihood, starts, sizes, np.ones_like(alone))
    order[rows, best] = np.inf
    order = np.argsort(-order, axis=1, kind="stable")
    active = rows
    for k in range(1, logs.shape[1]):
        chosen[active, order[active, k]] = 1.0
        own = np.repeat(np.isin(rows, active), sizes)
        size = sizes[active]
        found, now = mixture(likelihood[own], np.cumsum(size) - size, size, chosen[active])
        better = now - PENALTY * np.log(size + 1) > reached[active]
        active, found, now = active[better], found[better], now[better]
        if not len(active):
            break
        shares[active], reached[active] = found, now
    return shares


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The languages of every document, learnt from those not held out.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without text or lang
    teach nothing.  Returns for each row ``doc_id``, ``held_out``,
    ``lang_pred``, the language with the largest share of the words, ``score``,
    that share, and ``languages`` and ``shares``, all languages found, largest
    first.  Texts that are null, empty or without letters, and all texts if
    there is nothing to learn from, are ``und`` with a score of 0.  Ties go to
    the language that sorts first.  Null ids are kept, repeated rows are judged
    each, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = learn_languages(docs.where("not held_out"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, logs, lettered = Numbers(), np.zeros((0, len(model.languages))), np.zeros(0, bool)
        for batch in batches:
            predicted = [(UNDETERMINED, 0.0, [], [])] * len(batch)
            waiting: list[tuple[int, np.ndarray]] = []
            words = 0
            for row, text in enumerate(batch["text"] if model.languages else []):
                waiting.append((row, numbers.of((text or "").split())))
                words += len(waiting[-1][1])
                if words < WORDS_AT_ONCE and row + 1 < len(batch):
                    continue
                more, letters = model.word_logs(numbers.fresh())
                logs, lettered = grown(logs, more), grown(lettered, letters)
                found = [(k, own[lettered[own]]) for k, own in waiting]
                found = [(k, own) for k, own in found if len(own)]
                if found:
                    sizes = np.array([len(own) for _, own in found])
                    shares = language_shares(logs[np.concatenate([own for _, own in found])], sizes)
                    for (k, _), share in zip(found, shares):
                        order = np.argsort(-share, kind="stable")[:np.count_nonzero(share)].tolist()
                        names = [model.languages[j] for j in order]
                        predicted[k] = names[0], min(1.0, share[order[0]]), names, share[order]
                waiting, words = [], 0
                if len(numbers) > KEPT_WORDS:
                    numbers, logs, lettered = Numbers(), logs[:0], lettered[:0]
            out = pd.DataFrame(predicted, columns=["lang_pred", "score", "languages", "shares"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
            out.insert(1, "held_out", batch["held_out"].values)
            yield out

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        judge, "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>, shares array<double>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents; a fifth of the ids is held out of training."""
    return identify_languages(table(spark, sf_dir, "documents", "doc_id", "text", "lang"), id_remainder("doc_id", 5) == 0)
