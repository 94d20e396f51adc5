"""Document likelihood under a gated recurrent language model.

Words are counted over the whole training part of the corpus.  Frequent words
are predicted by the network: first a class, then the word within it.  Rarer
words belong to classes by their spelling; the network predicts the class, and
the counts tell the word within it.  So the counts, which grow with the
corpus, stay in a distributed table, and the network is of fixed size.

The network is trained by truncated backpropagation on every training
document: each task trains a copy, and the copies are averaged.  They start
from a network trained on a sample, so that their averages fit together, and
are averaged several times on the way, so that many copies don't drift apart.
The hidden state is carried from window to window, so a score covers the
complete document.
"""
from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, id_remainder, most_frequent, table

GROUPS, GROUP_SIZE = 32, 32  # classes of frequent words, and words in each
FREQUENT = GROUPS * GROUP_SIZE
SPELLINGS = 32  # classes of rarer words
KNOWN = 200_000  # words whose counts every task holds, at most
HIDDEN, WINDOW = 16, 32
ROUNDS = 3  # of averaging; each document is in one of them
STREAMS, STEPS = 256, 100  # texts trained side by side at most, and steps that a small batch still gets
SMOOTHING = 0.1
END = -1  # code of a document's end; words have codes below it
LOG10 = float(np.log(10))


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def code_of(word: bytes) -> int:
    """A negative 63-bit hash whose last five bits are the spelling class:
    how the word ends, and whether it has letters outside ASCII."""
    letters = word.rstrip(b".,;:!?")
    last = letters[-1:]
    kind = 2 if not last.isalnum() and last < b"\x80" else int(len(letters) < len(word))
    spelling = kind * 10 + 5 * (not word.isascii()) + zlib.crc32(letters[-2:]) % 5
    return -((xxhash.xxh3_64_intdigest(word) >> 2 & ~31) + 32 + spelling)


class _Codes(dict):
    """Codes of words, or what stands for them, in bounded memory."""

    def __init__(self, known: dict[int, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> int:
        code = code_of(word)
        value = self.known.get(code, code)
        if len(self) >= 400_000:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def spelling_of(codes: np.ndarray) -> np.ndarray:
    return -codes & 31


def count_words(docs: DataFrame) -> DataFrame:
    """``code`` and ``n`` of every word and of the documents' ends."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            return pd.DataFrame({"code": [code_of(w) if w else END for w in counts], "n": list(counts.values())})

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                counts[b""] += 1
                if len(counts) > 400_000:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent codes, their counts, and the sizes of everything."""
    codes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: np.ndarray  # by spelling class, without the frequent words
    rare_distinct: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame) -> "Vocabulary":
        top = most_frequent(counted, KNOWN).toPandas().sort_values(["n", "code"], ascending=[False, True])
        codes, counts = top["code"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
        order = np.argsort(codes != END, kind="stable")  # the end comes first
        codes, counts = codes[order], counts[order]
        if not len(codes) or codes[0] != END:
            codes, counts = np.append(END, codes), np.append(0, counts)
        tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        sizes = np.zeros((2, SPELLINGS))
        for spelling, n, words in counted.where(f"code != {END}").groupBy((-F.col("code")).bitwiseAND(31)).agg(
                F.sum("n"), F.count(F.lit(1))).collect():
            sizes[:, spelling] = n, words
        np.subtract.at(sizes[0], spelling_of(codes[1:FREQUENT]), counts[1:FREQUENT])
        np.subtract.at(sizes[1], spelling_of(codes[1:FREQUENT]), 1)
        return cls(codes, counts, tokens, distinct, *sizes)

    def known(self) -> dict[int, int]:
        return dict(zip(self.codes.tolist(), range(len(self.codes))))

    def inputs(self, found: np.ndarray) -> np.ndarray:
        """The network's symbols: a frequent word's rank, or its spelling class."""
        rare = np.where(found < 0, found, self.codes[np.maximum(found, 0)])
        return np.where((found >= 0) & (found < FREQUENT), found, FREQUENT + spelling_of(rare)).astype(np.int32)


class GatedModel:
    """A gated recurrent network with a class-factored softmax."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        frequent = np.zeros(FREQUENT)
        top = vocabulary.counts[:FREQUENT]
        frequent[:len(top)] = top + SMOOTHING
        classes = frequent.reshape(GROUPS, GROUP_SIZE).sum(1)
        log = lambda x: np.log(np.maximum(x, 1e-8)).astype(np.float32)
        # Output weights of zero and these biases are the corpus's word frequencies.
        self.p = {
            "input": draw(FREQUENT + SPELLINGS, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
            "class": np.zeros((HIDDEN, GROUPS + SPELLINGS), np.float32),
            "class_bias": log(np.append(classes, vocabulary.rare_tokens + SMOOTHING)),
            "word": np.zeros((GROUPS, HIDDEN, GROUP_SIZE), np.float32),
            "word_bias": log(frequent).reshape(GROUPS, GROUP_SIZE)}
        self.first, self.second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        self.steps = 0

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.p.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, x in self.p.items():
            self.p[name] = flat[at:at + x.size].reshape(x.shape).astype(np.float32)
            at += x.size

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state, and the gates and parts that its gradient needs."""
        before, own = self.p["input"][x], h @ self.p["state"]
        gates = 0.5 * np.tanh(0.5 * (before[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])) + 0.5
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        part = own[:, 2 * HIDDEN:]
        new = np.tanh(before[:, 2 * HIDDEN:] + reset * part)
        return new + keep * (h - new), reset, keep, new, part

    def _by_class(self, y: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Rows of frequent words, class by class."""
        group = np.minimum(y // GROUP_SIZE, GROUPS)
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(GROUPS + 1))
        for g in range(GROUPS):
            if ends[g] < ends[g + 1]:
                yield g, order[ends[g]:ends[g + 1]]

    def log_probabilities(self, h: np.ndarray, y: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural logarithms for symbols ``y`` after states ``h``; with
        ``gradient``, adds up those of the loss and puts the states' in ``h``."""
        rows = np.arange(len(y))
        target = np.where(y < FREQUENT, y // GROUP_SIZE, GROUPS + y - FREQUENT)
        logits = h @ self.p["class"] + self.p["class_bias"]
        logits -= logits.max(1, keepdims=True)
        at = logits[rows, target]
        np.exp(logits, out=logits)
        total = logits.sum(1)
        out = at - np.log(total)
        if gradient is not None:
            logits /= total[:, None]
            logits[rows, target] -= 1
            gradient["class"] += h.T @ logits
            gradient["class_bias"] += logits.sum(0)
            back = logits @ self.p["class"].T
        for g, own in self._by_class(y):
            state, word = h[own], y[own] - g * GROUP_SIZE
            logits = state @ self.p["word"][g] + self.p["word_bias"][g]
            logits -= logits.max(1, keepdims=True)
            at = logits[np.arange(len(own)), word]
            np.exp(logits, out=logits)
            total = logits.sum(1)
            out[own] += at - np.log(total)
            if gradient is not None:
                logits /= total[:, None]
                logits[np.arange(len(own)), word] -= 1
                gradient["word"][g] += state.T @ logits
                gradient["word_bias"][g] += logits.sum(0)
                back[own] += logits @ self.p["word"][g].T
        if gradient is not None:
            h[:] = back
        return out

    def train(self, symbols: np.ndarray, rate: float = 0.01) -> None:
        """Truncated backpropagation over documents that each end in symbol 0.

        The text is cut into streams of equal length; the last one is filled
        up from the start, so no word is left out.
        """
        if not len(symbols):
            return
        streams = min(STREAMS, max(1, len(symbols) // (WINDOW * STEPS)))
        length = -(-len(symbols) // streams)
        y = np.resize(symbols, length * streams)
        x = np.append(0, y[:-1]).reshape(streams, length).T
        y = y.reshape(streams, length).T
        h = np.zeros((streams, HIDDEN), np.float32)
        for start in range(0, length, WINDOW):
            self.steps += 1
            gradient = {k: np.zeros_like(v) for k, v in self.p.items()}
            kept, states = [], []
            for xt in x[start:start + WINDOW]:
                old = h * (xt != 0)[:, None]  # a new document starts from nothing
                h, *gates = self.step(xt, old)
                kept.append((old, *gates))
                states.append(h)
            back = np.concatenate(states)
            self.log_probabilities(back, y[start:start + WINDOW].ravel(), gradient)
            back = back.reshape(-1, streams, HIDDEN)
            olds, resets, keeps, news, parts = map(np.stack, zip(*kept))
            to_new, to_reset = (1 - keeps) * (1 - news * news), parts * resets * (1 - resets)
            to_keep = (olds - news) * keeps * (1 - keeps)
            goes_on = (x[start:start + WINDOW] != 0)[:, :, None]
            own = np.empty((len(kept), streams, 3 * HIDDEN), np.float32)  # gradients of what the state adds to the gates
            new = np.empty_like(olds)
            later, turned = np.zeros_like(h), np.ascontiguousarray(self.p["state"].T)
            for t in range(len(kept) - 1, -1, -1):
                d = back[t] + later
                np.multiply(d, to_new[t], out=new[t])
                np.multiply(new[t], to_reset[t], out=own[t, :, :HIDDEN])
                np.multiply(d, to_keep[t], out=own[t, :, HIDDEN:2 * HIDDEN])
                np.multiply(new[t], resets[t], out=own[t, :, 2 * HIDDEN:])
                later = (d * keeps[t] + own[t] @ turned) * goes_on[t]
            gradient["state"] = olds.reshape(-1, HIDDEN).T @ own.reshape(-1, 3 * HIDDEN)
            own[:, :, 2 * HIDDEN:] = new
            seen = x[start:start + WINDOW].ravel()
            order = np.argsort(seen, kind="stable")
            symbol, begins = np.unique(seen[order], return_index=True)
            gradient["input"][symbol] = np.add.reduceat(own.reshape(len(seen), -1)[order], begins)
            pace = rate * min(1.0, self.steps / 20) / (1 + self.steps / 500)
            for k, g in gradient.items():
                g /= len(seen)
                self.first[k] += 0.1 * (g - self.first[k])
                self.second[k] += 0.01 * (g * g - self.second[k])
                self.p[k] -= pace * (self.first[k] / (1 - 0.9 ** self.steps)) / (
                    np.sqrt(self.second[k] / (1 - 0.99 ** self.steps)) + 1e-6)

    def score(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probabilities of documents given end to end, each ending in 0.

        Documents run side by side, longest first, so those still running are
        always the first rows of the state.
        """
        order = np.argsort(-lengths, kind="stable")
        size = lengths[order]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")  # documents longer than t
        offset = np.concatenate([[0], np.cumsum(running)])
        starts = (np.cumsum(lengths) - lengths)[order]
        row = np.repeat(np.arange(len(size)), size)
        t = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        y = np.empty(len(row), np.int32)
        y[offset[t] + row] = symbols[np.repeat(starts, size) + t]
        del row, t
        total = np.zeros(len(size))
        h, x = np.zeros((len(size), HIDDEN), np.float32), np.zeros(len(size), np.int32)
        states: list[np.ndarray] = []
        begun = 0
        for step, n in enumerate(running.tolist()):
            h = self.step(x[:n], h[:n])[0]
            states.append(h)
            x = y[offset[step]:offset[step + 1]]
            if offset[step + 1] - offset[begun] > 50_000 or step == len(running) - 1:
                found = self.log_probabilities(np.concatenate(states), y[offset[begun]:offset[step + 1]])
                for k in range(begun, step + 1):
                    total[:running[k]] += found[offset[k] - offset[begun]:offset[k + 1] - offset[begun]]
                states, begun = [], step + 1
        out = np.zeros(len(size))
        out[order] = total
        return out


def _encode(texts: Iterator[str | None], codes: _Codes) -> tuple[np.ndarray, np.ndarray]:
    """What stands for each word and end, and the number of tokens of each text."""
    found, lengths = [], []
    for text in texts:
        words = words_of(text)
        own = np.zeros(len(words) + 1, np.int64)  # the end has rank 0
        own[:-1] = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
        found.append(own)
        lengths.append(len(own))
    return np.concatenate(found) if found else np.zeros(0, np.int64), np.array(lengths, np.int64)


def train_model(docs: DataFrame, vocabulary: Vocabulary, model: GatedModel) -> GatedModel:
    """Train copies of the model on the partitions of ``docs`` and average them."""
    weights = model.flat()

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, codes, tokens = GatedModel(vocabulary), _Codes(vocabulary.known()), 0
        own.load(weights)
        for batch in batches:
            found, _ = _encode(batch["text"], codes)
            own.train(vocabulary.inputs(found))
            tokens += len(found)
        if tokens:
            flat = own.flat().astype(np.float64)
            yield pd.DataFrame({"place": np.arange(len(flat)), "value": flat * tokens, "tokens": tokens})

    mean = docs.select("text").mapInPandas(train, "place int, value double, tokens long").groupBy("place").agg(
        (F.sum("value") / F.sum("tokens")).alias("value")).toPandas()
    averaged = GatedModel(vocabulary)
    if len(mean):
        weights = weights.copy()
        weights[mean["place"].to_numpy()] = mean["value"].to_numpy()
    averaged.load(weights)
    return averaged


def score_documents(docs: DataFrame, held_out: Column, start: int = 1000) -> DataFrame:
    """Log-likelihood of whole documents, learnt from those not held out.

    The network trains on all of these, each in one of ``ROUNDS`` rounds, after a
    first pass over about ``start`` of them.  Returns for each row of ``docs``
    (``doc_id``, ``text``): ``held_out``, ``n_tokens`` with the end, ``n_known``,
    those seen in training, ``train_tokens``, ``base_score``, the log10
    probability by smoothed word frequencies, and ``score``, that of the model.
    A null text is empty, null ids train, repeated rows count each, and other
    columns are ignored.  Without training documents both scores are those of
    a vocabulary of one unseen word.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counted = checkpointed(count_words(training))
    vocabulary = Vocabulary.of(counted)
    cut = int(1_000_000 * min(1.0, start / max(1, int(vocabulary.counts[0]))))
    first = training.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < cut).select("text")
    model = train_model(first.repartition(2), vocabulary, GatedModel(vocabulary))
    for turn in range(ROUNDS):
        # Every task gets a part of its documents in each round.
        own = training.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(ROUNDS)) == turn)
        model = train_model(own, vocabulary, model)
    log_count = np.log10(vocabulary.counts + SMOOTHING)
    log_all = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    log_class = np.log10(vocabulary.rare_tokens + SMOOTHING * (vocabulary.rare_distinct + 1))
    seen = vocabulary.counts > 0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes(vocabulary.known())
        for batch in batches:
            found, lengths = _encode(batch["text"], codes)
            symbols = vocabulary.inputs(found)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            per_row = lambda x: np.bincount(owner, x, len(lengths))
            known, rare = found >= 0, symbols >= FREQUENT
            local = np.where(known, log_count[np.maximum(found, 0)], 0.0)
            ends = np.cumsum(lengths)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"], "n_tokens": lengths,
                "n_known": per_row(known & seen[np.maximum(found, 0)]).astype(np.int64),
                "base_score": per_row(local) - lengths * log_all,
                "score": model.score(symbols, lengths) / LOG10
                + per_row(np.where(rare, local - log_class[np.where(rare, symbols - FREQUENT, 0)], 0.0)),
                "others": [own[own < 0] for own in np.split(found, ends[:-1])]})

    scored = checkpointed(docs.mapInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
               "others array<long>")).withColumn("row", F.monotonically_increasing_id())
    others = (scored.select("row", F.explode("others").alias("code")).join(counted, "code", "left").groupBy("row")
              .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"), F.count("n").alias("known")))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("logs", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("logs", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of the ids is held out of training."""
    return score_documents(table(spark, sf_dir, "documents", "doc_id", "text"), id_remainder("doc_id", 10) == 0)
