"""Quality classifier: a regularised quadratic discriminant on text statistics.

Each class is a normal density over transformed statistics of a document.
Its covariance is shrunk towards the common variances, and its Cholesky
factor is kept, so a score costs one small triangular product.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, id_remainder, table

STATISTICS = ("words", "word_length", "distinct_words", "distinct_lines", "line_length",
              "capitals", "digits", "sentence_marks", "symbols", "distinct_bytes")
_BYTES = np.arange(256)
_GROUPS = np.stack([np.isin(_BYTES, np.frombuffer(chars, np.uint8)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'", b"!#$%&*+/<=>@[\\]^_`{|}~\"()")], axis=1).astype(float)


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text on scales where they are roughly normal:
    logarithms of sizes, log-odds of shares.  A null text is empty."""
    text = text or ""
    words, lines = text.split(), text.splitlines()
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    n_words, n_lines, n = len(words) + 1, len(lines) + 1, len(data) + 1
    shares = (counts @ _GROUPS + 0.002 * n) / (1.004 * n)
    return [np.log(n_words), np.log(n / n_words), np.log(len(set(words)) + 1) - 0.8 * np.log(n_words),
            np.log((len(set(lines)) + 1) / n_lines), np.log(n / n_lines), *np.log(shares / (1 - shares)),
            np.log(np.count_nonzero(counts) + 1)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``statistics`` of each document."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "statistics": [text_statistics(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): mean, inverse Cholesky factor and constant of the
    log-density; and the log-odds of label 1 before any text is seen."""
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    prior: float = 0.0

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability-like scores of label 1.  The log-density difference is
        divided by the number of statistics, which are far from independent."""
        if not len(self.means):
            return np.full(len(statistics), 0.5)
        logs = [c - 0.5 * np.square((statistics - m) @ f.T).sum(1)
                for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / statistics.shape[1] - self.prior, -500, 500)))


def fit_quality(examples: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit the discriminant to ``statistics`` and ``quality`` (0 or 1).

    Tasks send sums of products, so the driver gets a few hundred numbers
    however many examples there are.  Without examples of both classes, the
    model scores everything 0.5.
    """
    d = len(STATISTICS)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            rows = np.column_stack([np.ones(len(batch)), np.array(batch["statistics"].tolist()).reshape(-1, d)])
            for label in (0, 1):
                own = rows[batch["quality"].to_numpy() == label]
                total[label] += own.T @ own
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    total = np.zeros((2, d + 1, d + 1))
    for cell, value in (examples.where(F.col("quality").isin(0, 1)).select("statistics", "quality")
                        .mapInPandas(sums, "cell int, value double").groupBy("cell").sum("value").collect()):
        total.flat[cell] = value
    n = total[:, 0, 0]
    if n.min() < 2:
        return QualityModel(np.zeros((0, d)), np.zeros((0, d, d)), np.zeros(0))
    means = total[:, 0, 1:] / n[:, None]
    spread = total[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    common = np.diag(np.tensordot(n / n.sum(), spread, 1).diagonal() + 1e-3)
    cholesky = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)
    constants = -np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(1)
    return QualityModel(means, np.linalg.inv(cholesky), constants, float(np.log(n[1] / n[0])))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document, learning from labelled ones that are not held out.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``.  Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.5) for each row, repeated rows and null ids
    included; empty and null texts are scored like others.  Ids whose labels
    disagree or are null teach nothing; other columns are ignored.
    """
    documents = checkpointed(with_statistics(documents))
    model = fit_quality(documents.join(_agreed(labels.where(~held_out)), "doc_id"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.scores(np.array(batch["statistics"].tolist()).reshape(-1, len(STATISTICS)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"],
                                "score": scores, "predicted": (scores >= 0.5).astype(int)})

    return (documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int"))


def good_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The documents, all columns, that score 0.5 or more; see ``score_quality``."""
    known = _agreed(labels.where(~held_out))
    model = fit_quality(with_statistics(documents).join(known, "doc_id"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = [text_statistics(t) for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(model.scores(np.array(statistics).reshape(-1, len(STATISTICS))) >= 0.5))

    return documents.mapInArrow(choose, documents.schema)


def _agreed(labels: DataFrame) -> DataFrame:
    return (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
            .where(F.col("quality") == F.col("most")).drop("most"))


def held_out_third() -> Column:
    return id_remainder("doc_id", 3) == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out of training."""
    return score_quality(table(spark, sf_dir, "documents", "doc_id", "text"),
                         table(spark, sf_dir, "labels", "doc_id", "quality"), held_out_third())
