"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet and read again by the next, so a stage that
is lost can be run again alone.  All but the last return documents.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import table, without
from wellhouse.llm.decontamination import contaminated
from wellhouse.llm.near_duplicates import one_of_each
from wellhouse.llm.packing import pack
from wellhouse.llm.personal_data import redact
from wellhouse.llm.quality import good_documents, held_out_third
from wellhouse.llm.tokens import byte_bpe_path
from wellhouse.sources.tables import warehouse_root


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
ROWS_AT_ONCE = 1000  # texts that Spark sends to a Python worker in one batch


def in_short_batches(stage: Stage) -> Stage:
    """The stage in a session that sends at most ``ROWS_AT_ONCE`` rows at once.
    Texts are long, so Spark's usual batches would fill the workers' memory."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        name = "spark.sql.execution.arrow.maxRecordsPerBatch"
        spark.conf.set(name, min(ROWS_AT_ONCE, int(spark.conf.get(name))))
        return stage(spark, docs, sf_dir)

    return run_stage


@in_short_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, sf_dir, "labels", "doc_id", "quality"), held_out_third())


@in_short_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


@in_short_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without(docs, contaminated(docs, table(spark, sf_dir, "benchmark", "item_id", "text")))


@in_short_batches
def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_short_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack(docs, byte_bpe_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; keeps their tables in the session's shared folder."""
    folder = f"{warehouse_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
