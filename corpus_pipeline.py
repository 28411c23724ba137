"""Turn a table of documents into sampled token sequences for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and
returns the documents it keeps; its result is written as Parquet and read again
for the next.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.llm import decontamination, jobs, paragraphs, pieces, set_join, toxicity
from upvote.llm.rows import broadcast_small, persisted, row_key
from upvote.workspace import job_dir

TOXIC_FROM = 0.7


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` less the rows with one of the keys."""
    return (docs.withColumn("_key", row_key("doc_id", "text"))
            .join(broadcast_small(keys.select(F.col("key").alias("_key")).distinct()), "_key", "left_anti").drop("_key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose toxicity is 0.7 or more."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, docs, tables_dir), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    linked = persisted(set_join.link_documents(docs))
    kept = _without(docs, linked.where("key <> component"))
    repeated = persisted(linked.where("key = component").groupBy("key").count().where("count > 1").select("key"))
    if repeated.isEmpty():
        return kept
    again = kept.withColumn("_key", row_key("doc_id", "text")).join(repeated, F.col("_key") == F.col("key"), "left_semi")
    return _without(kept, repeated).unionByName(again.dropDuplicates(["_key", "text"]).drop("_key"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out paragraphs that an earlier document holds, and count the characters left."""
    left = paragraphs.drop_repeated_paragraphs(docs, removed_col="_removed")
    return left.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).drop("_removed")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return _without(docs, persisted(decontamination.find_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))))


def sample_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document left."""
    return pieces.sample_segmentations(docs, jobs.piece_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", sample_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result in the shared folder."""
    folder = f"{job_dir(spark, 'corpus')}/run={uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
