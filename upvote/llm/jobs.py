"""Jobs over a tables folder, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.llm import (collocations, decontamination, hard_negatives, language, language_model, licenses, neighbors, paragraphs, pieces, set_join,
                        sharding, urls)
from upvote.llm import toxicity as tox

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id, so that reruns agree on it."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    scored = tox.score_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, docs, tables_dir), score_col="score")
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> tox.ToxicityModel:
    """Model learned from the labelled documents outside the held-out third."""
    labels = (_table(spark, tables_dir, "labels").where("toxic IS NOT NULL").where(fold("doc_id", 3) != 1)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return tox.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return (language.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the URL rules and the decisions on its aliases."""
    return (urls.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "alias_blocked"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    found = decontamination.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_shingles", "n_found", "containment")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices that stand in the documents."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among the documents, by exact similarity of their shingle sets."""
    return (set_join.link_documents(_table(spark, tables_dir, "documents").where("doc_id IS NOT NULL"))
            .select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents less the paragraphs that stand in an earlier one."""
    return paragraphs.drop_repeated_paragraphs(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbors.nearest_neighbors(vectors, vectors.where("vec_id % 100 = 0"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, for subword regularisation."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.sample_segmentations(docs, piece_model()).drop("text")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").where("doc_id IS NOT NULL")
    scored = language_model.score_texts(docs, fold("doc_id", 10) != 0).withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shuffled_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle, with the size and checksum of the text that went there."""
    text = F.coalesce("text", F.lit(""))
    return (sharding.shuffle_into_shards(_table(spark, tables_dir, "documents").select("doc_id", "text"), shards)
            .select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-scored phrases of each language's documents."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, in whole 256ths; every seventh label counts as the next one."""
    vectors = (_table(spark, tables_dir, "embeddings")
               .withColumn("label", F.expr("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END"))
               .withColumn("embedding", F.expr("transform(embedding, x -> double(floor(256 * double(x))))")))
    mined = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
                        F.col("negative_score").cast("long").alias("negative_score"))
