"""Vocabulary, term counts, IDF weights and LDA topic mixtures.

Term statistics are one pass over the tokens: every row contributes each of
its tokens (for the total) and each of its distinct tokens (for the document
frequency) to a single ``groupBy(term)`` of sums.  Both sums combine on the
map side, so a term that occurs in a third of all rows still sends one
partial row per task, never one row per review.

Only the vocabulary (at most ``vocab_size`` terms) reaches the driver, to
build the ``CountVectorizerModel`` that counts terms; IDF is Spark ML's
distributed estimator, and the LDA is the one in ``upvote.operators.lda``.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, IDF
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.functions.text import remove_stop_words, tokenize
from upvote.operators.lda import BlockLDA, BlockLDAModel

DEFAULT_VOCAB_SIZE = 250
DEFAULT_MIN_DF = 2
DEFAULT_TOPICS = 30
DEFAULT_LDA_ITERATIONS = 10


def topic_terms(text: str = "text") -> F.Column:
    """Raw text tokenized (no cleaning) with English stop words removed."""
    return remove_stop_words(tokenize(text))


def term_statistics(df: DataFrame, terms: str = "terms") -> DataFrame:
    """``term, total, df``: occurrences and number of rows containing each term."""
    contributions = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(terms),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    return (df.select(F.inline(contributions))
              .groupBy("term")
              .agg(F.sum("occ").cast("bigint").alias("total"), F.sum("doc").cast("bigint").alias("df")))


def term_usefulness(df: DataFrame, votes: str = "useful", terms: str = "terms", min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """``term, reviews, avg_useful_with, avg_useful_without`` of every term in at least ``min_df`` rows.

    What the rows without a term add up to is the total less the rows with it,
    so one count per term is enough for a vocabulary of any size.
    """
    total = df.agg(F.struct(F.count("*").alias("n"), F.sum(votes).alias("votes"))).scalar()
    stats = (df.select(F.explode(F.array_distinct(terms)).alias("term"), F.col(votes).alias("_votes"))
               .groupBy("term").agg(F.count("*").alias("reviews"), F.sum("_votes").alias("_votes"))
               .where(F.col("reviews") >= min_df).withColumn("_all", total))
    others = F.col("_all.n") - F.col("reviews")
    return stats.select("term", "reviews", (F.col("_votes") / F.col("reviews")).alias("avg_useful_with"),
                        F.when(others > 0, (F.col("_all.votes") - F.col("_votes")) / others).alias("avg_useful_without"))


def vocabulary_table(df: DataFrame, terms: str = "terms", vocab_size: int = DEFAULT_VOCAB_SIZE,
                     min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """``term, idx, total, df`` of the kept vocabulary.

    Terms in at least ``min_df`` rows, by total descending then term
    ascending (code-point order), first ``vocab_size``.  The global order is
    a per-task top-n plus a merge of at most ``vocab_size`` rows per task.
    """
    stats = term_statistics(df, terms).filter(F.col("df") >= min_df)
    top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    return top.select(
        "term",
        (F.row_number().over(_global_order()) - 1).cast("int").alias("idx"),
        "total", "df",
    )


def _global_order():
    from pyspark.sql import Window

    # Applied to at most vocab_size rows, after the limit.
    return Window.orderBy(F.col("total").desc(), F.col("term").asc())


def vocabulary_list(df: DataFrame, terms: str = "terms", vocab_size: int = DEFAULT_VOCAB_SIZE,
                    min_df: int = DEFAULT_MIN_DF) -> list[str]:
    """The vocabulary in index order (at most ``vocab_size`` strings)."""
    stats = term_statistics(df, terms).filter(F.col("df") >= min_df)
    rows = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size).collect()
    return [r["term"] for r in rows]


def fold_vocabularies(df: DataFrame, num_folds: int, terms: str = "terms", fold: str = "fold", vocab_size: int = DEFAULT_VOCAB_SIZE,
                      min_df: int = DEFAULT_MIN_DF) -> list[tuple[list[str], list[float]]]:
    """For every fold the vocabulary of all other folds' rows, in index order, and its IDF weights.

    Terms are counted once, overall and by fold; what the other folds hold is the
    difference.  At most ``vocab_size`` terms of each fold reach the driver.
    """
    in_fold = [F.col(fold) == i for i in range(num_folds)]
    sizes = df.agg(F.count("*"), *[F.count_if(f) for f in in_fold]).first()
    contributions = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    counts = (df.select(fold, F.inline(contributions)).groupBy("term")
                .agg(*[F.sum(F.when(~f, F.col(c))).alias(f"{c}{i}") for i, f in enumerate(in_fold) for c in ("occ", "doc")])
                .persist(StorageLevel.MEMORY_AND_DISK))
    out = []
    for i in range(num_folds):
        top = (counts.where(F.col(f"doc{i}") >= min_df).orderBy(F.desc(f"occ{i}"), "term").limit(vocab_size)
                     .select("term", F.log((sizes[0] - sizes[i + 1] + 1) / (F.col(f"doc{i}") + 1.0))).collect())
        out.append(([r[0] for r in top], [r[1] for r in top]))
    counts.unpersist()
    return out


class TermVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Estimator of a tie-broken vocabulary; fits a ``CountVectorizerModel``.

    Spark's own ``CountVectorizer`` leaves ties at the size cut unordered;
    this one orders them by term, so the fitted vocabulary is reproducible
    and ``vocabSize`` can still be tuned inside cross-validation.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size",
                      typeConverter=TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "minimum number of rows containing a term",
                  typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="terms", outputCol="term_counts",
                 vocabSize=DEFAULT_VOCAB_SIZE, minDF=DEFAULT_MIN_DF):
        super().__init__()
        self._setDefault(vocabSize=DEFAULT_VOCAB_SIZE, minDF=DEFAULT_MIN_DF)
        self._set(**self._input_kwargs)

    def getVocabSize(self) -> int:
        return self.getOrDefault(self.vocabSize)

    def getMinDF(self) -> int:
        return self.getOrDefault(self.minDF)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab = vocabulary_list(dataset, self.getInputCol(), self.getVocabSize(), self.getMinDF())
        if not vocab:
            raise ValueError("no term occurs in enough training rows to build a vocabulary")
        return CountVectorizerModel.from_vocabulary(
            vocab, inputCol=self.getInputCol(), outputCol=self.getOutputCol())


def vocabulary_frame(spark, vocab: list[str]) -> DataFrame:
    """``idx, term`` of a fitted vocabulary, broadcast-hinted.

    Its size is bounded by the vocabulary-size parameter (a few hundred
    terms), which is what makes the broadcast safe.
    """
    return F.broadcast(spark.createDataFrame(list(enumerate(vocab)), "idx int, term string"))


def term_count_rows(vectorized: DataFrame, vocab: list[str], key_cols, counts: str = "term_counts",
                    value_name: str = "count") -> DataFrame:
    """Long form of a sparse term vector: ``key..., term, <value_name>`` for the terms that a row has.

    Weights of terms, such as ``tfidf``, keep a row for a term whose weight is 0.
    """
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    vector = F.unwrap_udt(counts)
    entries = vectorized.select(*keys, F.inline(F.arrays_zip(vector["indices"].alias("idx"), vector["values"].alias(value_name))))
    return entries.join(vocabulary_frame(vectorized.sparkSession, vocab), "idx").select(*keys, "term", value_name)


def idf_estimator(input_col: str = "term_counts", output_col: str = "tfidf") -> IDF:
    """IDF with ``ln((N + 1) / (df + 1))`` and no normalisation (Spark's default)."""
    return IDF(inputCol=input_col, outputCol=output_col)


def lda_estimator(features_col: str = "tfidf", k: int = DEFAULT_TOPICS,
                  max_iter: int = DEFAULT_LDA_ITERATIONS, seed: int = 1,
                  subsampling_rate: float = 1.0) -> BlockLDA:
    """Online LDA over TF-IDF weights, with an explicit seed."""
    return BlockLDA(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col,
                    topicDistributionCol="topics", subsamplingRate=subsampling_rate)


def top_terms(spark: SparkSession, model: BlockLDAModel, vocab: list[str], per_topic: int = 10) -> DataFrame:
    """``topic, place, term, weight``: the highest-weighted terms of each topic."""
    rows = [(topic, place, vocab[i], float(shares[i])) for topic, shares in enumerate(model.term_shares())
            for place, i in enumerate(np.argsort(-shares, kind="stable")[:per_topic].tolist(), 1)]
    return spark.createDataFrame(rows, "topic int, place int, term string, weight double")
