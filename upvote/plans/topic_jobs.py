"""Topic feature jobs: vocabulary, term counts, IDF, TF-IDF, LDA and its reports."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.operators import sketches
from upvote.operators import topics as tp
from upvote.operators.features import to_array
from upvote.plans import sql as _sql
from upvote.plans.context import ReviewData, is_train
from upvote.plans.session import shared

LDA_SEED = 1


def _term_rows(data: ReviewData) -> DataFrame:
    """Every reviews row with ``terms`` (raw tokens minus stop words) and ``train``."""
    return data.reviews().select("review_id", "text", tp.topic_terms("text").alias("terms"),
                                 is_train().alias("train"))


def vocabulary(spark: SparkSession, root: str, vocab_size: int = tp.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``term, idx, total, df`` of the training vocabulary."""
    rows = _term_rows(ReviewData(spark, root)).filter("train")
    return tp.vocabulary_table(rows, "terms", vocab_size)


def term_usefulness(spark: SparkSession, root: str) -> DataFrame:
    """Mean useful votes of the current reviews with and without each term."""
    rows = ReviewData(spark, root).current_by_text().where("useful IS NOT NULL")
    return tp.term_usefulness(rows.select("useful", tp.topic_terms("text").alias("terms")))


class _FittedTerms:
    """Vocabulary and IDF fitted on training rows, applied to every reviews row."""

    def __init__(self, spark: SparkSession, root: str, vocab_size: int = tp.DEFAULT_VOCAB_SIZE):
        rows = _term_rows(ReviewData(spark, root)).select("review_id", "terms", "train")
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        train = self.rows.filter("train")
        self.counter = tp.TermVocabulary(inputCol="terms", outputCol="term_counts",
                                         vocabSize=vocab_size).fit(train)
        self.vocab = list(self.counter.vocabulary)
        counted = self.counter.transform(self.rows)
        self.idf = tp.idf_estimator().fit(counted.filter("train"))
        self.weighted = self.idf.transform(counted)


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """``review_id, term, count`` for every reviews row and vocabulary term in it."""
    fitted = shared(spark, root, "terms", lambda: _FittedTerms(spark, root))
    out = tp.term_count_rows(fitted.weighted, fitted.vocab, "review_id", "term_counts", "count")
    return out.withColumn("count", F.col("count").cast("bigint"))


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """``term, df, idf`` of each vocabulary term over training rows."""
    fitted = shared(spark, root, "terms", lambda: _FittedTerms(spark, root))
    idf = fitted.idf
    rows = [(t, int(d), float(w)) for t, d, w in
            zip(fitted.vocab, idf.docFreq, idf.idf.toArray().tolist())]
    return spark.createDataFrame(rows, "term string, df bigint, idf double")


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """``review_id, term, weight`` for every term_counts row (weight 0 where idf is 0)."""
    fitted = shared(spark, root, "terms", lambda: _FittedTerms(spark, root))
    return tp.term_count_rows(fitted.weighted, fitted.vocab, "review_id", "tfidf", "weight")


class _FittedTopics:
    """Topics fitted on the training rows' weights; only the weights are kept for the LDA's many passes."""

    def __init__(self, spark: SparkSession, root: str, seed: int = LDA_SEED):
        terms = shared(spark, root, "terms", lambda: _FittedTerms(spark, root))
        self.vocab = terms.vocab
        # Dealt out anew, as a table's files may hold most rows in a few parts; sorted, so that the fit is the same each time.
        order = F.xxhash64("review_id", "terms")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = terms.weighted.select("review_id", "train", "tfidf", order.alias("_order")).repartition(parts, "_order")
        self.rows = self.weighted = dealt.sortWithinPartitions("_order").drop("_order").persist(StorageLevel.MEMORY_AND_DISK)
        self.lda = tp.lda_estimator("tfidf", seed=seed).fit(self.weighted.filter("train"))


def topic_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """``review_id, topics``: the 30-topic mixture of every reviews row."""
    fitted = shared(spark, root, "topics", lambda: _FittedTopics(spark, root))
    return fitted.lda.transform(fitted.weighted).select("review_id", to_array("topics").alias("topics"))


def topic_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """``topic, place, term, weight``: ten leading terms of each fitted topic."""
    fitted = shared(spark, root, "topics", lambda: _FittedTopics(spark, root))
    return tp.top_terms(spark, fitted.lda, fitted.vocab, 10)


def topic_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """``split, reviews, log_likelihood, log_perplexity`` of the topic model per side."""
    fitted = shared(spark, root, "topics", lambda: _FittedTopics(spark, root))
    rows = []
    for side, flag in (("train", True), ("test", False)):
        part = fitted.weighted.filter(F.col("train") == flag)
        n = part.count()
        ll = fitted.lda.logLikelihood(part) if n else None
        # As logPerplexity gives it, which would infer every mixture again for the same likelihood.
        weights = F.aggregate(F.unwrap_udt("tfidf")["values"], F.lit(0.0), lambda total, w: total + w)
        total = part.agg(F.sum(weights)).first()[0]
        lp = float(np.divide(-ll, total)) if n else None
        rows.append((side, n, ll, lp))
    return spark.createDataFrame(
        rows, "split string, reviews bigint, log_likelihood double, log_perplexity double")


def approx_document_frequency(spark: SparkSession, root: str, min_reviews: int = 100) -> DataFrame:
    """``term, est_reviews`` for terms in at least ``min_reviews`` distinct reviews."""
    rows = _term_rows(ReviewData(spark, root))
    return sketches.approx_term_rows(rows, "review_id", "terms", min_reviews)


def approx_vocabulary(spark: SparkSession, root: str, size: int = tp.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``term, est_total``: the leading training terms by estimated total occurrences."""
    rows = _term_rows(ReviewData(spark, root)).filter("train")
    return sketches.approx_top_terms(rows, "terms", size)


# SQL statements (DuckDB) of what the exact term jobs return, for tests.
TERM_USEFULNESS_SQL = f"""
WITH kept AS (SELECT useful, list_distinct({_sql.TERMS}) AS terms FROM {_sql.CURRENT_BY_TEXT} WHERE useful IS NOT NULL),
t AS (SELECT unnest(terms) AS term, useful FROM kept),
g AS (SELECT count(*) AS n, sum(useful) AS votes FROM kept)
SELECT term, count(*) AS reviews, avg(useful) AS avg_useful_with,
       (any_value(g.votes) - sum(useful)) / nullif(any_value(g.n) - count(*), 0) AS avg_useful_without
FROM t, g GROUP BY term HAVING count(*) >= 2"""
_VOCABULARY = f"""
t AS (SELECT row_number() OVER () AS rid, {_sql.TERMS} AS terms FROM reviews WHERE {_sql.IS_TRAIN}),
occ AS (SELECT rid, unnest(terms) AS term FROM t),
s AS (SELECT term, count(*) AS total, count(DISTINCT rid) AS df FROM occ GROUP BY term
      HAVING count(DISTINCT rid) >= 2),
v AS (SELECT term, (row_number() OVER (ORDER BY total DESC, term ASC) - 1)::INT AS idx, total, df
      FROM s ORDER BY total DESC, term ASC LIMIT 250),
w AS (SELECT term, df, ln(((SELECT count(*) FROM t) + 1.0) / (df + 1.0)) AS idf FROM v)"""
_COUNTS = """
a AS (SELECT row_number() OVER () AS rid, review_id, {terms} AS terms FROM reviews),
o AS (SELECT rid, review_id, unnest(terms) AS term FROM a),
c AS (SELECT rid, review_id, term, count(*) AS count FROM o
      WHERE term IN (SELECT term FROM v) GROUP BY rid, review_id, term)""".format(terms=_sql.TERMS)
VOCABULARY_SQL = f"WITH {_VOCABULARY} SELECT term, idx, total, df FROM v"
IDF_WEIGHTS_SQL = f"WITH {_VOCABULARY} SELECT term, df, idf FROM w"
TERM_COUNTS_SQL = f"WITH {_VOCABULARY}, {_COUNTS} SELECT review_id, term, count FROM c"
TFIDF_SQL = (f"WITH {_VOCABULARY}, {_COUNTS} SELECT c.review_id, c.term, c.count * w.idf AS weight "
             f"FROM c JOIN w ON w.term = c.term")
