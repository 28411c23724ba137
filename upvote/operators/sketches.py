"""Bounded-memory estimates: distinct counts, quantiles and heavy terms.

All of these are aggregate functions that merge partial results, so the
map side condenses each group before the shuffle and a hot group costs one
small sketch per task rather than all its rows.

* Distinct counts use Apache DataSketches HLL (``hll_sketch_agg``).  It
  keeps exact coupon lists until a few hundred distinct values, so small
  counts come back exact, and its relative error is about 1.04/sqrt(2^lgK)
  beyond that (0.8% at lgK 14).
* Quantiles use ``percentile_approx`` (Greenwald-Khanna); with accuracy A
  the rank error is at most n/A and the answer is always an observed value.
* Heavy terms use ``approx_top_k`` (a frequent-items sketch), which tracks a
  fixed number of terms however many the texts hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_QUANTILE_ACCURACY = 10_000
TRACKED_TERMS = 100_000


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = DEFAULT_LG_K,
                    out: str = "estimate") -> DataFrame:
    """``group, out``: estimated distinct non-null ``value`` per group."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities,
                     names, accuracy: int = DEFAULT_QUANTILE_ACCURACY) -> DataFrame:
    """``group, <names>``: approximate quantiles of ``value`` per group."""
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = df.groupBy(group).agg(q.alias("_q"))
    return agg.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_term_rows(df: DataFrame, key: str, terms: str, min_rows: int,
                     lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``term, est_reviews``: estimated distinct ``key`` per term, for frequent terms.

    Each row contributes its distinct terms once; the per-term sketch merges
    repeats of the same key, so re-delivered rows do not count twice.
    """
    pairs = df.select(F.col(key), F.explode(F.array_distinct(terms)).alias("term"))
    est = approx_distinct(pairs, "term", key, lg_k, "est_reviews")
    return est.filter(F.col("est_reviews") >= min_rows)


def approx_top_terms(df: DataFrame, terms: str, k: int, tracked: int = TRACKED_TERMS) -> DataFrame:
    """``term, est_total``: the ``k`` terms with the largest estimated total occurrences."""
    top = df.select(F.explode(terms).alias("term")).agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("term", "est_total"))
