"""Relational steps on review rows: current versions, projection, caps, splits.

Reviews arrive re-delivered (identical copies) and re-exported (same id, more
votes).  ``latest_versions`` keeps one current row per key with a single
partially-aggregated ``groupBy``: the map side already collapses copies that
meet in a task, so the shuffle carries at most one row per key and task, and
the output is hash-partitioned by the key, which the later per-review steps
reuse without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.functions.hashing import (
    DEFAULT_SPLIT_SEED,
    DEFAULT_TRAIN_PERCENT,
    split_bucket,
)
from upvote.sources.tables import REVIEW_COLUMNS, REVIEW_VERSION_ORDER


def latest_versions(df: DataFrame, key: str = "review_id",
                    order: Sequence[str] = REVIEW_VERSION_ORDER) -> DataFrame:
    """One row per non-null ``key``: the row greatest in ``order`` (nulls lowest).

    The remaining columns follow as tie-breakers, so the choice is
    deterministic even among rows equal in ``order``; exact copies collapse.
    Columns keep their names and order.
    """
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    # Rows without a key have no version to compete with and are dropped.  Doing
    # it here, below the shuffle, also keeps every consumer of this step on an
    # identical plan, so Spark computes the shuffle once and reuses it.
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in cols])


FINGERPRINT = "fingerprint"
SCORED_VERSION_ORDER = (*REVIEW_VERSION_ORDER, FINGERPRINT)


def with_fingerprint(reviews: DataFrame) -> DataFrame:
    """Reviews with a hash of all their columns, which tells versions with equal votes apart."""
    return reviews.withColumn(FINGERPRINT, F.xxhash64(*[F.col(c) for c in REVIEW_COLUMNS]))


def fingerprinted_versions(reviews: DataFrame) -> DataFrame:
    """One current version per review_id, where equal votes are decided by the fingerprint.

    Tables that keep a review's scores or features, but not its text, can apply the same rule.
    """
    return latest_versions(with_fingerprint(reviews), order=SCORED_VERSION_ORDER)


def labelled(df: DataFrame, label_source: str = "useful", label: str = "label") -> DataFrame:
    """Add ``label`` as the vote count in double precision and drop unlabelled rows."""
    return (df.withColumn(label, F.col(label_source).cast("double"))
              .filter(F.col(label).isNotNull()))


def modelling_rows(reviews: DataFrame) -> DataFrame:
    """Current version of each review with a non-null label, as modelling uses them."""
    return labelled(latest_versions(reviews))


def project_reviews(df: DataFrame) -> DataFrame:
    """The five columns the models use; ``text`` becomes ``review_text``, ``useful`` ``label``."""
    return df.select(
        "review_id", "business_id", "user_id",
        F.col("text").alias("review_text"),
        F.col("useful").alias("label"),
    )


def limit_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order, so every run picks the same rows.

    Ordering is by ``order`` (default: every column in table order), ascending
    with nulls first; strings compare by bytes.  Spark plans this as a
    per-partition top-n followed by a merge of at most ``n`` rows per task.
    """
    if n is None:
        return df
    if n < 0:
        raise ValueError("row cap must be non-negative")
    keys = list(order) if order else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def with_split(df: DataFrame, key: str = "review_id", seed: int = DEFAULT_SPLIT_SEED,
               train_percent: int = DEFAULT_TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` (0..99) and ``split`` ('train' or 'test') from a seeded key hash."""
    return (df.withColumn("bucket", split_bucket(key, seed))
              .withColumn("split", F.when(F.col("bucket") < train_percent, "train")
                                    .otherwise("test")))


def train_test(df: DataFrame, key: str = "review_id", seed: int = DEFAULT_SPLIT_SEED,
               train_percent: int = DEFAULT_TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows; both are filters over the same input."""
    b = split_bucket(key, seed)
    return df.filter(b < train_percent), df.filter(b >= train_percent)
