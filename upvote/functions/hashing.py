"""Deterministic hash buckets for splitting and folding rows by key.

A bucket depends only on the key and a seed, never on partitioning or row
order, so reruns and recomputed tasks always put a key on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SPLIT_SEED = 111
DEFAULT_TRAIN_PERCENT = 70


def hash_bucket(key, salt: str, buckets: int = 100) -> Column:
    """First 8 hex digits of md5(salt || key), read as an unsigned number, mod buckets."""
    k = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(F.concat(F.lit(salt), k)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_bucket(key, seed: int = DEFAULT_SPLIT_SEED) -> Column:
    """Bucket 0..99 of the train/test split: md5('<seed>:' || key)."""
    return hash_bucket(key, f"{seed}:", 100)


def split_label(key, seed: int = DEFAULT_SPLIT_SEED,
                train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    """'train' when the split bucket is below ``train_percent``, else 'test'."""
    return F.when(split_bucket(key, seed) < train_percent, "train").otherwise("test")


def fold_of(key, num_folds: int, seed: int = DEFAULT_SPLIT_SEED) -> Column:
    """Cross-validation fold 0..num_folds-1, salted apart from the split hash."""
    return hash_bucket(key, f"fold-{seed}:", num_folds)
