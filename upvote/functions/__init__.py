"""Column-level building blocks: text cleaning, tokenizing and hash buckets."""

from upvote.functions.hashing import fold_of, hash_bucket, split_bucket, split_label
from upvote.functions.text import (
    clean_text,
    drop_empty_tokens,
    english_stop_words,
    remove_stop_words,
    sentiment_tokens,
    text_or_empty,
    tokenize,
)

__all__ = [
    "english_stop_words",
    "fold_of",
    "hash_bucket",
    "sentiment_tokens",
    "split_bucket",
    "split_label",
    "text_or_empty",
]
