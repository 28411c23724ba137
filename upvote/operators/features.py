"""The sentiment model's hand-made features, appended to review rows.

``with_sentiment_features`` appends twelve columns: the cleaned text, its
tokens, the token count ``num``, the non-empty ``words``, four
part-of-speech counts and four sentiment scores.  Text columns are plain
expressions; the counts and scores are joins and aggregations keyed by the
review.  When rows are not unique by a key, they are keyed by a digest of the
text, so repeated texts are worked out once and the order or partitioning of
the rows makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array

from upvote.functions.text import clean_text, drop_empty_tokens, tokenize
from upvote.operators.lexicons import Lexicons
from upvote.operators.sentiment import SCORE_COLUMNS, with_sentiment_scores
from upvote.operators.tagging import with_pos_counts

TEXT_FEATURE_COLUMNS = ("clean_text", "tokens", "num", "words")
POS_COLUMNS = ("adj", "noun", "verb", "adv")
FEATURE_COLUMNS = (*TEXT_FEATURE_COLUMNS, *POS_COLUMNS, *SCORE_COLUMNS)
# The nine numeric model inputs, in the model's fixed order.
MODEL_FEATURES = ("num", "neg", "neu", "pos", "compound", "adj", "noun", "verb", "adv")

TEXT_ID = "_text_id"


def with_text_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Append ``clean_text``, ``tokens``, ``num`` and ``words``."""
    cleaned = clean_text(text)
    return (df.withColumn("clean_text", cleaned)
              .withColumn("tokens", tokenize("clean_text"))
              .withColumn("num", F.size("tokens").cast("int"))
              .withColumn("words", drop_empty_tokens("tokens")))


def with_sentiment_features(df: DataFrame, lexicons: Lexicons, key: str | None = None,
                            text: str = "text") -> DataFrame:
    """Append the twelve feature columns to every row of ``df``.

    ``key``, when given, must be unique per row (for instance ``review_id``
    after ``latest_versions``).  Null text gives the features of empty text.
    """
    if key is None:
        return _by_text(df, lexicons, text)
    feats = with_text_features(df, text)
    feats = with_pos_counts(feats, [key], lexicons.tags, "words", POS_COLUMNS)
    return with_sentiment_scores(feats, [key], lexicons, "words", SCORE_COLUMNS)


def _by_text(df: DataFrame, lexicons: Lexicons, text: str) -> DataFrame:
    """Features worked out once per distinct text and joined back by the text's digest."""
    rows = df.withColumn(TEXT_ID, F.md5(F.coalesce(F.col(text), F.lit(""))))
    texts = rows.groupBy(TEXT_ID).agg(F.first(text).alias("text"))
    feats = with_sentiment_features(texts, lexicons, key=TEXT_ID).select(TEXT_ID, *POS_COLUMNS, *SCORE_COLUMNS)
    columns = [*df.columns, *FEATURE_COLUMNS]
    return with_text_features(rows, text).join(feats, TEXT_ID).select(*columns)


def _once_per_text(df: DataFrame, text: str, columns, add) -> DataFrame:
    """``df`` with ``columns``, which ``add`` gives a table of distinct texts' ``words`` and their key."""
    rows = df.withColumn(TEXT_ID, F.md5(F.coalesce(F.col(text), F.lit(""))))
    texts = with_text_features(rows.groupBy(TEXT_ID).agg(F.first(text).alias("text"))).select(TEXT_ID, "words")
    return rows.join(add(texts), TEXT_ID).select(*df.columns, *columns)


def with_text_sentiment(df: DataFrame, lexicons: Lexicons, text: str = "text") -> DataFrame:
    """``df`` with the four sentiment scores, worked out once per distinct text."""
    return _once_per_text(df, text, SCORE_COLUMNS, lambda t: with_sentiment_scores(t, TEXT_ID, lexicons, "words", SCORE_COLUMNS))


def with_text_pos_counts(df: DataFrame, lexicons: Lexicons, text: str = "text") -> DataFrame:
    """``df`` with the four part-of-speech counts, worked out once per distinct text."""
    return _once_per_text(df, text, POS_COLUMNS, lambda t: with_pos_counts(t, TEXT_ID, lexicons.tags, "words", POS_COLUMNS))


def score_vector(df: DataFrame) -> DataFrame:
    """``[neg, neu, pos, compound]`` as doubles in an array column ``scores``."""
    return df.withColumn("scores", F.array(*[F.col(c).cast("double") for c in SCORE_COLUMNS]))


def feature_array(columns=MODEL_FEATURES) -> F.Column:
    """The model inputs as an array of doubles, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def to_vector(array_col) -> F.Column:
    """A numeric array as a dense ML vector."""
    return array_to_vector(array_col)


def to_array(vector_col) -> F.Column:
    """An ML vector as an array of doubles."""
    return vector_to_array(vector_col)
