"""Review data of one tables folder, with the derived frames the jobs share.

Every job reads the tables through this object, so the current-version
step, the split and the feature computation are declared once and the jobs
compose them lazily.  Nothing here runs an action except the row-count
checks that guard broadcasts of the word lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.functions.hashing import split_bucket
from upvote.operators.features import with_sentiment_features
from upvote.operators.lexicons import Lexicons
from upvote.operators.reviews import labelled, latest_versions, with_split
from upvote.sources.tables import TEXT_VERSION_ORDER, read_reviews, read_table

TRAIN_PERCENT = 70
SPLIT_SEED = 111


@dataclass
class ReviewData:
    spark: SparkSession
    root: str
    _lexicons: Lexicons | None = field(default=None, repr=False)

    # Tables --------------------------------------------------------------
    def reviews(self) -> DataFrame:
        """All review rows, repeats included, with the declared schema."""
        return read_reviews(self.spark, self.root)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def lexicons(self) -> Lexicons:
        if self._lexicons is None:
            self._lexicons = Lexicons.from_tables(self.spark, self.root)
        return self._lexicons

    # Derived frames ------------------------------------------------------
    def current(self) -> DataFrame:
        """One current version per review_id (null labels kept)."""
        return latest_versions(self.reviews())

    def current_by_text(self) -> DataFrame:
        """One current version per review_id, where equal votes are decided by the text."""
        return latest_versions(self.reviews(), order=TEXT_VERSION_ORDER)

    def labelled(self) -> DataFrame:
        """Current versions with ``label`` = useful as double, unlabelled rows dropped."""
        return labelled(self.current())

    def labelled_without_text(self) -> DataFrame:
        """``labelled`` less text and date, which are then neither read nor shuffled.

        They come last among the tie-breakers of a version, so the columns left
        are those that ``labelled`` gives.
        """
        return labelled(latest_versions(self.reviews().drop("text", "date")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        b = split_bucket("review_id", SPLIT_SEED)
        return df.filter(b < TRAIN_PERCENT), df.filter(b >= TRAIN_PERCENT)

    def with_split(self, df: DataFrame) -> DataFrame:
        return with_split(df, "review_id", SPLIT_SEED, TRAIN_PERCENT)

    def features(self, df: DataFrame, key: str | None = "review_id") -> DataFrame:
        """``df`` with the twelve sentiment-feature columns appended."""
        return with_sentiment_features(df, self.lexicons(), key=key)

    def labelled_features(self) -> DataFrame:
        """Labelled current reviews with their features, keyed (and partitioned) by review_id."""
        return self.features(self.labelled())


def is_train(key: str = "review_id") -> F.Column:
    return split_bucket(key, SPLIT_SEED) < TRAIN_PERCENT
