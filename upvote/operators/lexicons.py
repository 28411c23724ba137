"""Word lists used by tagging and sentiment scoring, with checked broadcasts.

The lists are inputs (tables), not code.  Each is joined to exploded tokens;
a list is broadcast only after its row count has been checked against a
bound, otherwise the join is left to Spark as a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.sources.tables import read_table

# Rows up to which a word list is broadcast to every task.  A list of this
# size is a few megabytes once hashed.
BROADCAST_ROW_LIMIT = 200_000


def sized_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``row_limit`` rows, else ``df``.

    Counting stops after ``row_limit + 1`` rows, so the check is cheap even
    for a large table.
    """
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


_LOADED: dict = {}


@dataclass(frozen=True)
class Lexicons:
    """Tag lexicon ``(word, tag)``, valences ``(word, valence)``,
    boosters ``(word, delta)`` and negators ``(word)``; words are lower case."""

    tags: DataFrame
    valence: DataFrame
    boosters: DataFrame
    negators: DataFrame
    _modifiers: list = field(default_factory=list, compare=False, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str,
                    row_limit: int = BROADCAST_ROW_LIMIT) -> "Lexicons":
        """The four word lists of a tables folder, size-checked once per session."""
        memo = (spark.sparkContext.applicationId, root, row_limit)
        if memo not in _LOADED:
            _LOADED[memo] = cls._load(spark, root, row_limit)
        return _LOADED[memo]

    @classmethod
    def _load(cls, spark: SparkSession, root: str, row_limit: int) -> "Lexicons":
        def load(name, cols):
            return sized_broadcast(read_table(spark, root, name).select(*cols), row_limit)

        return cls(
            tags=load("pos_lexicon", ["word", "tag"]),
            valence=load("valence_lexicon", ["word", "valence"]),
            boosters=load("boosters", ["word", "delta"]),
            negators=load("negators", ["word"]),
        )

    def modifiers(self, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """One row per booster or negator word: ``word, delta, negates``.

        ``delta`` is null for a word that is only a negator.
        """
        b = self.boosters.select(
            "word", F.col("delta").cast("decimal(6,3)").alias("delta"), F.lit(False).alias("negates"))
        n = self.negators.select(
            "word", F.lit(None).cast("decimal(6,3)").alias("delta"), F.lit(True).alias("negates"))
        if not self._modifiers:
            merged = (b.unionByName(n).groupBy("word")
                       .agg(F.max("delta").alias("delta"), F.max("negates").alias("negates")))
            self._modifiers.append(sized_broadcast(merged, row_limit))
        return self._modifiers[0]
