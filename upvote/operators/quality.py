"""Review rows a modelling run cannot trust, each with the rule it fails.

Rules are evaluated as columns of one pass over the reviews; the membership
checks against reviewers and businesses are lookups by key, which broadcast
small tables and spread the reviews of a hot user or business over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upvote.operators.lookups import lookup
from upvote.sources.tables import REVIEW_VERSION_ORDER

RULES = ("null_label", "bad_stars", "negative_votes", "empty_text",
         "unknown_user", "unknown_business", "superseded")

# Text that is null, empty, or only space, tab, newline, CR, VT or FF.
BLANK_TEXT = r"\A\s*\z"


def with_rule_flags(reviews: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """``reviews`` plus ``failed``: the array of rule names each row fails."""
    users = reviewers.select("user_id", F.lit(True).alias("_known_user")).dropDuplicates(["user_id"])
    biz = businesses.select("business_id", F.lit(True).alias("_known_business")) \
                    .dropDuplicates(["business_id"])
    version = F.struct(*[F.col(c) for c in REVIEW_VERSION_ORDER])
    latest = F.max(version).over(Window.partitionBy("review_id"))
    # The text rule is decided before any shuffle, so jobs that keep only the
    # failed rules never move review texts across the network.
    blank = F.col("text").isNull() | F.col("text").rlike(BLANK_TEXT)
    flagged = reviews.withColumn("_blank", blank).withColumn("_version", version).withColumn("_latest", latest)
    flagged = lookup(lookup(flagged, users, "user_id"), biz, "business_id")
    checks = {
        "null_label": F.col("useful").isNull(),
        "bad_stars": F.col("stars").isNull() | ~F.col("stars").between(1, 5),
        "negative_votes": (F.coalesce(F.col("useful"), F.lit(0)) < 0)
                          | (F.coalesce(F.col("funny"), F.lit(0)) < 0)
                          | (F.coalesce(F.col("cool"), F.lit(0)) < 0),
        "empty_text": F.col("_blank"),
        "unknown_user": F.col("_known_user").isNull(),
        "unknown_business": F.col("_known_business").isNull(),
        "superseded": F.col("_version") < F.col("_latest"),
    }
    failed = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return flagged.withColumn("failed", failed).drop("_blank", "_version", "_latest", "_known_user",
                                                     "_known_business")


def review_rule_violations(reviews: DataFrame, reviewers: DataFrame,
                           businesses: DataFrame) -> DataFrame:
    """``review_id, rule``: one row per reviews row and rule it fails."""
    flagged = with_rule_flags(reviews, reviewers, businesses)
    return flagged.select("review_id", F.explode("failed").alias("rule"))
