"""Current versions, splits, caps, ranking, baselines, metrics and vocabulary."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from upvote.functions.hashing import fold_of, split_bucket
from upvote.operators.reviews import latest_versions, limit_rows
from upvote.operators.topics import TermVocabulary, idf_estimator, vocabulary_table


def test_latest_versions_prefers_votes_with_nulls_lowest(spark):
    # Review versions invented for the test: (id, useful, cool, funny, text).
    rows = [("a", 1, 0, 0, "x"), ("a", 1, 0, 0, "x"), ("a", 3, 1, 0, "x"),
            ("b", None, 5, 5, "y"), ("b", 0, 0, 0, "y"),
            ("c", 2, None, 1, "z"), ("c", 2, 0, 0, "z"),
            ("d", None, None, None, None)]
    df = spark.createDataFrame(rows, "review_id string, useful int, cool int, funny int, text string")
    got = {r["review_id"]: (r["useful"], r["cool"], r["funny"]) for r in latest_versions(df).collect()}
    assert got == {"a": (3, 1, 0), "b": (0, 0, 0), "c": (2, 0, 0), "d": (None, None, None)}
    again = latest_versions(latest_versions(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest_versions(df).collect()))


def test_split_and_folds_ignore_partitioning(spark):
    ids = spark.range(5000).select(F.concat(F.lit("Id_"), F.col("id").cast("string")).alias("review_id"))
    a = ids.select("review_id", split_bucket("review_id").alias("b"), fold_of("review_id", 4).alias("f"))
    b = ids.repartition(13).select("review_id", split_bucket("review_id").alias("b"),
                                   fold_of("review_id", 4).alias("f"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.filter("b < 70").count() / 5000
    assert 0.66 < share < 0.74
    assert {r["f"] for r in a.select("f").distinct().collect()} == {0, 1, 2, 3}
    # Folds are not the split in disguise: both sides of the split reach every fold.
    assert a.filter("b < 70").select("f").distinct().count() == 4


def test_limit_rows_is_stable_and_keeps_copies(spark):
    rows = [("b", 1), ("a", 2), ("a", 2), (None, 0), ("c", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = [tuple(r) for r in limit_rows(df.repartition(3), 3).collect()]
    assert got == [(None, 0), ("a", 2), ("a", 2)]
    assert limit_rows(df, 10).count() == 5


RANKED = [("r1", "b1", 2.5, 0.0), ("r2", "b1", 2.5, 3.0), ("r3", "b1", 1.0, 5.0),
          ("r4", "b2", 0.9, 0.0), ("r5", "b2", 0.4, 1.0), ("r6", "b2", None, 2.0)]


def test_vocabulary_tie_break_and_idf(spark):
    rows = [(["a", "a", "b", ""],), (["a", "c", ""],), (["b", "a"],)]
    df = spark.createDataFrame(rows, "terms array<string>")
    vocab = [r["term"] for r in vocabulary_table(df, "terms", 250).orderBy("idx").collect()]
    assert vocab == ["a", "", "b"]
    model = TermVocabulary(inputCol="terms", outputCol="term_counts", vocabSize=250).fit(df)
    assert list(model.vocabulary) == ["a", "", "b"]
    idf = idf_estimator().fit(model.transform(df)).idf.toArray().tolist()
    assert math.isclose(idf[0], 0.0, abs_tol=1e-12)
    assert math.isclose(idf[1], 0.287682, abs_tol=1e-6) and math.isclose(idf[2], 0.287682, abs_tol=1e-6)
    small = TermVocabulary(inputCol="terms", vocabSize=2).fit(df)
    assert list(small.vocabulary) == ["a", ""]
