"""Model invariants on planted signals: better than the mean, in range, tunable."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.test_tagging_sentiment import small_lexicons
from upvote.functions.hashing import split_bucket
from upvote.operators import models as md
from upvote.operators import topics as tp
from upvote.operators.features import with_sentiment_features
from upvote.operators.topics import topic_terms
from upvote.plans import model_jobs, topic_jobs


def _split(df):
    b = split_bucket("review_id")
    return df.filter(b < 70), df.filter(b >= 70)


@pytest.fixture(scope="module")
def sentiment_rows(spark):
    # Invented reviews: usefulness rises with length and with positive words.
    rng = random.Random(7)
    filler = ["food", "place", "table", "menu", "staff", "room", "night"]
    rows = []
    for i in range(400):
        n = rng.randint(3, 60)
        pos = rng.randint(0, 6)
        words = [rng.choice(filler) for _ in range(n)] + ["good"] * pos + ["bad"] * rng.randint(0, 2)
        rng.shuffle(words)
        label = float(n // 10 + pos)
        rows.append((f"r{i:04d}", " ".join(words), label))
    df = spark.createDataFrame(rows, "review_id string, text string, label double")
    return with_sentiment_features(df, small_lexicons(spark), key="review_id").cache()


def test_caller_estimator_is_used(sentiment_rows):
    train, test = _split(sentiment_rows)
    lr = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", standardization=False)
    model = md.sentiment_estimator(lr).fit(train)
    fitted = model.stages[-1]
    assert type(fitted).__name__ == "LinearRegressionModel"
    rows = model.transform(test).select("indexed", "prediction").collect()
    coef = fitted.coefficients.toArray()
    for r in rows:
        want = fitted.intercept + float(np.dot(coef, r["indexed"].toArray()))
        assert math.isclose(r["prediction"], want, rel_tol=1e-6, abs_tol=1e-9)


def test_unknown_regressor_name_is_an_error():
    with pytest.raises(ValueError):
        md.regressor("GradientBoost")


def test_tuning_reports_three_candidates_and_picks_the_lowest(spark, sentiment_rows):
    train, _ = _split(sentiment_rows)
    pipe = md.sentiment_estimator(seed=2)
    cv = md.tune(pipe, pipe.getStages()[1].maxCategories, md.SENTIMENT_GRID, train, 2)
    report = md.tuning_rows(spark, "sentiment", "max_categories", md.SENTIMENT_GRID, cv).collect()
    assert [r["value"] for r in report] == [3, 4, 5]
    assert sum(r["is_best"] for r in report) == 1
    best = [r for r in report if r["is_best"]][0]
    assert best["mean_rmse"] == min(r["mean_rmse"] for r in report)
    assert all(math.isfinite(r["mean_rmse"]) and r["mean_rmse"] >= 0 for r in report)


def test_feature_importances_sum_to_one(spark, sentiment_rows):
    train, _ = _split(sentiment_rows)
    model = md.sentiment_estimator(seed=1).fit(train)
    rows = md.feature_importances(spark, model).collect()
    assert [r["place"] for r in rows] == list(range(9))
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)


class StoredRowsOnly(LinearRegression):
    """Least squares that refuse rows which every pass would have to work out again."""

    def _fit(self, dataset):
        assert dataset.storageLevel.useMemory
        return super()._fit(dataset)


def test_the_regressor_of_topics_reads_stored_mixtures(spark):
    rows = model_jobs.TopicRows(spark, tables_dir("sf0.001"))
    steps = rows.fit(model=StoredRowsOnly())
    plain = md.topic_estimator(LinearRegression()).fit(rows.train)
    want = {r["review_id"]: r["prediction"] for r in plain.transform(rows.test).collect()}
    got = {r["review_id"]: r["prediction"] for r in steps.transform(rows.test).collect()}
    assert got == pytest.approx(want)


def test_topics_are_fitted_on_evenly_dealt_rows(spark):
    # The reviews come in one file, all in one part of it.
    fitted = topic_jobs._FittedTopics(spark, tables_dir("sf0.001"))
    parts = [r["count"] for r in fitted.weighted.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) > 1 and max(parts) < 2 * sum(parts) / len(parts)
    quality = {r["split"]: r for r in topic_jobs.topic_fit_quality(spark, tables_dir("sf0.001")).collect()}
    shared_fit = topic_jobs.shared(spark, tables_dir("sf0.001"), "topics", None)
    assert quality["test"]["log_perplexity"] == pytest.approx(shared_fit.lda.logPerplexity(shared_fit.weighted.where("NOT train")))


def test_fold_vocabularies_equal_a_count_of_the_other_folds(spark):
    rng = random.Random(3)
    rows = [(f"r{i}", [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(0, 9))], float(i % 7)) for i in range(200)]
    df = md.with_folds(spark.createDataFrame(rows, "review_id string, terms array<string>, label double"), 3)
    for fold, (vocab, weights) in enumerate(tp.fold_vocabularies(df, 3, vocab_size=20)):
        others = df.where(F.col("fold") != fold)
        counter = tp.TermVocabulary(inputCol="terms", outputCol="term_counts", vocabSize=20).fit(others)
        assert vocab == list(counter.vocabulary)
        assert weights == pytest.approx(tp.idf_estimator().fit(counter.transform(others)).idf.toArray().tolist())


def test_tuned_vocabulary_size_agrees_with_plain_cross_validation(spark, sentiment_rows):
    rows = sentiment_rows.select("review_id", "label", topic_terms("text").alias("terms")).limit(150).coalesce(1).cache()
    pipe = md.topic_estimator(vocab_size=9, topics=3, max_iter=3)
    plain = md.tune(pipe, pipe.getStages()[0].vocabSize, (4, 9), rows, 2)
    quick = md.tune_topics(rows, (4, 9), 2, topics=3, max_iter=3)
    assert quick.avgMetrics == pytest.approx(plain.avgMetrics, rel=0.05)


def test_interrupted_save_is_not_taken_for_a_model(spark):
    root = tables_dir("sf0.001")
    path = model_jobs.saved_sentiment_model(spark, root)
    base = path.rsplit("/", 2)[0]
    spark.range(1).write.parquet(f"{base}/run=99999999T000000-unfinished/model")
    assert model_jobs.saved_sentiment_model(spark, root) == path
    assert PipelineModel.load(path).stages
