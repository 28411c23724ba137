"""Saved models on raw text, facts about reviewers and businesses, and errors year by year."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.test_tagging_sentiment import small_lexicons
from upvote.operators import text_models as tm
from upvote.operators import topics as tp
from upvote.operators.features import MODEL_FEATURES, with_sentiment_features
from upvote.plans import backtest_jobs, model_jobs
from upvote.plans.context import ReviewData
from upvote.sources import runs

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def label_range(spark, root):
    train, _ = ReviewData(spark, root).split(ReviewData(spark, root).labelled_without_text())
    return train.agg(F.min("label"), F.max("label")).first()


def test_reloaded_models_score_raw_text_as_they_score_held_out_reviews(spark, root):
    _, held_out = ReviewData(spark, root).split(ReviewData(spark, root).labelled())
    texts = held_out.select("review_id", "text").cache()
    for model, job in ((model_jobs.raw_text_sentiment_model(spark, root), model_jobs.sentiment_model),
                       (model_jobs.raw_text_topic_model(spark, root), model_jobs.topic_model)):
        got = {r.review_id: r.prediction for r in tm.predict_texts(model, texts).collect()}
        assert got == {r.review_id: r.prediction for r in job(spark, root).collect()}


def test_a_saved_model_needs_only_the_text_column(spark, tmp_path):
    stage = tm.SentimentFeatures(small_lexicons(spark))
    path = str(tmp_path / "model")
    tm.raw_text_model(stage, PipelineModel([tm.TopicTerms()])).write().save(path)
    loaded = PipelineModel.load(path)
    texts = spark.createDataFrame([("Good food",), (None,), ("",), ("xyzzy",)], "text string")
    got = loaded.transform(texts)
    want = with_sentiment_features(texts, small_lexicons(spark))
    assert sorted(map(str, got.select(*MODEL_FEATURES).collect())) == sorted(map(str, want.select(*MODEL_FEATURES).collect()))
    assert {tuple(r.terms) for r in got.select("terms").collect()} == {("good", "food"), ("",), ("xyzzy",)}


def test_later_reviews_never_change_a_years_error(spark):
    def rows(votes_2016):
        data = [(2012, 1.0, 3), (2012, 3.0, 9), (2014, 2.0, 4), (2014, 6.0, 8), (2016, votes_2016, 2)]
        return spark.createDataFrame([(y, label, *[n] * len(MODEL_FEATURES)) for y, label, n in data],
                                     "year int, label double, " + ", ".join(f"{c} int" for c in MODEL_FEATURES))

    first, second = backtest_jobs.yearly_errors(rows(1.0)).collect(), backtest_jobs.yearly_errors(rows(900.0)).collect()
    assert first[0] == second[0] and first[1].baseline == second[1].baseline == 3.0
    assert tuple(first[0])[:5] == (2014, 2, 2, 2.0, pytest.approx(math.sqrt(8)))
    assert backtest_jobs.yearly_errors(rows(1.0).where("year = 2012")).count() == 0


def test_backtest_counts_equal_the_reviews(spark, root):
    got = backtest_jobs.backtest_by_year(spark, root).orderBy("year").collect()
    kept = ReviewData(spark, root).current_by_text().where("useful IS NOT NULL")
    years = dict(sorted((r[0], r[1]) for r in kept.groupBy(F.year("date")).count().collect()))
    assert [(r.year, r.n_test) for r in got] == list(years.items())[1:]
    assert [r.n_train for r in got] == [sum(n for y, n in years.items() if y < r.year) for r in got]
    assert all(math.isfinite(r.model_rmse) and r.model_rmse >= 0 for r in got)


def test_usefulness_of_terms(spark):
    rows = spark.createDataFrame([(4, "good pie"), (2, "Good good"), (0, "pie")], "useful long, text string")
    got = tp.term_usefulness(rows.select("useful", tp.topic_terms("text").alias("terms")))
    assert sorted(map(tuple, got.collect())) == [("good", 2, 3.0, 0.0), ("pie", 2, 2.0, 2.0)]
    alone = tp.term_usefulness(rows.limit(2).select("useful", tp.topic_terms("text").alias("terms")))
    assert [tuple(r) for r in alone.collect()] == [("good", 2, 3.0, None)]
