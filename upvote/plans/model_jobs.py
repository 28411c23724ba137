"""Model jobs: fit, tune, score, evaluate and recommend.

Modelling rows are the current version of each review with a non-null
label, split by a seeded hash of the review id.  Feature rows are persisted
for fitting (forests and LDA make many passes) and shared, with the fitted
models, by the jobs of one session; ``session.release`` releases them.
The end-to-end recommendation jobs write their held-out predictions, a
metrics table and the recommendations under the session's shared folder,
replacing the previous run's output, and return the written
recommendations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upvote.operators import evaluation as ev
from upvote.operators import models as md
from upvote.operators import ranking
from upvote.operators.features import MODEL_FEATURES, with_sentiment_features
from upvote.operators.reviews import FINGERPRINT, SCORED_VERSION_ORDER, fingerprinted_versions
from upvote.operators.text_models import SentimentFeatures, TopicTerms, raw_text_model
from upvote.operators.topics import topic_terms
from upvote.plans.context import ReviewData
from upvote.plans.session import shared
from upvote.sources import runs
from upvote.sources.keyed_table import KeyedTable
from upvote.sources.tables import REVIEW_COLUMNS
from upvote.workspace import job_dir

SEED = md.DEFAULT_SEED


def _digest(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


# --------------------------------------------------------------------------
# Modelling rows
# --------------------------------------------------------------------------
class SentimentRows:
    """Labelled current reviews with sentiment features, split 70/30."""

    def __init__(self, spark: SparkSession, root: str):
        self.data = ReviewData(spark, root)
        rows = self.data.labelled_features().select("review_id", "business_id", "label", *MODEL_FEATURES)
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.train, self.test = self.data.split(self.rows)

    def fit(self, model="RandomForest", max_categories: int = md.DEFAULT_MAX_CATEGORIES,
            seed: int = SEED) -> PipelineModel:
        return md.sentiment_estimator(model, max_categories, seed).fit(self.train)

    def tune(self, seed: int = SEED):
        pipe = md.sentiment_estimator("RandomForest", md.DEFAULT_MAX_CATEGORIES, seed)
        param = pipe.getStages()[1].maxCategories
        return md.tune(pipe, param, md.SENTIMENT_GRID, self.train, md.SENTIMENT_FOLDS, seed=seed)


class TopicRows:
    """Labelled current reviews with raw-text terms, split 70/30."""

    def __init__(self, spark: SparkSession, root: str):
        self.data = ReviewData(spark, root)
        rows = self.data.labelled().select("review_id", "business_id", "label", topic_terms("text").alias("terms"))
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.train, self.test = self.data.split(self.rows)

    def fit(self, model="RandomForest", vocab_size: int = 250, seed: int = SEED) -> PipelineModel:
        return md.fit_in_steps(md.topic_estimator(model, vocab_size, seed=seed), self.train)

    def tune(self, seed: int = SEED):
        return md.tune_topics(self.train, md.TOPIC_GRID, md.TOPIC_FOLDS, seed=seed)


def _sentiment(spark, root) -> tuple[SentimentRows, PipelineModel]:
    rows = shared(spark, root, "sentiment-rows", lambda: SentimentRows(spark, root))
    return rows, shared(spark, root, "sentiment-model", rows.fit)


def fitted_sentiment_model(spark: SparkSession, root: str) -> PipelineModel:
    """The sentiment model of ``root``'s training rows, fitted once a session."""
    return _sentiment(spark, root)[1]


def _sentiment_cv(spark, root):
    rows = shared(spark, root, "sentiment-rows", lambda: SentimentRows(spark, root))
    return rows, shared(spark, root, "sentiment-cv", rows.tune)


def _topic(spark, root) -> tuple[TopicRows, PipelineModel]:
    rows = shared(spark, root, "topic-rows", lambda: TopicRows(spark, root))
    return rows, shared(spark, root, "topic-model", rows.fit)


def _topic_cv(spark, root):
    rows = shared(spark, root, "topic-rows", lambda: TopicRows(spark, root))
    return rows, shared(spark, root, "topic-cv", rows.tune)


def _held_out(model, rows) -> DataFrame:
    return md.predictions(model, rows.test, ["review_id", "label"])


# --------------------------------------------------------------------------
# Fitting and scoring
# --------------------------------------------------------------------------
def forest_regressor(spark: SparkSession, root: str, model="RandomForest") -> DataFrame:
    """Held-out ``review_id, label, prediction`` of a regressor on review length alone."""
    from pyspark.ml import Pipeline

    from upvote.functions import text as txt

    data = ReviewData(spark, root)
    rows = data.labelled().select(
        "review_id", "label",
        F.size(txt.tokenize(txt.clean_text("text"))).cast("double").alias("num"))
    train, test = data.split(rows)
    reg = md.regressor(model, "features", "label", SEED)
    fitted = md.fit_persisted(Pipeline(stages=[md.assembler(["num"]), reg]), train)
    return md.predictions(fitted, test, ["review_id", "label"])


def sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ``review_id, label, prediction`` of the sentiment model."""
    rows, model = _sentiment(spark, root)
    return _held_out(model, rows)


def sentiment_model_cv(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the sentiment model tuned by 2-fold cross-validation.

    The candidates' mean RMSE is written as this job's tuning report.
    """
    rows, cv = _sentiment_cv(spark, root)
    report = md.tuning_rows(spark, "sentiment", "max_categories", md.SENTIMENT_GRID, cv)
    report.write.parquet(f"{runs.fresh_run(job_dir(spark, 'sentiment_model_cv'))}/tuning")
    return _held_out(cv.bestModel, rows)


def topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ``review_id, label, prediction`` of the topic model."""
    rows, model = _topic(spark, root)
    return _held_out(model, rows)


def topic_model_cv(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the topic model tuned by 4-fold cross-validation."""
    rows, cv = _topic_cv(spark, root)
    report = md.tuning_rows(spark, "topic", "vocab_size", md.TOPIC_GRID, cv)
    report.write.parquet(f"{runs.fresh_run(job_dir(spark, 'topic_model_cv'))}/tuning")
    return _held_out(cv.bestModel, rows)


def tuning_report(spark: SparkSession, root: str) -> DataFrame:
    """Every tuning candidate of both models with its mean RMSE and the choice."""
    _, s_cv = _sentiment_cv(spark, root)
    _, t_cv = _topic_cv(spark, root)
    return (md.tuning_rows(spark, "sentiment", "max_categories", md.SENTIMENT_GRID, s_cv)
              .unionByName(md.tuning_rows(spark, "topic", "vocab_size", md.TOPIC_GRID, t_cv)))


def predict(spark: SparkSession, root: str) -> DataFrame:
    """Every reviews row (repeats, null labels) with the sentiment model's prediction."""
    rows, model = _sentiment(spark, root)
    scored = with_sentiment_features(rows.data.reviews(), rows.data.lexicons(), key=None)
    return md.predictions(model, scored, REVIEW_COLUMNS)


def custom_regressor_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions with a caller's estimator: least squares with intercept."""
    rows, _ = _sentiment(spark, root)
    lr = LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          solver="normal", standardization=False)
    model = rows.fit(model=lr)
    return _held_out(model, rows)


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """``feature, place, importance`` of the sentiment forest."""
    _, model = _sentiment(spark, root)
    return md.feature_importances(spark, model, MODEL_FEATURES)


def prediction_error(spark: SparkSession, root: str, metric: str = "rmse") -> DataFrame:
    """``metric, n, value``: the sentiment model's held-out error by the named metric."""
    rows, model = _sentiment(spark, root)
    scored = _held_out(model, rows)
    return ev.regression_metrics(scored, metrics=[metric]).select("metric", scored.agg(F.count("*")).scalar().alias("n"), "value")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of the mean baseline, the sentiment model and the topic model."""
    s_rows, s_model = _sentiment(spark, root)
    t_rows, t_model = _topic(spark, root)
    base = ev.with_mean_baseline(s_rows.train, s_rows.test).select(
        "label", F.col("baseline_prediction").alias("prediction"))
    parts = [
        ev.rmse_row(base).select(F.lit("baseline").alias("model"), F.col("value").alias("rmse"), "n"),
        ev.rmse_row(_held_out(s_model, s_rows)).select(
            F.lit("sentiment").alias("model"), F.col("value").alias("rmse"), "n"),
        ev.rmse_row(_held_out(t_model, t_rows)).select(
            F.lit("topic").alias("model"), F.col("value").alias("rmse"), "n"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def errors_by_metric(spark: SparkSession, root: str, metrics: Sequence[str] = ev.METRICS) -> DataFrame:
    """``metric, baseline, sentiment, topic``: held-out error of the mean baseline and both models.

    An unknown metric name is an error.
    """
    s_rows, s_model = _sentiment(spark, root)
    t_rows, t_model = _topic(spark, root)
    scored = {
        "baseline": ev.with_mean_baseline(s_rows.train, s_rows.test, out="prediction"),
        "sentiment": _held_out(s_model, s_rows),
        "topic": _held_out(t_model, t_rows),
    }
    baseline, sentiment, topic = (ev.regression_metrics(df, metrics=metrics).withColumnRenamed("value", name)
                                  for name, df in scored.items())
    return baseline.join(sentiment, "metric").join(topic, "metric")


# --------------------------------------------------------------------------
# End-to-end recommendation runs
# --------------------------------------------------------------------------
def _write_run(spark: SparkSession, name: str, rows, model, recommend, extra=None) -> DataFrame:
    """Write predictions, metrics and recommendations of one run; return the recommendations.

    Each run writes a new folder; the latest committed run is the current
    output (``latest_recommendations``), and earlier runs are left in place.
    """
    out = runs.fresh_run(job_dir(spark, name))
    scored = ev.with_mean_baseline(rows.train, rows.test)
    scored = model.transform(scored).select(
        "review_id", "business_id", "label", "baseline_prediction",
        F.col("prediction").cast("double").alias("prediction"))
    scored.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    metrics = (ev.rmse_row(written, prediction="baseline_prediction")
                 .select(F.lit("baseline").alias("model"), "metric", "n", "value")
                 .unionByName(ev.rmse_row(written).select(
                     F.lit(name).alias("model"), "metric", "n", "value")))
    metrics.write.parquet(f"{out}/metrics")
    if extra is not None:
        extra.write.parquet(f"{out}/tuning")
    recommend(written).write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def latest_recommendations(spark: SparkSession, name: str = "recommend_by_sentiment") -> DataFrame:
    """The recommendations of the newest completed run of a recommendation job."""
    folder = runs.latest_run(spark, job_dir(spark, name), "recommendations")
    if folder is None:
        raise FileNotFoundError(f"no completed run of {name}")
    return spark.read.parquet(f"{folder}/recommendations")


def _sentiment_recs(scored: DataFrame) -> DataFrame:
    return ranking.top_reviews(scored, "business_id", "prediction", 1)


def _topic_recs(scored: DataFrame) -> DataFrame:
    return ranking.top_scores(scored, "business_id", "prediction", 1)


def recommend_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Top held-out review per business by the sentiment model; writes the run's tables."""
    rows, model = _sentiment(spark, root)
    return _write_run(spark, "recommend_by_sentiment", rows, model, _sentiment_recs)


def recommend_by_sentiment_tuned(spark: SparkSession, root: str) -> DataFrame:
    """As recommend_by_sentiment with the categorical threshold tuned by 2-fold CV."""
    rows, cv = _sentiment_cv(spark, root)
    report = md.tuning_rows(spark, "sentiment", "max_categories", md.SENTIMENT_GRID, cv)
    return _write_run(spark, "recommend_by_sentiment_tuned", rows, cv.bestModel, _sentiment_recs,
                      report)


def recommend_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Top held-out predicted score per business by the topic model; writes the run's tables."""
    rows, model = _topic(spark, root)
    return _write_run(spark, "recommend_by_topic", rows, model, _topic_recs)


def recommend_by_topic_tuned(spark: SparkSession, root: str) -> DataFrame:
    """As recommend_by_topic with the vocabulary size tuned by 4-fold CV."""
    rows, cv = _topic_cv(spark, root)
    report = md.tuning_rows(spark, "topic", "vocab_size", md.TOPIC_GRID, cv)
    return _write_run(spark, "recommend_by_topic_tuned", rows, cv.bestModel, _topic_recs, report)


# --------------------------------------------------------------------------
# Saved model, merged score and feature tables
# --------------------------------------------------------------------------
def _saved_once(spark: SparkSession, root: str, name: str, fit) -> str:
    """Path of the model that ``fit`` gives, saved by the first call.

    A marker table is written after the model, so a save that was interrupted is
    never taken for a model; the next call saves anew in a folder of its own.
    """
    base = f"{job_dir(spark, 'models')}/{name}-{_digest(root, SEED)}"
    saved = runs.latest_run(spark, base, part="complete")
    if saved is None:
        saved = runs.fresh_run(base)
        fit().write().save(f"{saved}/model")
        spark.range(1).write.parquet(f"{saved}/complete")
    return f"{saved}/model"


def saved_sentiment_model(spark: SparkSession, root: str) -> str:
    """Path of the sentiment model fitted on ``root``'s training rows, saving it once."""
    return _saved_once(spark, root, "sentiment", lambda: _sentiment(spark, root)[1])


def raw_text_sentiment_model(spark: SparkSession, root: str) -> PipelineModel:
    """The sentiment model as saved with its word lists: it needs only a column ``text``."""
    return PipelineModel.load(_saved_once(spark, root, "sentiment-text", lambda: raw_text_model(
        SentimentFeatures(ReviewData(spark, root).lexicons()), _sentiment(spark, root)[1])))


def raw_text_topic_model(spark: SparkSession, root: str) -> PipelineModel:
    """The topic model as saved with its tokenizer: it needs only a column ``text``."""
    return PipelineModel.load(_saved_once(spark, root, "topic-text", lambda: raw_text_model(TopicTerms(), _topic(spark, root)[1])))


SCORE_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField(FINGERPRINT, T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])


def score_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir(spark, 'batch_score_reviews')}/{_digest(root)}",
                      "review_id", SCORED_VERSION_ORDER, SCORE_SCHEMA)


def _changed_versions(current: DataFrame, table: KeyedTable) -> DataFrame:
    """Current versions not yet in ``table`` with the same fingerprint."""
    have = table.raw().select("review_id", FINGERPRINT)
    return current.join(have, ["review_id", FINGERPRINT], "left_anti")


def batch_score_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Score every current review with the saved model; merge into the scores table."""
    data = ReviewData(spark, root)
    model = PipelineModel.load(saved_sentiment_model(spark, root))
    table = score_table(spark, root)
    current = fingerprinted_versions(data.reviews())
    todo = _changed_versions(current, table)
    feats = with_sentiment_features(todo, data.lexicons(), key="review_id")
    table.write_batch(model.transform(feats), table.next_batch_id())
    return table.read().select("review_id", "business_id", "prediction")


def recommend_all_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each business's best review among all its current reviews, by saved-model score."""
    scores = batch_score_reviews(spark, root)
    ranked = ranking.top_per_group(scores, "business_id", "prediction", 1, keep=["review_id"])
    return ranked.select("review_id", "business_id", "prediction", "rank")


def recommendation_report(spark: SparkSession, root: str) -> DataFrame:
    """Recommended reviews with the business's name and city and the review text."""
    data = ReviewData(spark, root)
    recs = recommend_all_reviews(spark, root)
    biz = data.table("businesses").select("business_id", "name", "city")
    text = fingerprinted_versions(data.reviews()).select("review_id", "text")
    return (recs.join(biz, "business_id", "left").join(text, "review_id", "left")
                .select("business_id", "name", "city", "review_id", "prediction", "text"))


STORE_FEATURES = ("num", "adj", "noun", "verb", "adv", "neg", "neu", "pos", "compound")
STORE_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField(FINGERPRINT, T.LongType()),
    *[T.StructField(c, T.IntegerType()) for c in STORE_FEATURES],
])


def feature_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir(spark, 'sentiment_feature_store')}/{_digest(root)}",
                      "review_id", SCORED_VERSION_ORDER, STORE_SCHEMA)


def update_feature_store(spark: SparkSession, reviews: DataFrame, lexicons,
                         store: KeyedTable) -> DataFrame:
    """Recompute features only for new or changed current versions and merge them."""
    current = fingerprinted_versions(reviews)
    todo = _changed_versions(current, store)
    feats = with_sentiment_features(todo, lexicons, key="review_id")
    store.write_batch(feats, store.next_batch_id())
    return store.read().select("review_id", *STORE_FEATURES)


def sentiment_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """The per-review feature table, brought up to date with the reviews table."""
    data = ReviewData(spark, root)
    return update_feature_store(spark, data.reviews(), data.lexicons(), feature_store(spark, root))
