"""Usefulness models: Spark ML pipelines, tuning and reports.

Two models predict a review's useful votes:

* the sentiment model: nine hand-made features (length, part-of-speech
  counts, sentiment scores) -> ``VectorAssembler`` -> ``VectorIndexer`` ->
  regressor;
* the topic model: raw-text terms -> tie-broken vocabulary counts -> IDF ->
  LDA topic mixture -> regressor.

The regressor is chosen by name (``"RandomForest"``) or passed in as any
Spark ML estimator.  Tuning uses ``CrossValidator`` with a fold column from a
seeded hash of the review id, so folds do not depend on partitioning, and
fits the candidates in parallel.  Every fitted stage runs on executors; the
driver only holds the fitted models.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler, VectorIndexer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.functions.hashing import fold_of
from upvote.operators.features import MODEL_FEATURES
from upvote.operators.topics import (
    DEFAULT_LDA_ITERATIONS,
    DEFAULT_MIN_DF,
    DEFAULT_TOPICS,
    DEFAULT_VOCAB_SIZE,
    TermVocabulary,
    fold_vocabularies,
    idf_estimator,
    lda_estimator,
)

DEFAULT_SEED = 1
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 32
DEFAULT_MAX_CATEGORIES = 4

SENTIMENT_GRID = (3, 4, 5)
SENTIMENT_FOLDS = 2
TOPIC_GRID = (150, 200, 250)
TOPIC_FOLDS = 4


def regressor(model="RandomForest", features_col: str = "features", label_col: str = "label",
              seed: int = DEFAULT_SEED) -> Estimator:
    """The regressor stage: ``"RandomForest"`` or a caller's estimator, used as given.

    An unknown name is an error rather than a silently wrong pipeline.
    """
    if isinstance(model, Estimator):
        return model
    if model == "RandomForest":
        return RandomForestRegressor(
            numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, maxBins=FOREST_BINS, seed=seed,
            featuresCol=features_col, labelCol=label_col, predictionCol="prediction")
    raise ValueError(f"unknown regressor {model!r}; pass 'RandomForest' or an Estimator")


def assembler(columns: Sequence[str] = MODEL_FEATURES, out: str = "features") -> VectorAssembler:
    """The nine sentiment-model inputs packed into one vector, in fixed order."""
    return VectorAssembler(inputCols=list(columns), outputCol=out)


def indexer(max_categories: int = DEFAULT_MAX_CATEGORIES, input_col: str = "features",
            out: str = "indexed") -> VectorIndexer:
    """Features with at most ``max_categories`` training values become categories.

    Values unseen in training map to one extra category instead of failing.
    """
    return VectorIndexer(inputCol=input_col, outputCol=out, maxCategories=max_categories,
                         handleInvalid="keep")


def sentiment_estimator(model="RandomForest", max_categories: int = DEFAULT_MAX_CATEGORIES,
                        seed: int = DEFAULT_SEED, label_col: str = "label",
                        columns: Sequence[str] = MODEL_FEATURES) -> Pipeline:
    """Assembler -> indexer -> regressor over rows that carry the feature columns."""
    reg = regressor(model, "indexed", label_col, seed)
    if isinstance(model, Estimator):
        reg = _with_io(reg, "indexed", label_col)
    return Pipeline(stages=[assembler(columns), indexer(max_categories), reg])


def topic_estimator(model="RandomForest", vocab_size: int = DEFAULT_VOCAB_SIZE,
                    topics: int = DEFAULT_TOPICS, max_iter: int = DEFAULT_LDA_ITERATIONS,
                    seed: int = DEFAULT_SEED, terms_col: str = "terms",
                    label_col: str = "label") -> Pipeline:
    """Vocabulary counts -> IDF -> LDA -> regressor on the topic mixture only.

    The input rows carry ``terms_col`` (tokens with stop words removed);
    tokenizing is a plain expression, done once outside any tuning folds.
    """
    reg = regressor(model, "topics", label_col, seed)
    if isinstance(model, Estimator):
        reg = _with_io(reg, "topics", label_col)
    return Pipeline(stages=[
        TermVocabulary(inputCol=terms_col, outputCol="term_counts",
                       vocabSize=vocab_size, minDF=DEFAULT_MIN_DF),
        idf_estimator("term_counts", "tfidf"),
        lda_estimator("tfidf", topics, max_iter, seed),
        reg,
    ])


def fit_in_steps(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a topic pipeline with the term weights, and then the mixtures, stored for the many passes over them.

    The LDA and the regressor, its last two stages, read their rows again and again.
    ``Pipeline.fit`` works out all earlier stages anew for each pass; the fitted model is the same.
    """
    fitted, rows, read, stored = [], train, [], []
    stages = pipeline.getStages()
    try:
        for i, stage in enumerate(stages):
            if i >= len(stages) - 2:
                rows = rows.drop(*read).persist(StorageLevel.MEMORY_AND_DISK)
                stored.append(rows)
            fitted.append(stage.fit(rows) if isinstance(stage, Estimator) else stage)
            if i < len(stages) - 1:
                rows = fitted[-1].transform(rows)
                read.append(stage.getInputCol() if stage.hasParam("inputCol") else stage.getFeaturesCol())
    finally:
        for table in stored:
            table.unpersist()
    return PipelineModel(fitted)


def _with_io(est: Estimator, features_col: str, label_col: str) -> Estimator:
    params = {}
    if est.hasParam("featuresCol"):
        params[est.getParam("featuresCol")] = features_col
    if est.hasParam("labelCol"):
        params[est.getParam("labelCol")] = label_col
    return est.copy(params)


def with_folds(df: DataFrame, num_folds: int, key: str = "review_id",
               seed: int = DEFAULT_SEED, col: str = "fold") -> DataFrame:
    """Add an integer fold column from a seeded hash of ``key``."""
    return df.withColumn(col, fold_of(key, num_folds, seed))


def rmse_evaluator(label_col: str = "label") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label_col, predictionCol="prediction", metricName="rmse")


def tune(pipeline: Pipeline, param, values: Sequence, train: DataFrame, num_folds: int,
         key: str = "review_id", seed: int = DEFAULT_SEED, label_col: str = "label",
         parallelism: int | None = None) -> CrossValidatorModel:
    """Cross-validate ``pipeline`` over ``param`` in ``values``; refit the best on all rows.

    Ties go to the earliest value (the grid is given in ascending order).
    """
    grid = ParamGridBuilder().addGrid(param, list(values)).build()
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid,
                        evaluator=rmse_evaluator(label_col), numFolds=num_folds,
                        foldCol="fold", seed=seed,
                        parallelism=parallelism or len(values))
    return cv.fit(with_folds(train, num_folds, key, seed))


def tune_topics(train: DataFrame, sizes: Sequence[int], num_folds: int, key: str = "review_id", seed: int = DEFAULT_SEED,
                topics: int = DEFAULT_TOPICS, max_iter: int = DEFAULT_LDA_ITERATIONS) -> CrossValidatorModel:
    """Cross-validate the topic model's vocabulary size; refit the best on all rows.

    All stages are fitted anew for each fold and size.  The vocabularies and term
    weights come from one count of the terms for all folds, and a smaller
    vocabulary is the beginning of a larger one.  Ties go to the smaller size.
    """
    rows = with_folds(train, num_folds, key, seed)
    known = fold_vocabularies(rows, num_folds, vocab_size=max(sizes))

    def error(fold: int, size: int) -> float:
        vocab, weights = (part[:size] for part in known[fold])
        stages = [CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="term_counts"),
                  ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="term_counts", outputCol="tfidf"),
                  lda_estimator("tfidf", topics, max_iter, seed), regressor(features_col="topics", seed=seed)]
        fitted = fit_in_steps(Pipeline(stages=stages), rows.where(F.col("fold") != fold))
        return rmse_evaluator().evaluate(fitted.transform(rows.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(len(sizes)) as pool:
        errors = [list(pool.map(inheritable_thread_target(train.sparkSession)(partial(error, fold)), sizes)) for fold in range(num_folds)]
    means = [sum(e) / num_folds for e in zip(*errors)]
    best = min(zip(means, sizes))[1]
    return CrossValidatorModel(fit_in_steps(topic_estimator(vocab_size=best, topics=topics, max_iter=max_iter, seed=seed), train), means)


def tuning_rows(spark: SparkSession, model_name: str, param_name: str, values: Sequence[int],
                cv_model: CrossValidatorModel) -> DataFrame:
    """``model, param, value, mean_rmse, is_best``, one row per candidate."""
    metrics = list(cv_model.avgMetrics)
    best = min(range(len(metrics)), key=lambda i: (metrics[i], values[i]))
    rows = [(model_name, param_name, int(v), float(m), i == best)
            for i, (v, m) in enumerate(zip(values, metrics))]
    return spark.createDataFrame(
        rows, "model string, param string, value bigint, mean_rmse double, is_best boolean")


def fit_persisted(estimator, train: DataFrame):
    """Fit with the training rows persisted for the estimator's many passes."""
    from pyspark import StorageLevel

    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(cached)
    finally:
        cached.unpersist()


def last_stage(model: PipelineModel):
    return model.stages[-1]


def feature_importances(spark: SparkSession, model: PipelineModel,
                        names: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``feature, place, importance`` of the fitted forest, one row per input feature."""
    forest = last_stage(model)
    imp = forest.featureImportances.toArray().tolist()
    rows = [(n, i, float(imp[i]) if i < len(imp) else 0.0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, place int, importance double")


def predictions(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Apply a fitted model and keep ``keep`` plus ``prediction``."""
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))
