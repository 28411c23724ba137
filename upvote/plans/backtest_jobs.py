"""Backtest: how well a model of past reviews predicts the votes of later ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.operators import models as md
from upvote.operators.context import utc_day
from upvote.operators.features import MODEL_FEATURES
from upvote.operators.reviews import labelled
from upvote.plans.context import ReviewData
from upvote.plans.model_jobs import SEED


def yearly_errors(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """``year, n_train, n_test, baseline, baseline_rmse, model_rmse`` of every year but the first.

    ``rows`` holds ``year``, ``label`` and the model's features.  Each year gets a
    model of its own, fitted on all earlier years, so later reviews cannot change
    its row.  Only the years and one row of figures for each reach the driver.
    """
    years = [r[0] for r in rows.select("year").distinct().orderBy("year").collect()]
    found = []
    for year in years[1:]:
        past, now = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        n, mean = past.agg(F.count("*"), F.avg("label")).first()
        model = md.sentiment_estimator(seed=seed).fit(past)
        miss, off = F.col("label") - F.col("prediction"), F.col("label") - F.lit(mean)
        found.append((year, n, *md.predictions(model, now, ["label"])
                      .agg(F.count("*"), F.lit(mean), F.sqrt(F.avg(off * off)), F.sqrt(F.avg(miss * miss))).first()))
    return rows.sparkSession.createDataFrame(
        found, "year int, n_train bigint, n_test bigint, baseline double, baseline_rmse double, model_rmse double")


def backtest_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment model's error on each year's reviews when fitted on earlier ones, beside the mean's."""
    data = ReviewData(spark, root)
    rows = (data.features(labelled(data.current_by_text())).select(F.year(utc_day("date")).alias("year"), "label", *MODEL_FEATURES)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return yearly_errors(rows)
    finally:
        rows.unpersist()
