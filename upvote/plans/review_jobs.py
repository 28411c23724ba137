"""Relational review jobs: projection, caps, splits, versions, checks, baselines, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.functions import text as txt
from upvote.operators import evaluation as ev
from upvote.operators import ranking
from upvote.operators import reviews as rv
from upvote.operators.quality import with_rule_flags
from upvote.plans import sql as _sql
from upvote.plans.context import ReviewData
from upvote.sources import runs
from upvote.sources.tables import DATASETS, REVIEW_COLUMNS
from upvote.workspace import job_dir


def project_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The five model columns of every reviews row."""
    return rv.project_reviews(ReviewData(spark, root).reviews())


def limit_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` reviews rows by review_id then the other columns."""
    return rv.limit_rows(ReviewData(spark, root).reviews(), n, REVIEW_COLUMNS)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """``review_id, bucket, split`` for every reviews row."""
    data = ReviewData(spark, root)
    return data.with_split(data.reviews().select("review_id")).select("review_id", "bucket", "split")


def distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One current version per review_id, all columns unchanged."""
    return ReviewData(spark, root).current()


def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """``review_id, rule`` for every reviews row and rule it fails.

    Each run checks the reviews once and writes them into a new folder with the
    rules they fail, those that fail none under ``reviews/clean=true``.  The rows
    returned are written beside them as ``quarantine``.
    """
    data = ReviewData(spark, root)
    checked = with_rule_flags(data.reviews(), data.table("reviewers"), data.table("businesses"))
    folder = runs.fresh_run(job_dir(spark, "validate_reviews"))
    checked.withColumn("clean", F.size("failed") == 0).write.partitionBy("clean").parquet(f"{folder}/reviews")
    written = spark.read.schema("review_id string, failed array<string>, clean boolean").parquet(f"{folder}/reviews")
    written.where("NOT clean").select("review_id", F.explode("failed").alias("rule")).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def dataset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys of each raw dataset."""
    data = ReviewData(spark, root)
    parts = []
    for name, (table, key) in DATASETS.items():
        df = data.table(table)
        keys = F.count_distinct(key) if key else F.lit(None).cast("bigint")
        parts.append(df.agg(F.lit(name).alias("dataset"), F.count("*").alias("rows"),
                            keys.cast("bigint").alias("keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Held-out current reviews with the mean training label as ``baseline_prediction``."""
    data = ReviewData(spark, root)
    train, test = data.split(data.labelled_without_text())
    return ev.with_mean_baseline(train, test).select("review_id", "label", "baseline_prediction")


def baseline_error(spark: SparkSession, root: str, metric: str = "rmse") -> DataFrame:
    """``n_train, n_test, baseline`` and the named metric of the mean-label baseline."""
    data = ReviewData(spark, root)
    train, test = data.split(data.labelled_without_text())
    return ev.baseline_error(train, test, metric=metric)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of stars as a stand-in prediction of useful votes, over all rows."""
    reviews = ReviewData(spark, root).reviews()
    return ev.regression_metrics(reviews, label="useful", prediction="stars")


def _length_scores(data: ReviewData) -> DataFrame:
    current = data.current()
    return current.select(
        "review_id", "business_id",
        F.size(txt.tokenize(txt.clean_text("text"))).cast("double").alias("prediction"),
        F.col("useful").cast("double").alias("label"))


def top_reviews(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Top-k current reviews per business by length, a stand-in score."""
    return ranking.top_reviews(_length_scores(ReviewData(spark, root)), k=k)


def top_scores(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """``business_id, prediction, rank`` of the top current reviews by length."""
    return ranking.top_scores(_length_scores(ReviewData(spark, root)), k=k)


def voted_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top held-out reviews per business by stars, kept only when voted useful."""
    data = ReviewData(spark, root)
    _, test = data.split(data.labelled_without_text())
    scored = test.select("review_id", "business_id",
                         F.col("stars").cast("double").alias("prediction"), "label")
    return ranking.voted(ranking.top_reviews(scored, k=1))


def capped_businesses(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` businesses with the smallest ids, through the one dataset loader."""
    from upvote.sources.loader import load_dataset

    return load_dataset(spark, "business", "parquet", root, n)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``stage, rows`` of a modelling run: input, kept, train, test and predicted.

    Every held-out row is scored, so the last two are one count, and no model is fitted.
    """
    data = ReviewData(spark, root)
    split = F.col("split")
    kept = data.with_split(data.labelled_without_text()).agg(
        F.count("*").alias("kept"), F.count_if(split == "train").alias("train"), F.count_if(split == "test").alias("test"))
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(count).alias("rows")) for stage, count in
                       (("kept", "kept"), ("train", "train"), ("test", "test"), ("predicted", "test"))])
    return (data.reviews().agg(F.lit("input").alias("stage"), F.count("*").alias("rows"))
            .unionByName(kept.select(F.inline(stages))))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """``business_id, est_users``: estimated distinct reviewers per business."""
    from upvote.operators.sketches import approx_distinct

    return approx_distinct(ReviewData(spark, root).reviews(), "business_id", "user_id",
                           out="est_users")


def checkin_activity(spark: SparkSession, root: str) -> DataFrame:
    """``business_id, weekday, hour, checkins``: check-ins per business by weekday and hour.

    Each business row holds its check-in times as one comma-separated string;
    the times are exploded and counted with map-side combining, so a business
    with thousands of check-ins costs one partial count per task and slot.
    ``weekday`` is 0 for Monday through 6 for Sunday; unreadable times are skipped.
    """
    checkins = ReviewData(spark, root).table("checkins")
    times = checkins.select(
        "business_id",
        F.explode(F.split(F.col("date"), ",")).alias("raw"))
    parsed = times.select(
        "business_id",
        F.try_to_timestamp(F.substring(F.trim(F.col("raw")), 1, 19),
                           F.lit("yyyy-MM-dd HH:mm:ss")).alias("at"))
    return (parsed.filter(F.col("at").isNotNull())
                  .groupBy("business_id", F.weekday("at").alias("weekday"), F.hour("at").alias("hour"))
                  .agg(F.count("*").alias("checkins")))


# SQL statements (DuckDB) of what these jobs return, for tests.
PROJECT_REVIEWS_SQL = ("SELECT review_id, business_id, user_id, text AS review_text, useful AS label "
                       "FROM reviews")
LIMIT_ROWS_SQL = (f"SELECT {_sql.REVIEW_COLUMNS} FROM reviews ORDER BY review_id NULLS FIRST, "
                  "user_id NULLS FIRST, business_id NULLS FIRST, stars NULLS FIRST, useful NULLS FIRST, "
                  "funny NULLS FIRST, cool NULLS FIRST, text NULLS FIRST, date NULLS FIRST LIMIT 1000")
TRAIN_TEST_SPLIT_SQL = (f"SELECT review_id, {_sql.BUCKET}::INT AS bucket, "
                        f"CASE WHEN {_sql.IS_TRAIN} THEN 'train' ELSE 'test' END AS split FROM reviews")
DISTINCT_REVIEWS_SQL = f"SELECT * FROM {_sql.CURRENT_REVIEWS}"
MEAN_BASELINE_SQL = f"""
WITH k AS {_sql.LABELLED_REVIEWS}
SELECT review_id, label, (SELECT avg(label) FROM k WHERE {_sql.IS_TRAIN}) AS baseline_prediction
FROM k WHERE NOT {_sql.IS_TRAIN}"""
BASELINE_ERROR_SQL = f"""
WITH k AS {_sql.LABELLED_REVIEWS},
m AS (SELECT count(*) AS n_train, avg(label) AS baseline FROM k WHERE {_sql.IS_TRAIN})
SELECT m.n_train, count(*) AS n_test, m.baseline, sqrt(avg((label - m.baseline) ^ 2)) AS rmse
FROM k, m WHERE NOT {_sql.IS_TRAIN} GROUP BY m.n_train, m.baseline"""
REGRESSION_METRICS_SQL = """
WITH r AS (SELECT useful::DOUBLE AS y, stars::DOUBLE AS p FROM reviews
           WHERE useful IS NOT NULL AND stars IS NOT NULL),
s AS (SELECT avg((y - p) ^ 2) AS mse, avg(abs(y - p)) AS mae, avg(y) AS my,
             sum((y - (SELECT avg(y) FROM r)) ^ 2) AS sst, sum((y - p) ^ 2) AS sse,
             avg((p - (SELECT avg(y) FROM r)) ^ 2) AS var FROM r)
SELECT 'rmse' AS metric, sqrt(mse) AS value FROM s
UNION ALL SELECT 'mse', mse FROM s
UNION ALL SELECT 'mae', mae FROM s
UNION ALL SELECT 'r2', CASE WHEN sst > 0 THEN 1 - sse / sst END FROM s
UNION ALL SELECT 'var', var FROM s"""
_LENGTH_SCORES = f"""(SELECT review_id, business_id, len({_sql.CLEAN_TOKENS})::DOUBLE AS prediction,
    useful::DOUBLE AS label FROM {_sql.CURRENT_REVIEWS})"""
TOP_REVIEWS_SQL = f"""
SELECT review_id, business_id, prediction, label, rank FROM (
  SELECT *, rank() OVER (PARTITION BY business_id ORDER BY prediction DESC NULLS LAST)::INT AS rank
  FROM {_LENGTH_SCORES}) WHERE rank <= 2"""
TOP_SCORES_SQL = f"""
SELECT business_id, prediction, rank FROM (
  SELECT *, rank() OVER (PARTITION BY business_id ORDER BY prediction DESC NULLS LAST)::INT AS rank
  FROM {_LENGTH_SCORES}) WHERE rank <= 1"""
VOTED_RECOMMENDATIONS_SQL = f"""
SELECT review_id, business_id, prediction, label, rank FROM (
  SELECT review_id, business_id, stars::DOUBLE AS prediction, label,
         rank() OVER (PARTITION BY business_id ORDER BY stars DESC NULLS LAST)::INT AS rank
  FROM {_sql.LABELLED_REVIEWS} WHERE NOT {_sql.IS_TRAIN})
WHERE rank = 1 AND label > 0"""
DATASET_ROW_COUNTS_SQL = """
SELECT 'review' AS dataset, count(*) AS rows, count(DISTINCT review_id) AS keys FROM reviews
UNION ALL SELECT 'business', count(*), count(DISTINCT business_id) FROM businesses
UNION ALL SELECT 'user', count(*), count(DISTINCT user_id) FROM reviewers
UNION ALL SELECT 'tip', count(*), NULL FROM tips
UNION ALL SELECT 'checkin', count(*), count(DISTINCT business_id) FROM checkins"""
VALIDATE_REVIEWS_SQL = """
WITH r AS (SELECT *, rank() OVER (PARTITION BY review_id ORDER BY useful DESC NULLS LAST,
                  cool DESC NULLS LAST, funny DESC NULLS LAST) AS vr FROM reviews),
f AS (SELECT r.*, u.user_id IS NOT NULL AS ku, b.business_id IS NOT NULL AS kb
      FROM r LEFT JOIN (SELECT DISTINCT user_id FROM reviewers) u ON r.user_id = u.user_id
             LEFT JOIN (SELECT DISTINCT business_id FROM businesses) b
                    ON r.business_id = b.business_id)
SELECT review_id, 'null_label' AS rule FROM f WHERE useful IS NULL
UNION ALL SELECT review_id, 'bad_stars' FROM f WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5
UNION ALL SELECT review_id, 'negative_votes' FROM f
  WHERE coalesce(useful, 0) < 0 OR coalesce(funny, 0) < 0 OR coalesce(cool, 0) < 0
UNION ALL SELECT review_id, 'empty_text' FROM f
  WHERE text IS NULL OR regexp_matches(text, '^[[:space:]]*$')
UNION ALL SELECT review_id, 'unknown_user' FROM f WHERE NOT ku
UNION ALL SELECT review_id, 'unknown_business' FROM f WHERE NOT kb
UNION ALL SELECT review_id, 'superseded' FROM f WHERE vr > 1"""
CAPPED_BUSINESSES_SQL = "SELECT * FROM businesses ORDER BY business_id LIMIT 1000"
ROW_COUNTS_SQL = f"""
WITH k AS {_sql.LABELLED_REVIEWS}
SELECT 'input' AS stage, count(*) AS rows FROM reviews
UNION ALL SELECT 'kept', count(*) FROM k
UNION ALL SELECT 'train', count(*) FROM k WHERE {_sql.IS_TRAIN}
UNION ALL SELECT 'test', count(*) FROM k WHERE NOT {_sql.IS_TRAIN}
UNION ALL SELECT 'predicted', count(*) FROM k WHERE NOT {_sql.IS_TRAIN}"""
CHECKIN_ACTIVITY_SQL = """
WITH r AS (SELECT business_id, unnest(string_split(date, ',')) AS raw FROM checkins),
t AS (SELECT business_id, try_strptime(substring(trim(raw), 1, 19), '%Y-%m-%d %H:%M:%S') AS ts FROM r)
SELECT business_id, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour, count(*) AS checkins
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""
