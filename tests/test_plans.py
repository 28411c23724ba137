"""Plan shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from tests.conftest import tables_dir
from upvote.operators.topics import term_statistics, topic_terms
from upvote.plans import review_jobs
from upvote.plans.context import ReviewData


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("Initial Plan")[0]


def _shuffles(plan: str, key: str) -> int:
    """Exchanges on ``key`` that run, not counting reuses of one already run."""
    return sum(1 for line in plan.splitlines()
               if f"Exchange hashpartitioning({key}" in line and "ReusedExchange" not in line)


def test_features_shuffle_reviews_once_and_stay_in_the_jvm(spark):
    df = ReviewData(spark, tables_dir("sf0.01")).labelled_features()
    plan = _final_plan(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert _shuffles(plan, "review_id") == 1, plan
    assert "ReusedExchange" in plan
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" in plan  # joins back to the rows on the existing partitioning


def test_term_statistics_combine_before_the_shuffle(spark):
    rows = ReviewData(spark, tables_dir("sf0.01")).reviews().select(topic_terms("text").alias("terms"))
    plan = _final_plan(term_statistics(rows))
    assert "partial_sum" in plan
    assert _shuffles(plan, "term") == 1


def test_jobs_without_texts_never_read_them(spark):
    for job in (review_jobs.mean_baseline, review_jobs.baseline_error, review_jobs.row_counts,
                review_jobs.voted_recommendations):
        plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "text:string" not in plan, plan
