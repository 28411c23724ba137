"""JSON and collection round trips, the loader, schema reports and merge-by-key tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T
from upvote.sources.tables import REVIEW_SCHEMA

# Review texts made up for the test, with characters JSON must escape.
ODD_TEXTS = ["line one\nline two", "tab\there", "emoji 😀 and café", "quote \" and \\ slash", "", None]


def _reviews(spark):
    rows = [(f"id{i}", "u1", "b1", 4, i, 0, 1, t, dt.datetime(2015, 3, 1, 12, 0, i))
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_replayed_batches_are_read_once_and_runs_never_overwrite(spark):
    from upvote.sources import runs

    base = tempfile.mkdtemp(prefix="runs-")
    schema = T.StructType([T.StructField("k", T.StringType())])
    rows = spark.createDataFrame([("a",), ("b",)], schema)
    runs.write_attempt(rows, f"{base}/out/batch=00000000")
    runs.write_attempt(rows, f"{base}/out/batch=00000000")  # the same batch replayed
    runs.write_attempt(rows.limit(1), f"{base}/out/batch=00000001")
    assert runs.read_batches(spark, f"{base}/out", schema).count() == 3
    assert runs.read_batches(spark, f"{base}/out", schema, one_per_batch=False).count() == 5
    first = runs.fresh_run(f"{base}/job")
    rows.write.parquet(first)
    second = runs.fresh_run(f"{base}/job")
    rows.limit(1).write.parquet(second)
    assert runs.latest_run(spark, f"{base}/job") == second
    assert spark.read.parquet(first).count() == 2
